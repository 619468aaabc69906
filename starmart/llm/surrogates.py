"""Replacing personal data by surrogates of the same kind.

Mail addresses, phone numbers, card numbers, IPv4 addresses, access keys,
passwords and titled names are found by pattern.  Each is replaced by a value derived from a
secret key and the entity itself, so every mention of one entity, in whatever
format, gets the same surrogate in any document, and nobody without the key can
retrace it.  A surrogate keeps the form of what it replaces: digit groups and
punctuation, a valid card checksum, valid address bytes, the gender that a
title shows and the script of the name.

Two entities must not share a surrogate.  The distinct entities are checked
for that, and the later one of a clash is derived anew until no clash is left.
Where the form leaves nothing to replace, or too few values for all entities of that
form, a surrogate is plain letters instead.  Everything is done by built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MALE_TITLES = ("Mr.", "Mr", "Herr", "Monsieur", "Señor", "Господин")
FEMALE_TITLES = ("Mrs.", "Mrs", "Ms.", "Ms", "Frau", "Madame", "Señora", "Госпожа")
# In the order of the pattern's alternatives.
KINDS = {
    "mail": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+",
    "secret": r"AKIA[0-9A-Z]{16}|(?<=(?i:password=))\S+|(?<![0-9A-Za-z])[0-9A-Fa-f]{32,64}(?![0-9A-Za-z])",
    "address": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{3,4}(?![0-9])",
    "phone": r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,5}){2,4}(?![0-9])|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])|(?<![0-9-])[0-9]{3}-[0-9]{3}-[0-9]{4}(?![0-9-])",
    "name": r"(?:" + "|".join(t.replace(".", r"\.") for t in MALE_TITLES + FEMALE_TITLES) + r") \p{Lu}[\p{L}'-]+(?: \p{Lu}[\p{L}'-]+)?",
}
# No entity starts inside a word, which spares most positions the alternatives.
PATTERN = r"(?<![\p{L}0-9._%-])(?:" + "|".join(KINDS.values()) + ")"
# A text without any of these characters or titles has no entity.
HINT = "[0-9@=]|AKIA|(?:" + "|".join(t.replace(".", "") for t in MALE_TITLES + FEMALE_TITLES) + ")"

# So many surrogates of an entity's own form are tried before its form is given up.
ATTEMPTS = 6

MALE_NAMES = ("Adam", "Bruno", "David", "Emil", "Felix", "Hugo", "Ivan", "Leon", "Marco", "Noah", "Oscar", "Paul", "Simon", "Tomas", "Victor", "Walter")
FEMALE_NAMES = ("Alma", "Bella", "Clara", "Diana", "Elena", "Flora", "Greta", "Helena", "Irene", "Julia", "Laura", "Maria", "Nora", "Olga", "Paula", "Vera")
MALE_CYRILLIC = ("Адам", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Марк")
FEMALE_CYRILLIC = ("Алла", "Вера", "Галина", "Дарья", "Елена", "Зоя", "Ирина", "Мария")
LATIN = ("ba", "de", "fi", "go", "ku", "la", "me", "ni", "po", "ru", "sa", "te", "vi", "zo", "ha", "ri")
CYRILLIC = ("ба", "де", "фи", "го", "ку", "ла", "ме", "ни", "по", "ру", "са", "те", "ви", "зо", "ха", "ри")


def _kind(entity: Column) -> Column:
    """The first kind whose pattern the whole entity matches."""
    out = F.when(F.contains(entity, F.lit("@")), "mail").when(entity.rlike(rf"^(?:{KINDS['address']})$"), "address")
    out = out.when(entity.rlike(rf"^(?:{KINDS['card']})$"), "card").when(entity.rlike(rf"^(?:{KINDS['phone']})$"), "phone")
    return out.when(entity.rlike(rf"^(?:{KINDS['name']})$"), "name").otherwise("secret")


def _identity(entity: Column, kind: Column) -> Column:
    """What all mentions of one entity have in common."""
    return F.concat(
        kind,
        F.lit(":"),
        F.when((kind == "mail") | entity.rlike("^[0-9A-Fa-f]{32,64}$"), F.lower(entity)).when(kind.isin("card", "phone"), F.regexp_replace(entity, "[^0-9]", ""))
        # A title is the same with and without its full stop.
        .when(kind == "name", F.regexp_replace(entity, r"^(\p{L}+)\.", "$1"))
        .otherwise(entity),
    )


def _pick(digest: Column, place: int, values: tuple[str, ...]) -> Column:
    """One of ``values`` by two hex digits of the digest."""
    return F.element_at(F.array(*map(F.lit, values)), (_byte(digest, F.lit(place)) % len(values) + 1).cast("int"))


def _byte(digest: Column, place: Column) -> Column:
    return F.conv(F.substring(digest, (place * 2 + 1).cast("int"), F.lit(2)), 16, 10).cast("int")


def _like(entity: Column, digest: Column) -> Column:
    """The entity with each digit and ASCII letter replaced by one of its class; formats of one number agree.

    Hex letters are a class of their own in either case, so hex stays hex.
    """
    characters = F.split(entity, "")
    drawn = F.transform(
        characters,
        lambda c, i: F.when(
            c.rlike("[0-9]"),
            # The n-th digit takes the n-th byte, whatever punctuation stands between.
            (_byte(digest, F.length(F.regexp_replace(F.array_join(F.slice(characters, F.lit(1), i + 1), ""), "[^0-9]", "")) % 32) % 10).cast("string"),
        )
        .when(c.rlike("[a-f]"), F.substring(F.lit("abcdef"), _byte(digest, i % 32) % 6 + 1, F.lit(1)))
        .when(c.rlike("[g-z]"), F.substring(F.lit("ghijklmnopqrstuvwxyz"), _byte(digest, i % 32) % 20 + 1, F.lit(1)))
        .when(c.rlike("[A-F]"), F.substring(F.lit("ABCDEF"), _byte(digest, i % 32) % 6 + 1, F.lit(1)))
        .when(c.rlike("[G-Z]"), F.substring(F.lit("GHIJKLMNOPQRSTUVWXYZ"), _byte(digest, i % 32) % 20 + 1, F.lit(1)))
        .otherwise(c),
    )
    return F.array_join(drawn, "")


def _with_checksum(card: Column) -> Column:
    """The card number with the last digit that makes its checksum valid."""
    digits = F.reverse(F.split(F.regexp_replace(card, "[^0-9]", ""), ""))
    doubled = F.transform(
        F.slice(digits, 2, 30), lambda c, i: F.when(i % 2 == 0, (c.cast("int") * 2) % 10 + (c.cast("int") * 2 / 10).cast("int")).otherwise(c.cast("int"))
    )
    total = F.aggregate(doubled, F.lit(0), lambda a, x: a + x)
    return F.concat(F.substring(card, F.lit(1), F.length(card) - 1), ((10 - total % 10) % 10).cast("string"))


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entities`` (entity, attempt, ...) with ``kind``, ``identity`` and ``made``, the surrogate.

    A higher ``attempt`` gives another surrogate.
    """
    entity, kind, digest = F.col("entity"), F.col("kind"), F.col("digest")
    title = F.substring_index(entity, " ", 1)
    male, cyrillic = F.col("male"), F.col("cyrillic")
    first = (
        F.when(cyrillic & male, _pick(digest, 0, MALE_CYRILLIC)).when(cyrillic, _pick(digest, 0, FEMALE_CYRILLIC))
        .when(male, _pick(digest, 0, MALE_NAMES)).otherwise(_pick(digest, 0, FEMALE_NAMES))
    )
    last = F.initcap(F.concat(*[F.when(cyrillic, _pick(digest, i, CYRILLIC)).otherwise(_pick(digest, i, LATIN)) for i in range(1, 7)]))
    named = entities.withColumn("kind", _kind(entity)).withColumn("identity", _identity(entity, kind))
    drawn = named.withColumn("digest", F.sha2(F.concat_ws("\x00", F.lit(key), F.col("attempt").cast("string"), "identity").cast("binary"), 256))
    parts = drawn.withColumn("like", _like(entity, digest)).withColumn("male", title.isin(*MALE_TITLES)).withColumn("cyrillic", entity.rlike(r"\p{IsCyrillic}"))
    # Where a country code ends shows in some formats only, so its first digit is all that stays.
    country = F.regexp_extract(entity, r"^\+[0-9]", 0)
    plain = F.translate(F.substring(digest, 1, 16), "0123456789", "ghijklmnop")
    formed = (
        F.when(kind == "mail", F.concat(F.translate(F.substring(digest, 1, 12), "0123456789", "ghijklmnop"), F.lit("@mail.example.org")))
        .when(kind == "address", F.concat_ws(".", F.lit("10"), *[_byte(digest, F.lit(i)).cast("string") for i in range(3)]))
        .when(kind == "card", _with_checksum(F.concat(F.substring(entity, 1, 1), F.substring("like", F.lit(2), F.length("like")))))
        .when(kind == "phone", F.concat(country, F.substring("like", F.length(country) + 1, F.length("like"))))
        .when(kind == "name", F.when(F.size(F.split(entity, " ")) > 2, F.concat_ws(" ", title, first, last)).otherwise(F.concat_ws(" ", title, last)))
        .otherwise(F.col("like"))
    )
    made = F.when((F.col("attempt") >= ATTEMPTS) | (formed == entity) & ~entity.rlike("[0-9A-Za-z]"), plain).otherwise(formed)
    return parts.withColumn("made", made).drop("digest", "like", "male", "cyrillic")


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(entity, made) for each distinct entity, no two identities sharing a surrogate and none being real."""
    tried = entities.withColumn("attempt", F.lit(0))
    real = entities.select(F.col("entity").alias("made"), F.lit(True).alias("real"))
    while True:
        derived = surrogates(tried, key).join(real, "made", "left").checkpoint()
        # Mentions of one identity may differ in format; the first stands for all.
        each = derived.groupBy("identity").agg(F.min("made").alias("made"), F.max("real").alias("real"), F.max("attempt").alias("attempt"))
        turn = F.row_number().over(Window.partitionBy("made").orderBy("attempt", "identity"))
        again = each.withColumn("turn", turn).where((F.col("turn") > 1) | F.col("real")).select("identity", F.lit(1).alias("more")).checkpoint()
        if again.isEmpty():
            return derived.select("entity", "made")
        tried = derived.join(again, "identity", "left").select("entity", (F.col("attempt") + F.coalesce("more", F.lit(0))).alias("attempt"))


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data replaced in ``text``, and a column ``n_entities`` (replacing one of that name).

    Null texts stay null with 0 entities; empty tables stay empty; repeated rows
    are replaced alike.  Other columns are kept as they are.  Only texts with
    entities are shuffled.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    columns = [c for c in docs.columns if c != "n_entities"]
    found = F.when(F.col("text").rlike(HINT), F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0)))
    rows = docs.select(*[F.col(f"`{c}`") for c in columns], F.coalesce(found, F.array()).alias("__found"))
    mentions = rows.select("doc_id", F.explode("__found").alias("entity")).distinct().checkpoint()
    made = distinct_surrogates(mentions.select("entity").distinct(), key)
    maps = (
        mentions.join(made, "entity")
        .groupBy(F.col("doc_id").alias("__of"))
        .agg(F.map_from_entries(F.collect_list(F.struct("entity", "made"))).alias("__made"))
    )
    # The pattern splits the text into the parts between the entities.
    new = F.transform("__found", lambda e: F.element_at("__made", e))
    text = F.array_join(F.flatten(F.zip_with(F.split("text", PATTERN, -1), new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    n = F.size("__found").alias("n_entities")
    touched = rows.where(F.size("__found") > 0)
    touched = touched.join(maps, touched["doc_id"].eqNullSafe(maps["__of"]))
    changed = touched.select(*[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in columns], n)
    return rows.where(F.size("__found") == 0).select(*[F.col(f"`{c}`") for c in columns], n).unionByName(changed)
