"""Parse uploaded CSV text lines into typed feed rows, with a quarantine.

The uploads arrive as (file_name, line_no, line) rows.  Parsing stays in
native expressions: a line is split on commas that lie outside double quotes,
quoted fields lose their quotes and a doubled quote inside becomes one quote.
The work is linear in the length of a line, however many quotes it has.

A line is good when no quote is left open, it has exactly the expected
number of fields, every integer field is empty or an optional minus and
digits within 32-bit range, and every double field is empty or a decimal
number.  Empty fields are null; text is kept byte for byte.  Every data line
goes to exactly one of the two outputs; the first failing check names the
quarantine reason: ``open_quote``, ``field_count``, ``bad_number``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.feed import FEED_FIELDS

SEPARATOR, ESCAPE = "\n", "\u0001"
INT_PATTERN = r"^-?[0-9]+$"
DOUBLE_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _unquote(x: Column) -> Column:
    quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
    inner = F.replace(x.substr(F.lit(2), F.length(x) - F.lit(2)), F.lit('""'), F.lit('"'))
    v = F.when(quoted, inner).otherwise(x)
    return F.when(v != "", v)


def _bad_number(v: Column, kind: Column) -> Column:
    bad_int = (kind == "i") & (~v.rlike(INT_PATTERN) | v.try_cast("int").isNull())
    bad_double = (kind == "d") & (~v.rlike(DOUBLE_PATTERN) | v.try_cast("double").isNull())
    return v.isNotNull() & (bad_int | bad_double)


def _split_fields(line: Column) -> Column:
    """Plain comma split for lines without quotes (nearly all), the quote-aware
    split only for the others.

    Cut at its quotes, a line has every other piece outside them.  The commas of
    those pieces become separators; a separator already in the line is escaped.
    """

    def swap(text: Column, *pairs: tuple[str, str]) -> Column:
        for old, new in pairs:
            text = F.replace(text, F.lit(old), F.lit(new))
        return text

    escaped = swap(line, (ESCAPE, ESCAPE + "a"), (SEPARATOR, ESCAPE + "b"))
    pieces = F.transform(
        F.split(escaped, '"', -1), lambda p, i: F.when(i % 2 == 0, F.translate(p, ",", SEPARATOR)).otherwise(p)
    )
    fields = F.split(F.array_join(pieces, '"'), SEPARATOR, -1)
    quoted = F.transform(fields, lambda f: swap(f, (ESCAPE + "b", SEPARATOR), (ESCAPE + "a", ESCAPE)))
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(quoted)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the scan yields fewer partitions.

    Row-wise parsing is CPU-bound; a single unsplittable file would otherwise
    be parsed by one task.  Inputs that already have enough partitions, as
    any large input has, are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def _kinds(fields: list[tuple[str, T.DataType]]) -> Column:
    """For each field whether it holds an integer (i), a double (d) or text (s)."""
    return F.array(*[F.lit("i" if isinstance(t, T.IntegerType) else "d" if isinstance(t, T.DoubleType) else "s") for _, t in fields])


def _cut_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their unquoted fields (``__v``) and whether a quote is left open (``__open``)."""
    body = spread(lines.where(F.col("line_no") != 1)).withColumn("__l", F.regexp_replace("line", "\r\\z", ""))
    body = body.where(F.col("__l") != "")
    quotes = F.length("__l") - F.length(F.regexp_replace("__l", '"', ""))
    return body.select(
        "file_name",
        "line_no",
        "line",
        ((quotes % 2) == 1).alias("__open"),
        F.transform(_split_fields(F.col("__l")), _unquote).alias("__v"),
    )


def _judged(body: DataFrame, fields: list[tuple[str, T.DataType]]) -> DataFrame:
    """The first rule each line breaks (``reason``), and the typed fields of those that break none."""
    reason = (
        F.when(F.col("__open"), "open_quote")
        .when(F.size("__v") != len(fields), "field_count")
        .when(F.exists(F.zip_with(F.col("__v"), _kinds(fields), _bad_number), lambda b: b), "bad_number")
    )
    kept = [c for c in body.columns if not c.startswith("__")]
    body = body.withColumn("reason", reason)
    typed = [F.when(F.col("reason").isNull(), F.get(F.col("__v"), i).cast(t)).alias(name) for i, (name, t) in enumerate(fields)]
    return body.select(*kept, "reason", *typed)


def parse_lines(lines: DataFrame, fields: list[tuple[str, T.DataType]] | None = None) -> DataFrame:
    """Every data line with its parse outcome.

    Returns file_name, line_no, line, reason (null for good lines) and the
    typed fields (null for bad lines).  Per-field work is expressed with
    higher-order array functions, so the plan's size does not grow with the
    number of fields.
    """
    return _judged(_cut_lines(lines), fields or FEED_FIELDS)


def repair_lines(lines: DataFrame, free_text: str, fields: list[tuple[str, T.DataType]] | None = None) -> DataFrame:
    """Every quarantined line after the repairs whose outcome is certain.

    * ``comma``: a line with too many fields had unquoted commas in ``free_text``, the
      one field that holds sentences.  The surplus fields are joined to it again.
    * ``decimal``: an integer written with a point and zeros (``24.0``) is that integer.

    Returns file_name, line_no, line, reason (what is still wrong, null for repaired
    lines), repair (``comma``, ``decimal`` or ``both``) and the typed fields.  Lines with
    an open quote or too few fields stay as they are.
    """
    fields = fields or FEED_FIELDS
    at = [name for name, _ in fields].index(free_text)
    v, surplus = F.col("__v"), F.size("__v") - len(fields)
    text = F.array_join(F.transform(F.slice(v, F.lit(at + 1), surplus + 1), lambda f: F.coalesce(f, F.lit(""))), ",")
    joined = F.concat(F.slice(v, 1, at), F.array(text), F.slice(v, F.lit(at + 2) + surplus, F.lit(len(fields) - at - 1)))
    whole = r"^(-?[0-9]+)\.0+$"
    zeros = lambda f, kind: (kind == "i") & f.rlike(whole)
    mended = F.zip_with("__v", _kinds(fields), lambda f, kind: F.when(zeros(f, kind), F.regexp_extract(f, whole, 1)).otherwise(f))
    body = _cut_lines(lines)
    body = (
        body.withColumn("__comma", (surplus > 0) & ~F.col("__open"))
        .withColumn("__v", F.when(F.col("__comma"), joined).otherwise(v))
        .withColumn("__decimal", (F.size("__v") == len(fields)) & F.exists(F.zip_with("__v", _kinds(fields), zeros), lambda b: F.coalesce(b, F.lit(False))))
        .withColumn("__v", F.when(F.col("__decimal"), mended).otherwise(v))
    )
    repair = F.when(F.col("__comma") & F.col("__decimal"), "both").when(F.col("__comma"), "comma").when(F.col("__decimal"), "decimal")
    # A good line needs neither repair, so what breaks no rule without one was never quarantined.
    return _judged(body.withColumn("repair", repair), fields).where("repair is not null or reason is not null")


def good_rows(parsed: DataFrame, fields: list[tuple[str, T.DataType]] | None = None) -> DataFrame:
    """Typed rows of the good lines: file_name, line_no and the fields in order."""
    fields = fields or FEED_FIELDS
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *[n for n, _ in fields])


def quarantine(parsed: DataFrame) -> DataFrame:
    """Failing lines, unchanged, with the first reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def ingest_lines(lines: DataFrame, good_path: str, quarantine_path: str, mode: str = "error") -> tuple[int, int]:
    """Parse once and write good rows and the quarantine side by side; returns both counts."""
    from starmart.sources.files import write_table

    parsed = lines.transform(parse_lines).persist()
    try:
        good = write_table(good_rows(parsed), good_path, "parquet", mode)
        bad = write_table(quarantine(parsed), quarantine_path, "parquet", mode)
    finally:
        parsed.unpersist()
    return good, bad
