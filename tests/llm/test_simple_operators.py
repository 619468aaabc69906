"""Exact de-duplication, mixing, shard placement, tokenizing and language identification on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import os
import re

import pytest
from starmart.llm import byte_bpe, exact_dedup, language_id, shard_placement, source_mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t, lang, source in rows], SCHEMA)


def test_copies_keep_longest_then_smallest(spark):
    texts = ["a b", "a  b", "ab\r", "a b", None, "", " \t", "x" * 50_000, "x" * 50_000, "x" * 50_000 + "\n", "😀 a", "😀a "]
    docs = documents(spark, [(i, t, None, None) for i, t in enumerate(texts)]).repartition(5)
    clean = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    got = {r["doc_id"]: r for r in exact_dedup.find_copies(docs, salts=3).collect()}
    assert len(got) == len(texts)
    for i, c in enumerate(clean):
        group = [j for j, d in enumerate(clean) if d == c]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (keep, len(group), i == keep)
        assert got[i]["text_sha256"] == hashlib.sha256(c.encode()).hexdigest()
    assert exact_dedup.drop_copies(docs).count() == len(set(clean))
    assert exact_dedup.find_copies(docs.limit(0)).count() == 0


def test_copies_plan_has_no_python(spark):
    plan = exact_dedup.find_copies(documents(spark, [(1, "a", None, None)]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "SortAggregate" not in plan


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i * 7919 % 60), None, ("a", "b", None, "c")[0 if i % 3 == 0 else i % 4]) for i in range(3000)]
    rows += [(5000, None, None, "a"), (5001, "", None, "only empty")]
    docs = documents(spark, rows)
    out = source_mixing.mix(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert len(out) == len(rows)
    assert set(out["times"]) <= {0, 1, 2}
    taken = out.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first", "size": "sum"})
    assert (taken["size"] == taken["source_size"]).all()
    assert ((taken["taken"] - taken["target"]).abs() <= 0.001 * taken["target"]).all()
    assert taken["target"].sum() == pytest.approx(1.5 * taken["size"].sum())
    assert (taken["target"] <= 2 * taken["source_size"]).all()
    again = source_mixing.mix(docs.repartition(7)).toPandas().sort_values("doc_id", ignore_index=True)
    assert again["taken"].equals(out.sort_values("doc_id", ignore_index=True)["taken"])
    mixed = source_mixing.apply_mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == out["times"].sum()
    assert source_mixing.mix(docs.limit(0)).count() == 0


def test_mix_fills_up_beyond_a_long_document(spark):
    # In each source one document has a third of all words; some of them cross their source's budget.
    rows = [(s * 1000 + i, "w " * (1000 if i == 0 else 10 + i % 31), None, f"s{s:02d}") for s in range(24) for i in range(81)]
    out = source_mixing.mix(documents(spark, rows)).toPandas()
    out["source"] = out["doc_id"] // 1000
    for _, docs in out.groupby("source"):
        target, size = docs["target"].iloc[0], docs["source_size"].iloc[0]
        gap = target - docs["taken"].sum()
        left = docs[docs["times"] == (target >= size)]
        assert gap >= 0 and (left["size"] > gap).all()
        # Only where all short documents together are too few is the source further off.
        assert gap <= 0.01 * target or len(left) == 1


def test_slots_are_even_and_stable(spark):
    shards = [f"s{i}" for i in range(10)]
    before = [shards[i] for i in shard_placement.fill_slots(shards, 10007)]
    sizes = collections.Counter(before)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    left = shards[:4] + shards[5:]
    after = [left[i] for i in shard_placement.fill_slots(left, 10007)]
    moved = sum(a != b for a, b in zip(before, after) if a != "s4")
    assert moved < 0.1 * len(before)
    assert [shards[::-1][i] for i in shard_placement.fill_slots(shards[::-1], 10007)] == before
    docs = documents(spark, [(i // 2, "t", None, None) for i in range(100)]).withColumnRenamed("source", "shard")
    placed = shard_placement.place(docs, shards, slots=10007)
    assert placed.count() == 100 and placed.select("doc_id", "shard").distinct().count() == 50
    with pytest.raises(ValueError):
        shard_placement.fill_slots(shards, 10)


def test_tokens_equal_whole_text_encoding(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    whole = byte_bpe._encoding(ranks, byte_bpe.SPLIT_PATTERN)
    texts = [None, "", " ", "a\n\n b  c\r\n\t\t d", "it's we'll  <|endoftext|> 12 345 \n\n\nüber-größe 日本語 😀😀 ", "x" * 300, "no 1" * 90, " \n" * 200]
    texts += [" ".join(f"wo{i}rd's,\n\n {i * 7919}  ünd" for i in range(n)) for n in (3, 20, 60)]
    docs = documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    out = byte_bpe.decode(byte_bpe.encode(docs, ranks, chunk_chars=40, overlap=25), ranks).collect()
    assert len(out) == len(texts)
    for r in out:
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == whole.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()


def test_language_on_held_out_texts(spark):
    # Made-up languages: each draws words from its own syllables.
    syllables = {"xa": ["ta", "ko", "mi", "ru"], "xb": ["schl", "ung", "ber", "en"], "xc": ["ção", "lh", "os", "é"]}
    rows = []
    for n, (lang, parts) in enumerate(syllables.items()):
        for i in range(120):
            text = " ".join(parts[(i * j + j // 3) % 4] + parts[(i + j * j) % 4] for j in range(1, 12 + i % 20))
            rows.append((n * 1000 + i, text, lang, None))
    model = language_id.fit(documents(spark, [r for r in rows if r[0] % 4]), per_language=60, landmarks=10)
    odd = [(9000, None, None, None), (9001, "", None, None), (9002, "12 + 3 !", "xa", None), (9003, rows[0][1] * 3000, None, None)]
    answers = {r["doc_id"]: r for r in language_id.identify(documents(spark, rows + odd), model).collect()}
    assert len(answers) == len(rows) + len(odd)
    held = [r for r in rows if r[0] % 4 == 0]
    assert sum(answers[r[0]]["lang_pred"] == r[2] for r in held) >= 0.95 * len(held)
    assert [answers[i]["lang_pred"] for i in (9000, 9001, 9002, 9003)] == ["und", "und", "und", "xa"]
    assert all(0 <= r["score"] <= 1 for r in answers.values())
    assert language_id.fit(documents(spark, odd[:2])).languages == []


def test_languages_without_labels(spark):
    docs = documents(spark, [(1, "some words", None, "a"), (2, "12", None, "a"), (3, None, None, "a")])
    for rows, expected in ((docs, {1: None, 2: "und", 3: "und"}), (docs.limit(0), {})):
        found = language_id.identify(rows, language_id.fit(rows)).collect()
        assert {r["doc_id"]: r["lang_pred"] for r in found} == expected


def test_copies_dropped_with_a_dotted_column(spark):
    docs = documents(spark, [(1, "a b", None, "a"), (2, "ab", None, "a")]).withColumnRenamed("source", "source.name")
    assert [tuple(r) for r in exact_dedup.drop_copies(docs).collect()] == [(1, "a b", None, "a", 3)]
