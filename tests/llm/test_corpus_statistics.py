"""Copied windows, collocations and source divergence against brute force on small made-up rows."""

from __future__ import annotations

import collections
import random
import re

import pyarrow as pa

from starmart.llm import copied_windows, source_divergence


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def _without_copied(texts):
    places = collections.Counter(tuple(t[i : i + 35]) for t in texts for i in range(len(t) - 34))
    for t in texts:
        gone = {i + k for i in range(len(t) - 34) if places[tuple(t[i : i + 35])] > 1 for k in range(35)}
        yield len(t), len(gone), " ".join(w for i, w in enumerate(t) if i not in gone)


def test_copied_windows_equal_all_windows(spark):
    draw = random.Random(3)
    new = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    p, q, shared = new(50), new(120), new(80)
    texts = [new(30) + p + new(9), new(70) + p, q + new(5), new(1) + q[10:] + new(200), new(300), q[:34], new(3), p + new(2) + p]
    texts += [["a"] * 90, ["A"] * 50, ["b"] * 35, ["c"] * 36, [w.upper() for w in q]]
    for _ in range(300):  # edited copies of one passage
        copy = list(shared)
        for _ in range(draw.randrange(4)):
            copy[draw.randrange(80)] = f"x{draw.randrange(5)}"
        texts.append(copy)
    rows = [(i, " ".join(t), "own") for i, t in enumerate(texts)] + [(9000, None, "own"), (9001, "", None), (9002, " \n\t", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, phrase string")
    out = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in copied_windows.remove_copied(docs).collect()}
    assert out == dict(enumerate(_without_copied(texts))) | {i: (0, 0, "") for i in (9000, 9001, 9002)}
    assert copied_windows.remove_copied(docs.limit(0)).count() == 0


def test_factors_name_their_reference(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [(1, " ".join(words[:100])), (2, " ".join(["x"] + words[20:90] + ["y"])), (3, " ".join(words[100:]))]
    phrases = copied_windows.indexed_phrases(spark.createDataFrame(rows, "doc_id long, text string"))
    factor = copied_windows.greedy_factors(phrases).where("doc_id = 2").collect()
    assert len(factor) == 1 and factor[0]["ref_doc"] == 1 and factor[0]["ref_at"] - factor[0]["at"] == 19


def _collocations(rows, least, top):
    words, found = collections.Counter(), collections.Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(text)):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            found.update((lang or "und", tuple(w[i : i + m])) for m in range(1, 6) for i in range(len(w) - m + 1))
    frequent = {k: a for k, a in found.items() if a >= least and len(k[1]) > 1}
    inside = {
        (lang, p[i:j]) for (lang, p), a in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and a >= found[lang, p[i:j]]
    }
    out = []
    for (lang, p), a in frequent.items():
        if (lang, p) not in inside:
            cuts = [(found[lang, p[:k]], found[lang, p[k:]]) for k in range(1, len(p))]
            score, k = min((1000 * a * words[lang] // (l * r), k) for k, (l, r) in enumerate(cuts))
            out.append((lang, -score, -a, " ".join(p).encode(), *cuts[k], words[lang]))
    rank = collections.Counter()
    for lang, score, a, p, l, r, n in sorted(out):
        rank[lang] += 1
        if rank[lang] <= top:
            yield lang, rank[lang], p.decode(), -a, l, r, n, -score


def _divergence(rows, top):
    docs_of, count, groups = collections.defaultdict(set), collections.Counter(), set()
    for d, row in enumerate(rows):
        lang, source, text = (v or "" for v in row)
        groups.add((lang, source))
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", _lower(text)):
            docs_of[lang, term].add(d)
            count[lang, source, term] += 1
    for lang in {lang for lang, _ in groups}:
        terms = [t for (of, t), docs in docs_of.items() if of == lang and len(docs) >= 3]
        sources = [s for of, s in groups if of == lang]
        total = {s: sum(count[lang, s, t] for t in terms) for s in sources}
        share = lambda c, n: 1 + 10**9 * (c + 1) // (n + len(terms))
        p = {(s, t): share(count[lang, s, t], total[s]) for s in sources for t in terms}
        q = {t: share(sum(count[lang, s, t] for s in sources), sum(total.values())) for t in terms}
        for s in sources:
            pairs = [(-sum((p[s, t] - p[o, t]) ** 2 // p[o, t] for t in terms), o.encode()) for o in sources if o != s]
            alone = [(-((p[s, t] - q[t]) ** 2 // q[t]), t.encode()) for t in terms if count[lang, s, t] and p[s, t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(alone)[:top])):
                yield from ((lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1))


def test_divergence_equals_brute_force(spark):
    draw, rows = random.Random(1), []
    for _ in range(300):
        w = ["a", "b,", "B", "(c)", "dé", "É", "New-york", "x1y", "42", "|", "city's", f"q{draw.randrange(90)}", f"{'qQ'[draw.randrange(2)]}x{'abcdefghi'[draw.randrange(9)]}"]
        text = draw.choice([" ", "\t", "\n"]).join(draw.choice(w) for _ in range(draw.randrange(30)))
        rows.append((draw.choice(["en", "de", None, ""]), draw.choice(["s1", "s2", None, "s3"]), text))
    # A term in two documents under three spellings, sources without terms, and a lang without frequent terms.
    rows += [("en", "s1", "Rare rare, (rare)"), ("en", "s2", "rare"), ("en", "none", None), ("zz", "o", "."), ("zz", "p", "one"), ("yy", None, None)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "lang string, source string, text string, doc int")
    assert sorted(tuple(r) for r in source_divergence.audit(docs, top=20).collect()) == sorted(_divergence(rows, 20))
    assert source_divergence.audit(docs.limit(0)).count() == 0


def test_shares_are_exact_beyond_64_bits():
    import numpy as np

    count, total = np.array([0, 3, 10**12 + 7]), 10**13 + 1
    assert source_divergence._share(count, total, 5).tolist() == [1 + 10**9 * (int(c) + 1) // (total + 5) for c in count]
