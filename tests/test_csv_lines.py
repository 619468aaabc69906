"""The CSV line parser against a plain Python parser written for the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.csv_lines import good_rows, parse_lines, quarantine
from starmart.sources.feed import FEED_FIELDS


def reference_parse(line: str):
    """Split on commas outside quotes, unquote, check; returns (reason, values)."""
    line = line[:-1] if line.endswith("\r") else line
    if line.count('"') % 2 == 1:
        return "open_quote", None
    fields, cur, inside = [], [], False
    for ch in line:
        if ch == '"':
            inside = not inside
            cur.append(ch)
        elif ch == "," and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    if len(fields) != len(FEED_FIELDS):
        return "field_count", None
    vals = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        vals.append(f if f != "" else None)
    import re

    for v, (_, t) in zip(vals, FEED_FIELDS):
        if v is None:
            continue
        if isinstance(t, T.IntegerType):
            if not re.fullmatch(r"-?[0-9]+", v) or not -(2**31) <= int(v) < 2**31:
                return "bad_number", None
        if isinstance(t, T.DoubleType):
            if not re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v):
                return "bad_number", None
    return None, vals


def _line(values):
    return ",".join(values)


GOOD = "2017,May,19,Friday,11,Active,1001,Maker A,Site A,Skovtorv,121,1680,54.804,10.167,DKK,Card 0,Withdrawal,,,54.83,10.12,2663186,City 0,277.73,1017,77,4,124,,28,801,Clouds,few clouds,1000"


def _variants():
    f = GOOD.split(",")
    out = [GOOD, GOOD + "\r", ""]
    g = list(f); g[18] = '"Declined, reason ""x"""'; g[17] = "4001"; out.append(_line(g))
    g = list(f); g[18] = '"unterminated'; out.append(_line(g))
    out.append(GOOD + ",EXTRA")
    out.append(",".join(f[:30]))
    g = list(f); g[6] = "1003x"; out.append(_line(g))
    g = list(f); g[24] = "1003.0"; out.append(_line(g))
    g = list(f); g[6] = "2147483648"; out.append(_line(g))
    g = list(f); g[23] = "-12.5"; out.append(_line(g))
    g = list(f); g[8] = " Site A "; out.append(_line(g))
    g = list(f); g[13] = "abc"; out.append(_line(g))
    return out


def test_parser_agrees_with_reference(spark):
    lines = _variants()
    rows = [("upload/a.csv", 1, "YEAR,MONTH,batch_ref")] + [("upload/a.csv", i + 2, l) for i, l in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    parsed = {r["line_no"]: r for r in parse_lines(df).collect()}
    for i, l in enumerate(lines):
        n = i + 2
        if l.rstrip("\r") == "":
            assert n not in parsed
            continue
        reason, vals = reference_parse(l)
        got = parsed[n]
        assert got["reason"] == reason, (l, got["reason"], reason)
        if reason is None:
            for v, (name, t) in zip(vals, FEED_FIELDS):
                want = None if v is None else (int(v) if isinstance(t, T.IntegerType) else float(v) if isinstance(t, T.DoubleType) else v)
                assert got[name] == want, (name, got[name], want)
    assert 1 not in parsed


def test_every_line_in_exactly_one_output(spark, sf_small):
    lines = spark.read.parquet(os.path.join(sf_small, "feed_lines.parquet"))
    parsed = parse_lines(lines)
    good, bad = good_rows(parsed), quarantine(parsed)
    data = lines.where(F.col("line_no") != 1).where(F.regexp_replace("line", "\\r$", "") != "")
    assert good.count() + bad.count() == data.count()
    assert good.select("file_name", "line_no").intersect(bad.select("file_name", "line_no")).count() == 0


def test_against_reference_on_table(spark, sf_small):
    rows = spark.read.parquet(os.path.join(sf_small, "feed_lines.parquet")).collect()
    want = {}
    for r in rows:
        if r.line_no == 1 or r.line.rstrip("\r") == "" or r.line in ("\r",):
            continue
        if r.line[:-1] == "" and r.line.endswith("\r"):
            continue
        want[(r.file_name, r.line_no)] = reference_parse(r.line)[0]
    df = spark.read.parquet(os.path.join(sf_small, "feed_lines.parquet"))
    got = {(r.file_name, r.line_no): r.reason for r in parse_lines(df).select("file_name", "line_no", "reason").collect()}
    assert got == want


@pytest.mark.parametrize("mode", ["error"])
def test_ingest_writes_both(spark, sf_small, scratch, mode):
    from starmart.sources.csv_lines import ingest_lines

    lines = spark.read.parquet(os.path.join(sf_small, "feed_lines.parquet"))
    g, b = ingest_lines(lines, os.path.join(scratch, "good"), os.path.join(scratch, "bad"), mode)
    assert spark.read.parquet(os.path.join(scratch, "good")).count() == g
    assert spark.read.parquet(os.path.join(scratch, "bad")).count() == b


def test_round_trip_of_generated_records(spark):
    """Records written with Python's csv module parse back to the same values."""
    import csv
    import io

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    text = st.one_of(
        st.none(),
        st.text(alphabet=st.sampled_from(list('ab ,"æøÅ;x')), min_size=1, max_size=12),
    )
    ints = st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1))
    floats = st.one_of(st.none(), st.integers(-10**6, 10**6).map(lambda i: i / 1000))

    def field(t):
        if isinstance(t, T.IntegerType):
            return ints
        if isinstance(t, T.DoubleType):
            return floats
        return text

    record = st.tuples(*[field(t) for _, t in FEED_FIELDS])

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(record, min_size=1, max_size=8))
    def check(records):
        lines = []
        for rec in records:
            buf = io.StringIO()
            csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(
                ["" if v is None else v for v in rec]
            )
            lines.append(buf.getvalue())
        rows = [("up/g.csv", 1, "header")] + [("up/g.csv", i + 2, l) for i, l in enumerate(lines)]
        parsed = parse_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
        got = {r["line_no"]: r for r in parsed.collect()}
        for i, rec in enumerate(records):
            r = got[i + 2]
            assert r["reason"] is None, (lines[i], r["reason"])
            for v, (name, t) in zip(rec, FEED_FIELDS):
                want = None if v in (None, "") else v
                assert r[name] == want, (name, r[name], want, lines[i])

    check()


def test_very_long_quoted_lines(spark):
    """Made-up lines of 100,000 quotes or commas, and one that holds the splitter's own escapes."""
    fields = [("a", T.StringType()), ("b", T.StringType())]
    values = ['"' * 50_000, "," * 100_000, "\u0001b,\u0001a\u0001"]
    lines = [("f", i + 2, '"' + v.replace('"', '""') + '",x') for i, v in enumerate(values)]
    got = parse_lines(spark.createDataFrame(lines, "file_name string, line_no int, line string"), fields)
    assert [(r.reason, r.a, r.b) for r in got.orderBy("line_no").collect()] == [(None, v, "x") for v in values]
