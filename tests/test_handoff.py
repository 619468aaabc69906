"""Headerless CSV for downstream jobs, and recovery of quarantined lines."""

from __future__ import annotations

import os

import pytest

from rows import BASE
from starmart.plans.atm.feed_ingest import feed_csv_ingest, feed_csv_quarantine, feed_csv_recover
from starmart.sources.feed import FEED_COLUMNS

TEXTS = ["a,b", 'q"q', '"', '""', "back\\slash\\", "\\", '\\"x', "line\nbreak", "cr\rx", "crlf\r\nx", " lead", "trail ", "\ttab", None, "#c", '","', "\n", " ", "øæ"]


def test_only_certain_lines_are_recovered(spark):
    def line(**changes):
        return ",".join("" if v is None else str(v) for v in map((BASE | changes).get, FEED_COLUMNS))

    # Lines damaged on purpose for the test.
    lines = {
        2: line(),
        3: line(message_code=7, message_text="declined, try, again"),
        4: line(hour="13.0"),
        5: line(hour="13.00", message_text=",late"),
        6: line(hour="13.5"),
        7: line() + '"',
        8: line().rsplit(",", 1)[0],
        9: line(message_text="a,b", year="x"),
        10: line(message_text='"quoted, text",more'),
    }
    frame = spark.createDataFrame([("f", 1, "header")] + [("f", n, text) for n, text in lines.items()], "file_name string, line_no int, line string")
    recovered, left = feed_csv_recover(frame)
    assert {r.line_no: (r.repair, r.hour, r.message_text) for r in recovered.collect()} == {
        3: ("comma", 0, "declined, try, again"),
        4: ("decimal", 13, None),
        5: ("both", 13, ",late"),
        10: ("comma", 0, "quoted, text,more"),
    }
    assert {r.line_no: r.reason for r in left.collect()} == {6: "bad_number", 7: "open_quote", 8: "field_count", 9: "field_count"}
    assert [r.line_no for r in feed_csv_ingest(frame).collect()] == [2]
    assert feed_csv_quarantine(frame).count() == 8
