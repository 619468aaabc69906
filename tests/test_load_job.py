"""The whole batch job: CSV in, five tables out; a rerun replaces them with
identical content, and a wrong argument count exits with status 1."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from rows import landed, row
from starmart.plans.atm.model import TABLE_NAMES
from starmart.plans.atm.star_jobs import load_star
from starmart.sources.feed import FEED_COLUMNS
from starmart.sources.files import write_table

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _csv(spark, path):
    rows = [
        row(),
        row(),
        row(temp=281.0),
        row(atm_id=2, atm_location="Site B", message_code=4001, message_text="Declined, reason 1"),
        row(atm_streetname="Söndergade ", card_type=None, hour=None),
        row(month="JANUARY", day=30, weekday="Monday"),
    ]
    write_table(landed(spark, rows).select(*FEED_COLUMNS), path, "csv", "error", options={"header": "true"})


def test_rerun_replaces_tables_with_same_content(spark, scratch):
    src, out = os.path.join(scratch, "feed"), os.path.join(scratch, "star")
    _csv(spark, src)
    first = {r.table_name: r.row_count for r in load_star(spark, src, out).collect()}
    assert first == {"location": 3, "atm": 3, "card_type": 2, "date": 3, "fact": 5}
    snapshot = {n: sorted(spark.read.parquet(os.path.join(out, n)).collect()) for n in TABLE_NAMES}
    again = {r.table_name: r.row_count for r in load_star(spark, src, out).collect()}
    assert again == first
    for n in TABLE_NAMES:
        assert sorted(spark.read.parquet(os.path.join(out, n)).collect()) == snapshot[n], n


def test_refuses_existing_targets_in_error_mode(spark, scratch):
    src, out = os.path.join(scratch, "feed"), os.path.join(scratch, "star")
    _csv(spark, src)
    load_star(spark, src, out)
    with pytest.raises(FileExistsError):
        load_star(spark, src, out, mode="error")


@pytest.mark.parametrize("args", [[], ["only-one"], ["a", "b", "c"]])
def test_cli_rejects_wrong_argument_count(args):
    done = subprocess.run([sys.executable, "-m", "starmart", *args], cwd=REPO, capture_output=True, text=True)
    assert done.returncode == 1
    assert "usage" in done.stderr
