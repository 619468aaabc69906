"""A withdrawn file takes only its own rows along, and the rest keep their keys."""

from __future__ import annotations

import pytest

from rows import landed, row
from starmart.plans.atm import withdrawal
from starmart.plans.atm.model import TABLE_NAMES
from starmart.plans.atm.star_jobs import star_tables
from starmart.sources.versions import commit_version, current_version


def _feed(spark):
    return landed(spark, [
        row(src_file="a"), row(src_file="b"), row(src_file="b"),
        row(src_file="b", temp=1.0), row(src_file="a", temp=2.0), row(src_file="b", temp=3.0),
        row(src_file="b", atm_location="Site B", card_type=None), row(src_file="b", atm_location="Site B", card_type=None, hour=5),
        row(src_file="c", card_type=None),
    ])


def _store(spark, root, feed):
    for name, table in star_tables(feed).items():
        table.write.parquet(f"{root}/first/{name}")
    commit_version(spark, root, None, {t: [f"{root}/first/{t}"] for t in TABLE_NAMES}, {})
    return {t: current_version(spark, root).read(spark, t) for t in TABLE_NAMES}


def test_rest_equals_the_star_of_the_other_files(spark, scratch):
    feed = _feed(spark)
    before = _store(spark, scratch, feed)
    report = {r.src_file: tuple(r)[1:] for r in withdrawal.withdrawal_report(feed).collect()}
    assert report == {"a": (0, 0, 0, 0, 1), "b": (1, 1, 0, 1, 4), "c": (0, 0, 0, 0, 1)}
    version = withdrawal.withdraw_file(spark, scratch, feed, "b")
    after = {t: version.read(spark, t) for t in TABLE_NAMES}
    expected = star_tables(feed.where("src_file <> 'b'"))
    for table, removed in zip(("location", "atm", "card_type", "date", "fact"), report["b"]):
        assert after[table].count() == expected[table].count() == before[table].count() - removed
        assert after[table].exceptAll(before[table]).isEmpty()


def test_stop_or_unknown_file_leaves_the_star(spark, scratch, monkeypatch):
    feed = _feed(spark)
    _store(spark, scratch, feed)
    with pytest.raises(ValueError):
        withdrawal.withdraw_file(spark, scratch, feed, "d")

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(withdrawal, "commit_version", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        withdrawal.withdraw_file(spark, scratch, feed, "b")
    assert current_version(spark, scratch).number == 1
