"""Uploaded CSV lines of the feed: good typed rows, the quarantine, and what can be recovered from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.csv_lines import good_rows, parse_lines, quarantine, repair_lines
from starmart.sources.feed import FEED_COLUMNS
from starmart.sources.tables import read_table


def feed_csv_ingest(lines: DataFrame) -> DataFrame:
    return good_rows(parse_lines(lines))


def feed_csv_quarantine(lines: DataFrame) -> DataFrame:
    return quarantine(parse_lines(lines))


def feed_csv_recover(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Quarantined lines that a certain repair makes good, and those that stay in quarantine with their reason.

    The reason of a line that stays is the one it was quarantined for.
    """
    tried = repair_lines(lines, free_text="message_text")
    still_bad = tried.where("reason is not null").select("file_name", "line_no")
    recovered = tried.where("reason is null").select("file_name", "line_no", "repair", *FEED_COLUMNS)
    return recovered, feed_csv_quarantine(lines).join(still_bad, ["file_name", "line_no"], "left_semi")


def run_feed_csv_recover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_csv_recover(read_table(spark, tables_dir, "feed_lines"))[0]


def run_feed_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_csv_ingest(read_table(spark, tables_dir, "feed_lines"))


def run_feed_csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_csv_quarantine(read_table(spark, tables_dir, "feed_lines"))
