"""Command line: ``python -m starmart.export <input_csv> <jdbc_url> [<properties_file>]``.

Builds the star from the header CSV feed and loads it into an empty warehouse.  The
properties file holds lines such as ``user=...`` and ``driver=...``.  Without one, user,
password and driver come from the environment: WAREHOUSE_USER, WAREHOUSE_PASSWORD and
WAREHOUSE_DRIVER.
"""

from __future__ import annotations

import os
import sys


def connection_properties(path: str | None) -> dict[str, str]:
    """Connection properties from a file or, without one, from the environment."""
    if path is None:
        names = {"user": "WAREHOUSE_USER", "password": "WAREHOUSE_PASSWORD", "driver": "WAREHOUSE_DRIVER"}
        return {name: os.environ[variable] for name, variable in names.items() if variable in os.environ}
    with open(path, encoding="utf-8") as lines:
        pairs = [line.strip().partition("=") for line in lines if line.strip() and not line.lstrip().startswith("#")]
    return {name.strip(): value.strip() for name, _, value in pairs}


def main(argv: list[str]) -> int:
    if len(argv) not in (2, 3):
        print("usage: python -m starmart.export <input_csv> <jdbc_url> [<properties_file>]", file=sys.stderr)
        return 1
    from pyspark.sql import SparkSession

    from starmart.plans.atm.warehouse import warehouse_export
    from starmart.session import apply_recommended
    from starmart.sources.feed import read_feed_csv

    properties = connection_properties(argv[2] if len(argv) == 3 else None)
    spark = SparkSession.builder.appName("starmart warehouse export").getOrCreate()
    try:
        apply_recommended(spark, argv[0])
        for row in warehouse_export(spark, read_feed_csv(spark, argv[0]), argv[1], properties).collect():
            print(f"{row.table_name}\t{row.rows_written}\t{row.rows_rejected}")
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
