"""Command line: ``python -m starmart <input_csv> <output_root>``.

Runs the whole batch job: reads the header CSV feed with the fixed schema,
builds the cash-machine star and writes the five tables under the output
root (Parquet), replacing them on a rerun.  Any other number of arguments
prints a usage line and exits with status 1.
"""

from __future__ import annotations

import sys


def main(argv: list[str]) -> int:
    if len(argv) != 2:
        print("usage: python -m starmart <input_csv> <output_root>", file=sys.stderr)
        return 1
    from pyspark.sql import SparkSession

    from starmart.plans.atm.star_jobs import load_star
    from starmart.session import apply_recommended

    spark = SparkSession.builder.appName("starmart star load").getOrCreate()
    try:
        apply_recommended(spark, argv[0])
        for row in load_star(spark, argv[0], argv[1]).collect():
            print(f"{row.table_name}\t{row.row_count}")
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
