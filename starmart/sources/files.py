"""Writing star tables to a file system and checking targets first.

Paths go through Hadoop's ``FileSystem`` of the session, so the same code
works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of a path, and the path as its object."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def check_targets(spark: SparkSession, targets: Sequence[str], mode: str, forbidden: Sequence[str] = ()) -> None:
    """Refuse before any write when a target cannot be written.

    ``mode='error'``: every target must be absent.  ``mode='overwrite'``:
    existing targets must be directories (a rerun replaces them).  No target
    may equal or contain a ``forbidden`` path such as the input.
    """
    if mode not in ("error", "overwrite"):
        raise ValueError("mode must be 'error' or 'overwrite'")
    for t in targets:
        for f in forbidden:
            tn, fn = t.rstrip("/"), f.rstrip("/")
            if fn == tn or fn.startswith(tn + "/"):
                raise ValueError(f"target {t} would overwrite input {f}")
        if path_exists(spark, t):
            if mode == "error":
                raise FileExistsError(f"target {t} already exists")
            if not is_directory(spark, t):
                raise FileExistsError(f"target {t} exists and is not a table directory")


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "error",
    single_file: bool = False,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> int:
    """Write ``df`` and return the number of rows now stored at ``path``.

    The count is read back from what was written (for Parquet from file
    metadata alone), which also confirms the write landed.  For a partitioned
    dynamic overwrite it counts the whole table.  ``single_file``
    repartitions to one task and is meant for small tables only.
    """
    out = df
    if single_file:
        out = out.repartition(1)
    w = out.write.format(fmt).mode(mode)
    if fmt == "csv":
        w = (
            w.option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    back = df.sparkSession.read.format(fmt)
    if fmt == "csv":
        back = back.schema(df.schema)
        for k, v in (options or {}).items():
            back = back.option(k, v)
    return int(back.load(path).count())


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when ``a`` and ``b`` hold the same rows in any order, repeats included.

    Each side is read once and summed up as its row count and the sums of two
    64-bit hashes of its rows, so nothing is shuffled or kept.  Different rows
    with equal sums are as unlikely as two equal random numbers of 128 bits.
    """
    same_types = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in a.schema]
    return row_sums(a).head() == row_sums(b.select(*same_types)).head()


def row_sums(df: DataFrame) -> DataFrame:
    """One row: how many rows ``df`` has and the sums of two hashes of them."""
    # Hashes pass over nulls, so where the nulls are is hashed too.
    values = [*df.columns, F.concat(*[F.isnull(c).cast("int").cast("string") for c in df.columns])]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")).alias(f"sum{seed}") for seed in (1, 2)]
    return df.agg(F.count(F.lit(1)).alias("rows"), *sums)
