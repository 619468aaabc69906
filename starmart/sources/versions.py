"""A set of tables that changes as one.

A store is a folder whose manifests list, for each table, the folders that hold its
rows.  Appending writes new rows beside the old ones and then adds one manifest, by a
rename.  Readers follow the latest manifest, so they see all tables before a change
or all after it, and a job stopped midway leaves the old version in force.  Old rows are
never copied or rewritten.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.files import file_system, join_path


@dataclass(frozen=True)
class Version:
    """One state of a store: the folders of each table, and notes such as how far a load has come."""

    number: int
    tables: Mapping[str, list[str]]
    notes: Mapping[str, str]

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(*self.tables[table])


def _manifests(root: str) -> str:
    return join_path(root, "manifests")


def current_version(spark: SparkSession, root: str) -> Version | None:
    """The latest version of the store, or None where there is none yet."""
    fs, folder = file_system(spark, _manifests(root))
    if not fs.exists(folder):
        return None
    names = [f.getPath().getName() for f in fs.listStatus(folder)]
    numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json")]
    if not numbers:
        return None
    text = spark.read.text(join_path(_manifests(root), f"{max(numbers):09d}.json"), wholetext=True).head()[0]
    found = json.loads(text)
    return Version(max(numbers), found["tables"], found["notes"])


def commit_version(spark: SparkSession, root: str, after: Version | None, tables: Mapping[str, list[str]], notes: Mapping[str, str]) -> Version:
    """Put a new version in force; fails if another one came after ``after`` meanwhile."""
    new = Version((after.number if after else 0) + 1, dict(tables), dict(notes))
    fs, draft = file_system(spark, join_path(_manifests(root), f"draft-{uuid.uuid4().hex}"))
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps({"tables": new.tables, "notes": new.notes}).encode()))
    out.close()
    _, target = file_system(spark, join_path(_manifests(root), f"{new.number:09d}.json"))
    if fs.exists(target) or not fs.rename(draft, target):
        fs.delete(draft, False)
        raise RuntimeError(f"version {new.number} exists already; another load came first")
    return new


def append_rows(spark: SparkSession, root: str, after: Version, rows: Mapping[str, DataFrame], notes: Mapping[str, str]) -> tuple[Version, dict[str, int]]:
    """Add rows to some tables in one step; returns the new version and the number of rows added to each."""
    tables, added = {t: list(folders) for t, folders in after.tables.items()}, {}
    for table, frame in rows.items():
        folder = join_path(root, "rows", uuid.uuid4().hex, table)
        frame.write.parquet(folder)
        added[table] = spark.read.parquet(folder).count()
        if added[table]:
            tables[table].append(folder)
    return commit_version(spark, root, after, tables, notes), added
