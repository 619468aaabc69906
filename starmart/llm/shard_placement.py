"""Placing documents on shards by a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized table
(an offset and a step, both hashed from its name).  Shards take turns claiming
their next free slot until the table is full, so shares are equal to within one
slot per turn, and when a shard leaves, nearly all other slots keep their owner.

The table has ``slots`` rows whatever the data size, so it is broadcast.  A
document's place is then one hash and one lookup.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65537


def _number(name: str, purpose: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{purpose}\x00{name}".encode(), digest_size=8).digest(), "big")


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard (position in ``shards``) that owns each slot."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards must be named, each once")
    if slots < 2 or any(slots % i == 0 for i in range(2, math.isqrt(slots) + 1)):
        raise ValueError("slots must be a prime number")
    if slots < len(shards):
        raise ValueError("there must be at least one slot for each shard")
    # Turns follow the names, so the order in which shards are listed does not matter.
    turns = sorted(range(len(shards)), key=lambda i: shards[i])
    at = [_number(s, "offset") % slots for s in shards]
    step = [1 + _number(s, "step") % (slots - 1) for s in shards]
    owner, free = [-1] * slots, slots
    while free:
        for i in turns:
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % slots
            owner[at[i]] = i
            free -= 1
            if not free:
                break
    return owner


def place(docs: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``docs`` with columns ``slot`` and ``shard`` appended (replacing any of those names).

    The slot is a hash of ``key``: equal keys share a shard, and null keys share
    one slot.  An empty table stays empty.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame(
        [(slot, shards[i]) for slot, i in enumerate(fill_slots(shards, slots))], "slot int, shard string"
    )
    keyed = docs.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int"))
    return keyed.join(F.broadcast(table), "slot").select(*[f"`{c}`" for c in keyed.columns if c != "slot"], "slot", "shard")
