"""Placing documents on shards through a permutation-filled lookup table.

Every shard ranks the slots of a prime-sized table by its own permutation, and
the shards take turns claiming their best free slot. A document's key hashes to
a slot, whose owner is its shard. Placement costs one lookup, shares differ by
at most one slot, and adding or removing a shard moves few documents beyond
those that must move.

Defined cases: null keys share one slot; repeated rows with the same key land
together; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prime, and over 100 times the usual number of shards, so that shares stay even.
TABLE_SIZE = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The index of the shard that owns each slot.

    A shard's preference order is ``(offset + j * skip) mod size``; with a prime
    size that visits every slot once.
    """
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shard names must be given and distinct")
    if not _is_prime(size) or size < len(shards):
        raise ValueError("the table size must be a prime no smaller than the number of shards")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    slots = [int.from_bytes(d[:8], "big") % size for d in digests]
    skips = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in digests]
    owner = [-1] * size
    for turn in range(size):
        shard = turn % len(shards)
        while owner[slots[shard]] >= 0:
            slots[shard] = (slots[shard] + skips[shard]) % size
        owner[slots[shard]] = shard
    return owner


def slot(key: Column, size: int = TABLE_SIZE) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(size)).cast("int")


def place(docs: DataFrame, shards: Sequence[str], key: str = "doc_id", size: int = TABLE_SIZE) -> DataFrame:
    """``key``, ``slot`` and ``shard`` of every document.

    The lookup table has ``size`` rows whatever the corpus holds, so it is
    always small enough to broadcast.
    """
    table = docs.sparkSession.createDataFrame(
        [(i, shards[owner]) for i, owner in enumerate(fill_table(shards, size))], "slot int, shard string"
    )
    keyed = docs.select(docs[key].alias("key"), slot(docs[key], size).alias("slot"))
    return keyed.join(F.broadcast(table), "slot").select(F.col("key").alias(key), "slot", "shard")
