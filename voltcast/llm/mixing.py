"""Mixing text sources to target weights.

Each source's documents are dealt at random into blocks of similar size. A
source contributes whole passes over its blocks and, for the rest of its target,
a random part of one more pass. Which output shard gets how many blocks of each
source is settled by a splitting tree: the shards are halved again and again,
and at each split the left half draws its block counts from a multivariate
hypergeometric distribution. So quotas add up exactly, every shard is a fair
sample of the mix, and a shard's quotas follow from its own path through the
tree. Shards then take disjoint runs of each source's permuted blocks and
shuffle their documents locally.

Defined cases: null sources form one source, last in order; null and empty texts
have no words; rows that repeat a document id are taken together; a source
without words gets no target; an empty table gives an empty result. The same
seed gives the same mix.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltcast.llm.common import WORD, stored

BLOCK_WORDS = 50_000
# The blocks of one source are put in order by one task, so larger sources get larger blocks.
MAX_BLOCKS = 1_000_000
SHARD_WORDS = 2_000_000
MAX_REPEATS = 3
BROADCAST_SOURCES = 100_000


def cycling_weights(sources: Sequence[str | None]) -> list[float]:
    """Weights 1, 2, 3, 1, 2, … for sources in order."""
    return [1.0 + i % 3 for i in range(len(sources))]


def fill_targets(sizes: Sequence[float], weights: Sequence[float], total: float,
                 max_repeats: float = MAX_REPEATS) -> list[float]:
    """``total`` shared by weight; no source gets more than ``max_repeats`` times its size.

    What a full source cannot take is shared among the others, again by weight.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(total)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > max_repeats * sizes[i]}
        for i in full or open_:
            targets[i] = float(max_repeats * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def shard_quotas(draws: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of each source's ``draws`` go to ``shard``, and how many go to the shards before it."""
    low, high, counts, before = 0, shards, draws.astype(np.int64), np.zeros(len(draws), np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        size = int(counts.sum()) * (middle - low) // (high - low)
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(counts, size)
        if shard < middle:
            counts, high = left, middle
        else:
            counts, before, low = counts - left, before + left, middle
    return counts, before


def take_fitting(group: pd.DataFrame, room: float, seed: int, tries: int = 16) -> pd.Series:
    """Which rows to take so that their sizes fill ``room``: the fullest of some random orders."""
    ids, rows = np.unique(group["doc_id"].astype(str), return_inverse=True)
    sizes, best, most = np.bincount(rows, weights=group["size"], minlength=len(ids)), np.zeros(len(ids), bool), -1.0
    for order in np.random.default_rng(seed).permuted(np.tile(np.arange(len(ids)), (tries, 1)), axis=1):
        taken, left = np.zeros(len(ids), bool), room
        for i in order:
            if sizes[i] <= left:
                left -= sizes[i]
                taken[i] = True
        if room - left > most:
            best, most = taken, room - left
    return pd.Series(best[rows], index=group.index)


def plan_mix(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
             weights: Callable[[Sequence[str | None]], list[float]] = cycling_weights, share: float = 1.0,
             seed: int = 17) -> DataFrame:
    """For every document, its place in the mix.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target``
    (its source's, in words) and ``shards``: the output shard of each copy that
    the mix takes. ``share`` is the size of the mix relative to the corpus. The
    plan holds one row per source, which the weights name one by one; blocks and
    documents stay distributed.
    """
    spark = docs.sparkSession
    sizes = stored(docs.select(
        docs[key].alias("doc_id"), docs[source].alias("source"),
        F.regexp_count(F.coalesce(docs[text], F.lit("")), F.lit(WORD)).cast("long").alias("size")), "document-sizes")
    found = sizes.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("docs")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = fill_targets([r["words"] for r in found], weights([r["source"] for r in found]),
                           share * sum(r["words"] for r in found))
    plan = []
    for index, (r, target) in enumerate(zip(found, targets)):
        passes = int(target // r["words"]) if r["words"] else 0
        blocks = min(max(math.ceil(r["words"] / BLOCK_WORDS), 1), MAX_BLOCKS)
        plan.append((index, r["source"], r["words"], target, passes, target - passes * r["words"], blocks))
    sources = spark.createDataFrame(
        plan, "source_no int, name string, source_size long, target double, passes int, rest double, blocks long")
    sources = F.broadcast(sources) if len(plan) <= BROADCAST_SOURCES else sources
    rows = sizes.join(sources, F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("blocks")))
    blocks = _plan_blocks(rows, seed)
    draws = np.zeros(len(plan), np.int64)
    for r in blocks.groupBy("source_no").agg(F.sum("draws").alias("draws")).collect():
        draws[r["source_no"]] = r["draws"]
    shards = max(1, math.ceil(sum(targets) / SHARD_WORDS))
    placed = rows.join(_place_blocks(blocks, draws, shards, seed), ["source_no", "block"])
    columns = ["doc_id", "source", "size", "source_size", "target", "shards"]

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        taken = take_fitting(group, group["room"].iloc[0], seed)
        # The copy taken in part is the block's last one.
        group["shards"] = [shards if fits else shards[:-1] for shards, fits in zip(group["shards"], taken)]
        return group[columns]

    kinds = ", ".join(f"{c} {placed.schema[c].dataType.simpleString()}" for c in columns)
    partly = placed.where("room is not null").groupBy("source_no", "block").applyInPandas(fit, kinds)
    return placed.where("room is null").select(columns).unionByName(partly)


def _plan_blocks(rows: DataFrame, seed: int) -> DataFrame:
    """Every block with its place in its source's random order and how often it is drawn.

    ``room`` is set for the one block per source that the mix takes in part: the
    words it may still give.
    """
    order = Window.partitionBy("source_no").orderBy(F.xxhash64("block", F.lit(seed)), "block")
    upto = F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    blocks = rows.groupBy("source_no", "block").agg(
        F.sum("size").alias("words"), F.first("passes").alias("passes"), F.first("rest").alias("rest"))
    before = F.col("upto") - F.col("words")
    in_last_pass = (F.col("rest") > 0) & (before < F.col("rest"))
    numbered = blocks.select("*", upto.alias("upto"), (F.row_number().over(order) - 1).alias("place"),
                             F.count("*").over(Window.partitionBy("source_no")).alias("n"))
    return stored(numbered.select(
        "source_no", "block", "place", "n", "passes", in_last_pass.alias("last"),
        F.when(in_last_pass & (F.col("upto") > F.col("rest")), F.col("rest") - before).alias("room"),
        (F.col("passes") + in_last_pass.cast("int")).alias("draws")), "block-order")


def _place_blocks(blocks: DataFrame, draws: np.ndarray, shards: int, seed: int) -> DataFrame:
    """The shard of each copy of every block, in the order of the passes."""

    def quotas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                counts, before = shard_quotas(draws, shards, int(shard), seed)
                numbers = [np.arange(b, b + c) for b, c in zip(before, counts)]
                yield pd.DataFrame({"source_no": np.repeat(np.arange(len(draws), dtype=np.int32), counts),
                                    "draw": np.concatenate(numbers), "shard": np.int32(shard)})

    places = blocks.sparkSession.range(shards).mapInPandas(quotas, "source_no int, draw long, shard int") \
        if draws.sum() else blocks.sparkSession.createDataFrame([], "source_no int, draw long, shard int")
    # Every pass goes through the blocks from another starting point; the last pass follows their order.
    copies = blocks.select("*", F.explode_outer(F.when(
        F.col("draws") > 0, F.sequence(F.lit(0), F.col("draws") - 1))).alias("pass"))
    turned = F.pmod(F.col("place") + F.col("pass") * F.lit(7_919), F.col("n"))
    is_last = F.col("last") & (F.col("pass") == F.col("passes"))
    draw = F.col("pass") * F.col("n") + F.when(is_last, F.col("place")).otherwise(turned)
    return (
        copies.withColumn("draw", draw.cast("long")).join(places, ["source_no", "draw"], "left")
        .groupBy("source_no", "block").agg(
            F.transform(F.sort_array(F.collect_list(F.when(F.col("shard").isNotNull(), F.struct("pass", "shard")))),
                        lambda x: x["shard"]).alias("shards"),
            F.first("room").alias("room"))
    )


def mix(docs: DataFrame, key: str = "doc_id", source: str = "source", **options) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, one row per copy taken, shuffled within each output shard."""
    seed = options.get("seed", 17)
    plan = plan_mix(docs, key, source, **options).where(F.size("shards") > 0).select(
        F.col("doc_id").alias("__mix_id"), F.col("source").alias("__mix_source"), F.col("shards").alias("__mix_shards"))
    taken = docs.join(plan.distinct(), docs[key].eqNullSafe(plan["__mix_id"])
                      & docs[source].eqNullSafe(plan["__mix_source"]))
    copies = taken.select(*[docs[c] for c in docs.columns], F.posexplode("__mix_shards").alias("__mix_copy", "__mix_shard"))
    shuffled = copies.repartition("__mix_shard").sortWithinPartitions(
        "__mix_shard", F.xxhash64(docs[key], F.col("__mix_copy"), F.lit(seed)))
    return shuffled.select(*docs.columns)
