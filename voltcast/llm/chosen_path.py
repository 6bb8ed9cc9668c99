"""Near-duplicate documents by a chosen-path similarity join.

Documents are compared as sets of five-word shingles. A set is represented by 64
of its tokens, each the smallest under a hash function of its own, so two sets
share the token at a position with a chance equal to their Jaccard similarity.
The join splits the sets recursively: a node of the tree picks positions at
random, and the sets that share the token there go on together. Buckets of a few
sets are compared by brute force. In larger ones every set is compared with one
member, the hub; sets close to it are linked through it and leave, and the rest
is split further. Independent runs are repeated until pairs at the threshold are
found with the target recall.

Candidates only decide which documents are compared: links come from the exact
Jaccard similarity of the full sets. Equal sets are joined once, for all copies.

Defined cases: texts of one to four words have one shingle, the whole text; null
texts and texts without words are linked to nothing and form classes of their
own; repeated rows share a class; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltcast.llm.common import stored
from voltcast.llm.components import connected_components

SHINGLE_WORDS = 5
POSITIONS = 64
SMALL_BUCKET = 32
BRANCHES = 2
BLOCK_SETS = 500
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    for shift in (32, 29):
        x = (x ^ (x >> np.uint64(shift))) * _MIX
    return x ^ (x >> np.uint64(32))


def shingles(text: str, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words."""
    chars = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    space = (chars == 0x20) | ((chars >= 0x09) & (chars <= 0x0D))
    starts, ends = np.flatnonzero(space[:-1] & ~space[1:]) + 1, np.flatnonzero(~space[:-1] & space[1:]) + 1
    if not len(starts):
        return np.zeros(0, np.uint64)
    # A word's hash adds up its characters, each mixed with its place in the word.
    place = np.arange(len(chars), dtype=np.uint64) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(chars)])).astype(np.uint64)
    mixed = np.where(space, np.uint64(0), _mix(chars.astype(np.uint64) + (place << np.uint64(32)) + np.uint64(1)))
    sums = np.r_[np.uint64(0), np.cumsum(mixed)]
    words = _mix(sums[ends] - sums[starts])
    width = min(width, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        runs = _mix(runs + words[i:len(words) - width + 1 + i])
    return np.unique(runs)


def sampled_tokens(tokens: np.ndarray, positions: int = POSITIONS) -> bytes:
    """For each position, 32 bits of the token that comes first under the position's own hash function."""
    factors = _mix(np.arange(1, positions + 1, dtype=np.uint64)) | np.uint64(1)
    first = np.full(positions, np.iinfo(np.uint64).max)
    for start in range(0, len(tokens), 4096):
        part = tokens[start:start + 4096]
        np.minimum(first, (part[None, :] * factors[:, None]).min(axis=1), out=first)
    return (first >> np.uint64(32)).astype(np.uint32).tobytes()


def _set_id(tokens: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)


def positions_needed(runs: int) -> int:
    """Tokens to sample from each set: every run starts from two positions of its own."""
    return max(POSITIONS, 2 * runs)


def sketch(docs: DataFrame, key: str, text: str, positions: int = POSITIONS) -> DataFrame:
    """``doc_id``, ``set_id`` (null without words) and ``tokens``, the sampled tokens of every document."""
    source = docs.select(docs[key].alias("doc_id"), docs[text].alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t or "") for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "set_id": pd.array([_set_id(s) if len(s) else None for s in sets], "Int64"),
                "tokens": [sampled_tokens(s, positions) if len(s) else None for s in sets],
            })

    return source.mapInPandas(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, set_id long, tokens binary")


def _token_matrix(column: pa.Array) -> np.ndarray:
    tokens = column.to_pylist()
    return np.frombuffer(b"".join(tokens), np.uint32).reshape(len(tokens), -1 if tokens else 0)


def _bucket_links(buckets: DataFrame, least: float) -> DataFrame:
    """Links between the sets of small buckets whose sampled tokens agree often enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            bounds, flat = members.offsets.to_numpy(), members.values
            ids, tokens = flat.field("set_id").to_numpy(), _token_matrix(flat.field("tokens"))
            a, b = [], []
            for start, end in zip(bounds[:-1], bounds[1:]):
                part = tokens[start:end]
                x, y = np.nonzero(np.triu((part[:, None] == part[None]).mean(axis=2) >= least, 1))
                a.append(ids[start + x])
                b.append(ids[start + y])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a or [ids[:0]])), pa.array(np.concatenate(b or [ids[:0]]))],
                                             ["a", "b"])

    return buckets.mapInArrow(run, "a long, b long")


def _agreement(rows: DataFrame) -> DataFrame:
    """``rows`` (set_id, path, tokens, hub, hub_tokens) with the share of tokens that set and hub have in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = (_token_matrix(batch.column(2)) == _token_matrix(batch.column(4))).mean(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(2), batch.column(3),
                                              pa.array(alike)], ["set_id", "path", "tokens", "hub", "alike"])

    return rows.mapInArrow(run, "set_id long, path long, tokens binary, hub long, alike double")


def runs_needed(similarity: float, recall: float) -> int:
    """Runs after which a pair at ``similarity`` has shared a path with probability ``recall``.

    One run finds the pair if it shares the run's first two tokens; deeper
    splits branch, which keeps what they separate small.
    """
    return math.ceil(math.log(1 - recall) / math.log(1 - 0.95 * similarity**2))


def candidate_links(sets: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Links (a, b) that connect every pair of sets likely to reach ``similarity``.

    ``sets`` has columns set_id and tokens. A set that agrees with a hub to at
    least ``near`` leaves its bucket: whatever it is similar to there agrees with
    the hub to at least ``near - (1 - similarity)`` and is linked through it. The
    sets that stay share fewer tokens than 1 in ``BRANCHES``, so branching does
    not multiply them.
    """
    least, near = similarity - 0.35, 1 / BRANCHES
    least_to_hub = near - (1 - similarity) - 0.05
    token_at = lambda position: F.substring(F.col("tokens"), position * 4 + 1, F.lit(4))
    follow: Column = F.xxhash64("path", "position", token_at(F.col("position")))
    # A run starts from two tokens: documents that only quote the same passage often share one.
    runs = runs_needed(similarity, recall)
    rows = sets.select("set_id", "tokens", F.explode(F.array(*[
        F.xxhash64(F.lit(run), token_at(F.lit(2 * run)), token_at(F.lit(2 * run + 1))) for run in range(runs)])).alias("path"))
    small, links = [], []
    while True:
        sizes = rows.groupBy("path").agg(F.count("*").alias("n"), F.min("set_id").alias("hub")).where("n > 1")
        shared = stored(rows.join(sizes, "path"), "paths")
        small.append(shared.where(F.col("n") <= SMALL_BUCKET).select("path", "set_id", "tokens"))
        large = shared.where(F.col("n") > SMALL_BUCKET)
        if large.isEmpty():
            break
        hubs = large.where("set_id = hub").select("path", F.col("tokens").alias("hub_tokens")).distinct()
        compared = stored(_agreement(
            large.join(hubs, "path").select("set_id", "path", "tokens", "hub", "hub_tokens")), "hub-agreement")
        links.append(compared.where((F.col("alike") >= least_to_hub) & (F.col("set_id") != F.col("hub"))).select(
            F.col("set_id").alias("a"), F.col("hub").alias("b")))
        position = lambda i: F.pmod(F.xxhash64("path", F.lit(i)), F.lit(positions_needed(runs))).cast("int")
        rows = compared.where(F.col("alike") < near).select(
            "set_id", "tokens", "path", F.explode(F.array_distinct(F.array(*[position(i) for i in range(BRANCHES)]))).alias("position")
        ).select("set_id", "tokens", follow.alias("path"))
    # Small buckets of all depths are compared together, after one shuffle.
    buckets = reduce(DataFrame.union, small).groupBy("path").agg(F.collect_list(F.struct("set_id", "tokens")).alias("members"))
    return reduce(DataFrame.union, links, _bucket_links(buckets.select("members"), least))


def exact_links(ids: np.ndarray, sets: list[np.ndarray], first: np.ndarray, second: np.ndarray,
                similarity: float) -> pd.DataFrame:
    """Links between the sets of ``first`` and those of ``second`` (masks) by exact Jaccard similarity.

    Returns, for every set with a link, the number of its links and the smallest
    set id that it is connected to.
    """
    sizes = np.array([len(s) for s in sets])
    tokens, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    often = np.bincount(column, minlength=len(tokens)) > 1  # other tokens are in one set only
    column, row = (np.cumsum(often) - 1)[column[often[column]]], row[often[column]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(often.sum()), 4096):
        low, high = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[low:high], column[low:high] - start] = 1
        common += part @ part.T
    linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) * (1 - 1e-6)
    linked &= (first[:, None] & second[None, :]) | (second[:, None] & first[None, :])
    np.fill_diagonal(linked, False)
    root, before = ids.copy(), None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
    count = linked.sum(axis=1)
    return pd.DataFrame({"set_id": ids, "links": count, "root": root})[count > 0]


def _verify(members: DataFrame, similarity: float) -> DataFrame:
    """Exact links within candidate groups; ``members`` has columns set_id, group and text.

    Groups are dealt into blocks, and every pair of blocks is a task of its own,
    so no task holds more than two blocks.
    """
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    tasks = members.join(sizes, "group").withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).select("set_id", "text", "group", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.assign(tokens=[shingles(t) for t in part["text"]])
        # A document id may stand for several texts: only the text that the set came from counts, once.
        part = part[[_set_id(t) == s for t, s in zip(part["tokens"], part["set_id"])]].drop_duplicates("set_id")
        if len(part) < 2:
            return pd.DataFrame({"set_id": [], "links": [], "root": []}, dtype="int64")
        blocks = part["block"].to_numpy()
        return exact_links(part["set_id"].to_numpy(), list(part["tokens"]), blocks == part["i"].iloc[0],
                           blocks == part["j"].iloc[0], similarity)

    # Dealt by block pair: the join leaves all rows of a group in one partition.
    return tasks.repartition("group", "i", "j").groupBy("group", "i", "j").applyInPandas(compare, "set_id long, links long, root long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8,
                    recall: float = 0.9999) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` of every document.

    ``class_id`` is the smallest document id among the documents connected by
    links of at least ``similarity``. ``n_links`` counts the other shingle sets
    that a document's own set is linked to; copies with the same set are in its
    class without being counted.
    """
    sketched = stored(sketch(docs, key, text, positions_needed(runs_needed(similarity, recall))), "sketches")
    sets = stored(
        sketched.where("set_id is not null").groupBy("set_id").agg(F.min(F.struct("doc_id", "tokens")).alias("first"))
        .select("set_id", "first.*"), "shingle-sets")
    groups = connected_components(candidate_links(sets.select("set_id", "tokens"), similarity, recall))
    grouped = sets.join(groups, F.col("set_id") == F.col("node")).select(
        "set_id", F.col("component").alias("group"), F.col("doc_id").alias("first_doc"))
    texts = docs.select(docs[key].alias("doc_id"), docs[text].alias("text"))
    members = texts.join(grouped, F.col("doc_id").eqNullSafe(F.col("first_doc"))).select("set_id", "group", "text")
    links = stored(_verify(members, similarity), "exact-links")
    joined = connected_components(links.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy(F.col("set_id").alias("linked")).agg(F.sum("links").alias("n_links"))
    classes = sets.select("set_id", "doc_id").join(joined, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    first = classes.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    named = stored(classes.join(first, "component").join(counts, F.col("set_id") == F.col("linked"), "left").select(
        F.col("set_id").alias("of_set"), "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links")), "classes")
    return sketched.join(named, F.col("set_id") == F.col("of_set"), "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each class of near copies, the one with the smallest id."""
    found = near_duplicates(docs, key, text, **options).where("doc_id <> class_id").select(
        F.col("doc_id").alias("__copy_id")).distinct()
    return docs.join(found, docs[key] == found["__copy_id"], "left_anti")
