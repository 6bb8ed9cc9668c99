"""SimHash fingerprints of documents, and groups of documents whose fingerprints are close.

A bit of a 64-bit fingerprint is set if more than half of the text's shingle hashes
have it set. Fingerprints are compared exactly, tile against tile, by exclusive-or
and bit counts. Fingerprints that differ in at most r bits have bit counts that
differ by at most r, in total and summed over the four quarters. So tiles hold
fingerprints of one bit count and meet only tiles of near ones, and within two
tiles, parts whose quarters' counts are too far apart are skipped.

Each distinct fingerprint is compared once, however many documents have it, and two
tiles report only the links that hold their groups together, not every pair.

Defined cases: a text with fewer words than a shingle has one shingle, all its
words; a null text or one without words has fingerprint zero and is linked like any
other; repeated rows come back once each; null ids never name a component unless
nothing else is in it; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltcast.llm.common import stored
from voltcast.llm.components import connected_components

SHINGLE_WORDS = 4
HASH_SEED = 42
TILE = 65_536
PART = 512
PAIRS_PER_TASK = 4


def fingerprint(text: str, width: int = SHINGLE_WORDS) -> np.uint64:
    """The fingerprint of a text, with A-Z in lower case and ASCII white space between words."""
    words = text.encode().lower().split()  # on bytes, both look at ASCII only
    if not words:
        return np.uint64(0)
    joined, width = b" ".join(words), min(width, len(words))
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.r_[0, ends[:-1] + 1][:len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[width - 1:].tolist())),
                         "<u8", len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), PART * 64):
        part = hashes[at:at + PART * 64].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0]


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (64 bits as a long) of every document."""
    source = docs.select(docs[key].alias(key), docs[text].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py() or "") for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], [key, "fingerprint"])

    return source.mapInArrow(run, f"`{key}` {source.schema[0].dataType.simpleString()}, fingerprint long")


def representatives(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links (a, b) connect it to."""
    label = np.arange(n)
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
    return label


def _parts(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints ordered by their quarters' bit counts, and the least and most of these in each part."""
    quarters = np.bitwise_count(prints.view(np.uint16).reshape(-1, 4)).astype(np.int8)
    order = np.lexsort(quarters.T[::-1])
    cuts = np.arange(0, len(prints), PART)
    quarters = quarters[order]
    return order, np.minimum.reduceat(quarters, cuts), np.maximum.reduceat(quarters, cuts)


def tile_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever is connected by pairs of ``left`` and ``right`` within ``radius`` bits."""
    (rows, row_least, row_most), (columns, column_least, column_most) = _parts(left), _parts(right)
    gap = np.maximum(row_least[:, None] - column_most, column_least - row_most[:, None]).clip(0).sum(axis=2)
    both = np.concatenate([left, right])
    a, b, held = [], [], 0

    def contract() -> tuple[np.ndarray, np.ndarray]:
        label = representatives(len(both), np.concatenate(a or [rows[:0]]), np.concatenate(b or [rows[:0]]))
        node = np.flatnonzero(label != np.arange(len(both)))
        return node, label[node]

    for i, j in zip(*np.nonzero(gap <= radius)):
        row, column = rows[i * PART:(i + 1) * PART], columns[j * PART:(j + 1) * PART]
        x, y = np.nonzero(np.bitwise_count(left[row][:, None] ^ right[column]) <= radius)
        a.append(row[x])
        b.append(column[y] + len(left))
        held += len(x)
        if held > 1_000_000:
            (a, b), held = ([side] for side in contract()), 0
    node, label = contract()
    return both[node], both[label]


def close_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other."""
    ones = F.bit_count("fingerprint").cast("int")
    sizes = {row.ones: row.n for row in prints.groupBy(ones.alias("ones")).agg(F.count("*").alias("n")).collect()}
    tiles = [math.ceil(sizes.get(count, 0) / TILE) for count in range(65)]  # by bit count
    tile = F.pmod(F.xxhash64("fingerprint"), F.get(F.lit(tiles), F.col("ones"))).cast("int")
    table = stored(
        prints.select("fingerprint", ones.alias("ones")).groupBy("ones", tile.alias("tile"))
        .agg(F.collect_list("fingerprint").alias("prints")), "fingerprint-tiles")

    def partners(first: int, last: int):
        """Every tile whose bit count is that of the row plus ``first`` to ``last``."""
        counts = F.sequence(F.greatest(F.col("ones") + first, F.lit(0)), F.least(F.col("ones") + last, F.lit(64)))
        held = F.filter(counts, lambda count: F.get(F.lit(tiles), count) > 0)
        return F.inline(F.flatten(F.transform(held, lambda count: F.transform(
            F.sequence(F.lit(0), F.get(F.lit(tiles), count) - 1),
            lambda other: F.struct(count.alias("other_ones"), other.alias("other_tile"))))))

    pairs = sum(n * m for i, n in enumerate(tiles) for m in tiles[i:i + radius + 1])
    tasks, pair = math.ceil(pairs / PAIRS_PER_TASK) or 1, ["ones", "tile", "other_ones", "other_tile"]
    left = table.select("ones", "tile", "prints", partners(0, radius))
    right = table.select(F.col("ones").alias("o"), F.col("tile").alias("t"), F.col("prints").alias("other_prints"),
                         partners(-radius, 0)).select(F.col("other_ones").alias("ones"), F.col("other_tile").alias("tile"),
                                                      F.col("o").alias("other_ones"), F.col("t").alias("other_tile"), "other_prints")
    once = (F.col("ones") < F.col("other_ones")) | (F.col("tile") <= F.col("other_tile"))
    met = left.where(once).repartition(tasks, *pair).join(right.where(once).repartition(tasks, *pair), pair)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for prints, others in zip(batch.column(0), batch.column(1)):
                a, b = tile_links(*(side.values.to_numpy().view(np.uint64) for side in (prints, others)), radius)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return met.select("prints", "other_prints").mapInArrow(run, "a long, b long")


def near_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", radius: int = 4) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id``, the smallest key reachable over close fingerprints."""
    marked = stored(fingerprints(docs, key, text), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min(key).alias("first")), "distinct-fingerprints")
    joined = connected_components(close_fingerprints(distinct, radius))
    classes = distinct.join(joined, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    named = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    found = stored(classes.join(named, "component").select(F.col("fingerprint").alias("of"), "component_id"), "components")
    return marked.join(found, F.col("fingerprint") == F.col("of")).select(key, "fingerprint", "component_id")
