"""Aligning the tokens of a byte-level BPE vocabulary with those of a sentence-piece vocabulary.

Both tokenizers cut the same bytes. Where tokens of both end at the same byte of a
document, the tokens since the last such place form a group, and the two tokens
that end there are linked. How often two ids are linked in the whole corpus tells
which tokens stand for each other.

Everything runs on Arrow arrays: token lists are flattened with their documents,
running sums of token lengths give each token's end, a hash join on document and
end finds the links, and partial counts per id pair are merged by Spark. The
shorter token of a link is the end of the longer one, so the number of id pairs is
bounded by the vocabularies, not by the corpus.

Defined cases: a text that is null or empty has no tokens, and neither has one that
the piece vocabulary cannot spell (it writes U+2581 for a space); repeated rows
count and come back once each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from voltcast.llm.common import stored
from voltcast.llm.units import UNITS_AT_ONCE, ByteLevelTokenizer, UnitEncoder, groups

SPACE_MARK = "▁"
# Links that are joined with the counts, or counted, at once.
LINKS_AT_ONCE = 100_000
# Units are held with the tokens of both vocabularies.
MAX_KNOWN_UNITS = 150_000


class PieceTokenizer:
    """A sentence-piece model with byte fallback that puts a space before every text."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = range(self.model.get_piece_size())
        self.token_bytes = np.array([
            1 if self.model.is_byte(i) else len(self.model.id_to_piece(i).replace(SPACE_MARK, " ").encode()) for i in pieces])

    def encode(self, units: Sequence[str]) -> np.ndarray:
        found, start = [], 0
        for stop, unit in enumerate(units, 1):
            # White space at the end of a unit would join that of the next one.
            if stop - start == UNITS_AT_ONCE or stop == len(units) or unit[-1].isspace():
                # The model puts its space before the full stop, not before the first unit; both are cut off again.
                ids = np.array(self.model.encode("." + "".join(units[start:stop])), np.int32)
                found.append(ids[np.searchsorted(np.cumsum(self.token_bytes[ids[:2]]), 2) + 1:])
                start = stop
        return np.concatenate(found)


@lru_cache(maxsize=1)
def _encoder(byte_level: str, pieces: bytes) -> UnitEncoder:
    """The encoder of both vocabularies; kept for the next task of the same worker."""
    return UnitEncoder(ByteLevelTokenizer(Tokenizer.from_str(byte_level)), PieceTokenizer(pieces),
                       max_known=MAX_KNOWN_UNITS)


def _token_ends(ids: np.ndarray, ends: np.ndarray, token_bytes: np.ndarray) -> pa.Table:
    """One row per token: document, end byte within it, position among all tokens, and id."""
    lists = pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), ids)
    doc, flat = pc.list_parent_indices(lists), pc.list_flatten(lists)
    running = pc.cumulative_sum(pa.array(token_bytes[flat.to_numpy()]))
    before = np.r_[0, running.to_numpy()][np.r_[0, ends[:-1]]]  # bytes of all earlier documents
    return pa.table({"doc": doc, "end": pc.subtract(running, pc.take(pa.array(before), doc)),
                     "position": np.arange(len(flat)), "id": flat})


def _joined(ids: pa.Array, stops: np.ndarray) -> pa.Array:
    """Decimal ids joined by commas, one text per group; ``stops`` says where the groups end."""
    return pc.binary_join(pa.ListArray.from_arrays(np.r_[0, stops].astype(np.int32), pc.cast(ids, pa.string())), ",")


def align_texts(texts: list[str], encoder: UnitEncoder) -> list[pa.Array]:
    """Columns of :func:`align` for ``texts``, without their key."""
    known = [" " + text if text and SPACE_MARK not in text else "" for text in texts]
    (a_ids, a_ends), (b_ids, b_ends) = encoder(known)
    a, b = (_token_ends(ids, ends, tokenizer.token_bytes)
            for ids, ends, tokenizer in zip((a_ids, b_ids), (a_ends, b_ends), encoder.tokenizers))
    links = a.join(b, ["doc", "end"], join_type="inner", left_suffix="_a", right_suffix="_b", use_threads=False).sort_by(
        [("position_a", "ascending"), ("position_b", "ascending")]).combine_chunks()
    stops = [links.column(f"position_{side}").to_numpy() + 1 for side in "ab"]
    pairs = pc.binary_join_element_wise(_joined(a["id"].combine_chunks(), stops[0]), _joined(b["id"].combine_chunks(), stops[1]), "|")
    bounds = np.searchsorted(links.column("doc").to_numpy(), np.arange(len(texts) + 1)).astype(np.int32)
    linked = [pa.ListArray.from_arrays(bounds, links.column(f"id_{side}").combine_chunks()) for side in "ab"]
    return [pa.array(np.diff(a_ends, prepend=0)), pa.array(np.diff(b_ends, prepend=0)),
            pc.binary_join(pa.ListArray.from_arrays(bounds, pairs), ";"), *linked]


def align(docs: DataFrame, byte_level: str, pieces: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of a space and each text by both vocabularies, cut into groups.

    ``byte_level`` is a tokenizer definition (JSON), ``pieces`` a sentence-piece
    model. Returns ``key``, ``n_a`` and ``n_b`` (tokens of either), ``groups``
    (``a1,a2|b1;a3|b2,b3``: ids in order) and the linked ids in order, ``linked_a``
    and ``linked_b``.
    """
    models = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))
    source = docs.select(docs[key].alias(key), docs[text].alias("text"))
    names = [key, "n_a", "n_b", "groups", "linked_a", "linked_b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(*models.value)
        for batch in batches:
            at = 0
            for group in groups(t.as_py() for t in batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(group)), *align_texts(group, encoder)], names)
                at += len(group)
                pa.default_memory_pool().release_unused()
        encoder.forget()

    return source.mapInArrow(run, f"`{key}` {source.schema[0].dataType.simpleString()}, n_a long, n_b long, groups string, "
                                  "linked_a array<int>, linked_b array<int>")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut so that each holds about ``LINKS_AT_ONCE`` links; their second last column lists links."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.list_value_length(batch.column(batch.num_columns - 2)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, done + LINKS_AT_ONCE, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each id pair (``a``, ``b``) is linked in the corpus, and whether that is the most for its ``b``."""

    def counted(parts: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(parts).group_by(["a", "b"], use_threads=False).aggregate([("n", "sum")])
        return sums.select(["a", "b", "n_sum"]).rename_columns(["a", "b", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, waiting = [], 0
        for batch in batches:
            parts.append(pa.table({"a": batch.column(0), "b": batch.column(1), "n": np.ones(batch.num_rows, np.int64)}))
            waiting += batch.num_rows
            if waiting > LINKS_AT_ONCE:
                parts, waiting = [counted(parts)], 0
        if parts:
            yield from counted(parts).to_batches()

    # One row per link keeps Arrow batches small, however long the documents are.
    links = aligned.select(F.inline(F.arrays_zip(F.col("linked_a").alias("a"), F.col("linked_b").alias("b"))))
    counts = links.mapInArrow(run, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b")))


def _pair_key(a, b):
    """One 64-bit number per id pair, from columns or arrays."""
    return a * 2**32 + b


def with_link_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with counts in place of its links.

    ``n_links`` counts them, ``n_best`` those whose pair is the most frequent of
    its ``b``, and ``count_sum`` adds up how often their pairs are linked.
    """
    # One row per id pair, so bounded by the vocabularies; in order of the pairs, so that links find theirs by bisection.
    found = counts.select(_pair_key(F.col("a").cast("long"), F.col("b")).alias("pair"), "n", "best").toArrow().sort_by("pair")
    table = aligned.sparkSession.sparkContext.broadcast([found[c].to_numpy() for c in ("pair", "n", "best")])
    columns = [c for c in aligned.columns if c not in ("linked_a", "linked_b")]
    kinds = {f.name: f.dataType.simpleString() for f in aligned.schema}
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in columns) + ", n_links long, n_best long, count_sum long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = table.value
        for batch in _slices(batches):
            a, b = batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)
            doc = pc.list_parent_indices(a).to_numpy()
            rows = np.searchsorted(pairs, _pair_key(a.flatten().to_numpy().astype(np.int64), b.flatten().to_numpy()))
            found = np.zeros((3, batch.num_rows), np.int64)
            for sums, values in zip(found, (1, best[rows], n[rows])):
                np.add.at(sums, doc, values)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *map(pa.array, found)],
                                             [*columns, "n_links", "n_best", "count_sum"])

    return aligned.select(*columns, "linked_a", "linked_b").mapInArrow(run, schema)


def groups_digest(groups: Column) -> Column:
    """SHA-256 of the groups' text; empty for a document without tokens."""
    return F.when(groups == "", "").otherwise(F.sha2(groups, 256))


def alignment_summary(docs: DataFrame, byte_level: str, pieces: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: numbers of tokens, groups and links, a digest of the groups, and how usual its links are."""
    aligned = stored(align(docs, byte_level, pieces, key, text).select(
        key, "n_a", "n_b", groups_digest(F.col("groups")).alias("groups_sha256"), "linked_a", "linked_b"), "alignment")
    return with_link_counts(aligned, count_links(aligned)).select(
        key, "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
