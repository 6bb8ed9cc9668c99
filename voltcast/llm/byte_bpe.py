"""Byte-level BPE encoding and decoding of whole texts.

The ``tokenizers`` library encodes Arrow batches with a model built from a
table of byte-string ranks. Byte-level models work on an alphabet of 256
printable characters, one per byte; decoding reverses that table. A token may
hold part of a character: decoding returns bytes, so any cut of the ids joins
up again without loss.

Defined cases: a null text counts as empty and has no ids; a null id list gives
empty bytes; special tokens are never produced.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from voltcast.llm.units import GROUP_CHARS, ByteLevelTokenizer, UnitEncoder, byte_alphabet, groups, pick


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a ``.tiktoken`` rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def build_tokenizer(ranks: dict[bytes, int]) -> str:
    """A tokenizer definition (JSON) that merges like the rank table does.

    The table joins any two neighbours whose bytes together are a token, lowest
    rank first; so each token contributes every way of cutting it in two.
    """
    alphabet = byte_alphabet()
    spell = {token: "".join(alphabet[b] for b in token) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.get):
        cuts = [(token[:i], token[i:]) for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        merges += [(spell[a], spell[b]) for a, b in sorted(cuts, key=lambda cut: (ranks[cut[0]], ranks[cut[1]]))]
    model = models.BPE(vocab={spell[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True)
    return Tokenizer(model).to_str()


@lru_cache(maxsize=1)
def _vocabulary(definition: str) -> tuple[UnitEncoder, np.ndarray, np.ndarray]:
    """Encoder, bytes of all tokens by id, and bytes per token; kept for the next task of the same worker."""
    model = ByteLevelTokenizer(Tokenizer.from_str(definition))
    byte_of = {char: byte for byte, char in enumerate(byte_alphabet())}
    tokens = sorted((i, token) for token, i in model.tokenizer.get_vocab().items())
    return UnitEncoder(model), np.array([byte_of[char] for _, token in tokens for char in token], np.uint8), model.token_bytes


def first_characters(text: str, token_bytes: np.ndarray) -> np.ndarray:
    """The character that holds the first byte of each token."""
    begins = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80  # not a continuation byte
    return (np.cumsum(begins) - 1)[np.cumsum(token_bytes) - token_bytes]


def encode(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text",
           offsets: bool = False) -> DataFrame:
    """``key`` and ``ids`` of every text; with ``offsets``, also the character at which each token starts.

    Tokens that share a split character start at that same character.
    """
    definition = docs.sparkSession.sparkContext.broadcast(build_tokenizer(ranks))
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = source.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _, token_bytes = _vocabulary(definition.value)
        for batch in batches:
            at = 0
            for group in groups(t.as_py() for t in batch.column(1)):
                [(ids, ends)] = encoder(group)
                bounds = np.r_[0, ends].astype(np.int32)
                columns = [batch.column(0).slice(at, len(group)), pa.ListArray.from_arrays(bounds, ids)]
                if offsets:
                    starts = [first_characters(t, token_bytes[ids[a:b]])
                              for t, a, b in zip(group, bounds[:-1], bounds[1:])]
                    columns.append(pa.ListArray.from_arrays(bounds, np.concatenate(starts).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(columns, [key, "ids", "starts"][:len(columns)])
                at += len(group)
        encoder.forget()

    return source.mapInArrow(run, f"`{key}` {kind}, ids array<int>" + ", starts array<int>" * offsets)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with a binary column ``decoded``: the bytes its ``ids`` stand for."""
    definition = encoded.sparkSession.sparkContext.broadcast(build_tokenizer(ranks))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema) + ", decoded binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, flat, sizes = _vocabulary(definition.value)
        ends = np.cumsum(sizes)
        for batch in batches:
            column, texts = batch.column(batch.schema.get_field_index("ids")), []
            for ids in column:
                tokens = ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int32)
                texts.append(b"".join(pick(flat, ends, sizes, tokens[i:i + GROUP_CHARS])[0].tobytes()
                                      for i in range(0, len(tokens), GROUP_CHARS)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, schema)


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas, to compare encodings without shipping them."""
    return F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)
