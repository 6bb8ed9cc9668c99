"""Tokenizing texts unit by unit, so that every distinct unit is tokenized only once.

A unit is a word with the white space before it and the punctuation after it. No
token of the supported vocabularies joins a space or a line feed to the visible
character before it, so the tokens of a text are the tokens of its units.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, count, islice
from typing import Protocol

import numpy as np
import regex
from tokenizers import Tokenizer, pre_tokenizers

UNIT = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
# The split pattern of byte-level BPE vocabularies: merges never cross its matches.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Texts are encoded in groups of about this many characters.
GROUP_CHARS = 300_000
# Known units are forgotten when there are more than this.
MAX_KNOWN_UNITS = 250_000
# Tokenizers are fastest on short inputs.
UNITS_AT_ONCE = 100


def byte_alphabet() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class UnitTokenizer(Protocol):
    """What :class:`UnitEncoder` needs: bytes per token id, and the ids of units that follow each other."""

    token_bytes: np.ndarray

    def encode(self, units: Sequence[str]) -> np.ndarray: ...


class ByteLevelTokenizer:
    """A byte-level BPE model fed with pieces that are already spelled in its byte alphabet."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        tokenizer.encode_special_tokens = True
        tokenizer.pre_tokenizer = pre_tokenizers.Split("\n", "removed")  # the alphabet has no line feed
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.token_bytes[i] = len(token)
        # Byte 255, which UTF-8 never uses, separates pieces.
        self.spelling = np.array([ord(char) for char in byte_alphabet()], "<u2")
        self.spelling[255] = ord("\n")

    def _spell(self, pieces: list[str]) -> str:
        joined = "\udcff".join(pieces).encode("utf-8", "surrogateescape")
        return self.spelling[np.frombuffer(joined, np.uint8)].tobytes().decode("utf-16-le")

    def encode(self, units: Sequence[str]) -> np.ndarray:
        texts = [self._spell([piece for unit in units[i:i + UNITS_AT_ONCE] for piece in PIECE.findall(unit)])
                 for i in range(0, len(units), UNITS_AT_ONCE)]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.concatenate([np.array(e.ids, np.int32) for e in found])


def pick(flat: np.ndarray, ends: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists ``rows`` of a ragged table, joined, and where each of them ends."""
    picked = sizes[rows]
    stops = np.cumsum(picked)
    return flat[np.arange(picked.sum()) + np.repeat(ends[rows] - stops, picked)], stops


class UnitEncoder:
    """Encodes texts with one or more tokenizers by looking up their units."""

    def __init__(self, *tokenizers: UnitTokenizer, max_known: int = MAX_KNOWN_UNITS):
        self.tokenizers, self.max_known = tokenizers, max_known
        self.forget()

    def forget(self) -> None:
        """Drops all units; called at the end of a task, so that an idle worker holds only its tokenizers."""
        self.known: dict[str, int] = defaultdict(count().__next__)  # numbers new units as they come
        self.tables = [(np.zeros(0, np.int32), np.zeros(0, np.int64)) for _ in self.tokenizers]

    def _learn(self, new: list[str]) -> None:
        """Tokenizes ``new`` units one after another; token lengths tell where each unit ends."""
        unit_ends = np.cumsum([len(unit) if unit.isascii() else len(unit.encode()) for unit in new])
        for i, tokenizer in enumerate(self.tokenizers):
            ids, (flat, known_ends) = tokenizer.encode(new), self.tables[i]
            token_ends = np.cumsum(tokenizer.token_bytes[ids])
            ends = np.searchsorted(token_ends, unit_ends, side="right")
            if not (token_ends[ends - 1] == unit_ends).all():
                raise ValueError("the tokenizer changes texts or joins words, so they cannot be encoded by units")
            self.tables[i] = np.r_[flat, ids], np.r_[known_ends, len(flat) + ends]

    def __call__(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer, the ids of all texts, joined, and where each text ends."""
        if len(self.known) > self.max_known:
            self.forget()
        parts = [UNIT.findall(text) for text in texts]
        before, text_ends = len(self.known), np.cumsum([len(part) for part in parts])
        rows = np.fromiter(map(self.known.__getitem__, chain.from_iterable(parts)), np.int64, text_ends[-1])
        if new := len(self.known) - before:
            self._learn([*islice(reversed(self.known), new)][::-1])
        found = []
        for flat, ends in self.tables:
            ids, stops = pick(flat, ends, np.diff(ends, prepend=0), rows)
            found.append((ids, np.r_[0, stops][text_ends]))
        return found


def groups(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Texts in groups of about ``GROUP_CHARS`` characters, so that working memory stays small."""
    group, chars = [], 0
    for text in texts:
        group.append(text or "")
        chars += len(group[-1])
        if chars > GROUP_CHARS:
            yield group
            group, chars = [], 0
    if group:
        yield group
