"""Whitening, SimHash groups and token alignment against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voltcast.llm import alignment, queries, simhash, whitening

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def tables(spark, folder, **frames):
    for name, frame in frames.items():
        frame.coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(5)
    made = [[rng.gauss(0.1 * i, 0.2 + 0.1 * i) for i in range(5)] for _ in range(80)]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf, 0.0, 0.0, 0.0, 0.0], [3000.5] * 5, [-1e-9] * 5, [0.25]]
    return made + odd + made[:1] * 40


def test_whitening_matches_exact_covariance(spark, tmp_path, vectors):
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").withColumn("n", F.lit("clash"))
    got = queries.whitened_vectors(spark, tables(spark, tmp_path, embeddings=rows)).collect()
    grid = {}
    for i, vector in enumerate(vectors):
        if vector is not None and all(c is not None and math.isfinite(c) for c in vector):
            grid[i] = tuple(math.floor(64 * c) + 1_000_000 for c in vector + [0.0] * (5 - len(vector)))
    fitted = sorted(set(grid.values()))
    n, sums = len(fitted), [sum(column) for column in zip(*fitted)]
    exact = np.array([[float(sum((Fraction(x[i]) - Fraction(sums[i], n)) * (Fraction(x[j]) - Fraction(sums[j], n)) for x in fitted) / n)
                       for j in range(5)] for i in range(5)])
    values = np.linalg.eigvalsh(exact)[::-1]
    assert sorted((r.vec_id, r.component) for r in got) == sorted((i, c) for i in grid for c in range(1, 6))
    white = {}
    for r in got:
        assert r.n == n and r.identity_error < 1e-9
        assert r.deviation == sum((n * x - s) ** 2 for x, s in zip(grid[r.vec_id], sums))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        white.setdefault(grid[r.vec_id], {})[r.component] = r.whitened
    measured = np.array([[white[x][c] for c in range(1, 6)] for x in fitted])
    assert np.abs(measured.T @ measured / n - np.eye(5)).max() < 1e-9


def test_whitening_without_variance_or_rows(spark):
    schema = "vec_id long, embedding array<float>"
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 3.0]), (2, [1.0, 3.0])], schema)).collect()
    assert sorted((r.vec_id, r.n, abs(r.whitened[0]), r.whitened[1]) for r in same) == [(1, 2, 1.0, None), (2, 2, 1.0, None), (2, 2, 1.0, None)]
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None)], schema)).count() == 0


def test_block_moments_are_exact_for_wide_ranges():
    rows = np.array([[2**55, -3], [5, 2**54], [-(2**55), 0]])
    ones = np.c_[np.ones(3, int), rows].astype(object)
    assert (whitening.block_moments(rows) == ones.T @ ones).all()


def brute_fingerprint(text):
    words = WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    size = min(4, len(words))
    runs = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark, tmp_path):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choice("abÉßde") for _ in range(5)) for _ in range(200)]
    base = " ".join(rng.choices(vocabulary, k=3000))
    near = [base.replace(vocabulary[i], vocabulary[i + 1], 2) for i in range(60)]
    texts = near + [None, "", " \n", "one", "ONE", "É one", "a b c", "a b c d", "a  b\x0bc\td"] + [
        " ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(60)] + [base] * 20
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(7, texts[7], "x"), (None, "alone", "x"), (None, base, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    prints = [brute_fingerprint(t) for _, t, _ in rows]
    root = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i, x in enumerate(prints):
            for j, y in enumerate(prints):
                if (x ^ y).bit_count() <= 4 and root[i] > root[j]:
                    root[i], changed = root[j], True
    ids = {r: [row[0] for row, other in zip(rows, root) if other == r and row[0] is not None] for r in set(root)}
    expected = Counter((row[0], f"{p:016x}", min(ids[r], default=None)) for row, p, r in zip(rows, prints, root))
    assert len({p for p in prints[:60]}) > 5  # different fingerprints that are linked
    assert Counter(map(tuple, queries.simhash_groups(spark, tables(spark, tmp_path, documents=docs)).collect())) == expected
    assert simhash.near_documents(docs.limit(0)).count() == 0


def test_tiles_are_compared_with_each_other(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(20)]
    made = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for c in centres for _ in range(12)})
    signed = [x - 2**64 if x >= 2**63 else x for x in made]
    links = simhash.close_fingerprints(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), 4).collect()
    place = {x: i for i, x in enumerate(signed)}
    found = simhash.representatives(len(made), np.array([place[r.a] for r in links]), np.array([place[r.b] for r in links]))
    pairs = np.array([(i, j) for i, x in enumerate(made) for j, y in enumerate(made) if (x ^ y).bit_count() <= 4])
    assert (found == simhash.representatives(len(made), *pairs.T)).all()


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def brute_alignment(text, a, b):
    """Groups of (A ids, B ids) by walking both tokenizations byte by byte."""
    from voltcast.llm.units import byte_alphabet

    if not text:
        return []
    byte_of = {char: i for i, char in enumerate(byte_alphabet())}
    tokens_a = [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    spelled = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    tokens_b = [(i, spelled(i)) for i in b.encode(text)]
    if b"".join(t for _, t in tokens_a) != (" " + text).encode() or b"".join(t for _, t in tokens_b) != (" " + text).encode():
        return []
    ends = [set(np.cumsum([len(t) for _, t in tokens]).tolist()) for tokens in (tokens_a, tokens_b)]
    shared, groups, at = ends[0] & ends[1], [], [0, 0]
    for stop in sorted(shared):
        group = []
        for side, tokens in enumerate((tokens_a, tokens_b)):
            part = []
            while at[side] < stop:
                i, spelling = tokens.pop(0)
                part.append(i)
                at[side] += len(spelling)
            group.append(part)
        groups.append(tuple(group))
    return groups


def test_alignment_matches_brute_force(spark, tmp_path, vocabularies):
    rng = random.Random(4)
    parts = ["The ", "tokenizers", " ", "  ", "\n", "\r\n", "});\r\n", "\t", "\x1c", "\xa0", "　", "é", "é", "漢字", "🙂", "don't", "'s",
             ", ", ".", "1234", "<|endoftext|>", "<s>", "<0x41>", "\x00", "naïve ", "ing", "_", "²"]
    texts = [None, "", " ", "\n", "a▁b", "x" * 3000, "The cat sat on the mat. " * 400] + [
        "".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(150)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(3, texts[3], 1), (None, "The end", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int")
    aligned = [brute_alignment(t, *vocabularies) for _, t, _ in rows]
    count = Counter((a[-1], b[-1]) for groups in aligned for a, b in groups)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    expected = []
    for (i, _, _), groups in zip(rows, aligned):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        links = [count[a[-1], b[-1]] for a, b in groups]
        expected.append((i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(groups),
                         sum(count[a[-1], b[-1]] == most[b[-1]] for a, b in groups), sum(links),
                         hashlib.sha256(text.encode()).hexdigest() if text else ""))
    got = queries.aligned_tokens(spark, tables(spark, tmp_path, documents=docs)).collect()
    assert Counter(map(tuple, got)) == Counter(expected)


def test_alignment_of_no_documents(spark, vocabularies):
    docs = spark.createDataFrame([], "doc_id long, text string")
    a, b = vocabularies
    assert alignment.alignment_summary(docs, a.to_str(), b.serialized_model_proto()).count() == 0
