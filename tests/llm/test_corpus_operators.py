"""Corpus operators against brute force, round trips and held-out labels, on small made-up texts."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltcast.llm import (byte_bpe, chosen_path, host_rules, lookup_shards, mixing, pseudonyms, quality_grades,
                          topk_search, toxicity, warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size long, block string"  # the last two clash with inner names


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 8))) for _ in range(300)]
    made = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(60)]
    long = " ".join(rng.choices(vocabulary, k=20_000))
    near = made[5] + " " + made[6] + " " + made[7]
    odd = [None, "", " \n\t ", "one", "a  b\n\na  b\n", "x " * 400, long, made[0], made[0], near, near + " end",
           near.replace(" ", "\n"), "#$% * |" * 30]
    return made + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "hot", "hot", "b"][i % 4], 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_rule_counts_match_brute_force(docs, empty, texts):
    for row in host_rules.judge(docs).select("doc.doc_id", "rules.*").collect():
        text = texts[row.doc_id] or ""
        words, at = WORD.findall(text), defaultdict(list)
        for i in range(len(words) - 7):
            at[tuple(words[i:i + 8])].append(i)
        covered = {i + k for places in at.values() if len(places) > 1 for i in places for k in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row.kept and row.base_failed)
    assert host_rules.judge(empty).count() == 0


def test_documents_are_judged_by_their_own_failures_and_their_host(spark):
    good = " ".join(f"word{i}" for i in range(40))
    symbols, lines = good + " #####", "\n".join([good] + ["again"] * 5)
    made = {"average": [good] * 240 + ["short"] * 40 + [symbols] * 10 + [lines] * 10,
            "junk": [good] * 30 + ["short"] * 270, "clean": [good] * 998 + [symbols, "short"]}
    rows = [(text, host) for host, texts in made.items() for text in texts]
    judged = host_rules.judge(spark.createDataFrame(rows, "text string, source string"))
    kept = Counter((r.source, r.text) for r in judged.where("rules.kept").select("doc.*").collect())
    assert kept == {("average", good): 240, ("junk", good): 30, ("clean", good): 998, ("clean", symbols): 1}


def _ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_encoding_equals_the_rank_table_and_decodes_to_the_text(spark, docs, empty, texts):
    import tiktoken

    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = _ranks()
    expected = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    odd = ["a  b   c", "  x", "tab\t\n y ", "日本語 text 😀😀", "it's <|endoftext|>", "a  b", "é"]
    more = docs.select("doc_id", "text").union(
        spark.createDataFrame(list(enumerate(odd, 1000)), "doc_id long, text string"))
    source = dict(enumerate(texts)) | dict(enumerate(odd, 1000))
    for row in byte_bpe.decode(byte_bpe.encode(more, ranks, offsets=True), ranks).collect():
        text = source[row.doc_id] or ""
        assert row.ids == expected.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        assert row.starts == expected.decode_with_offsets(row.ids)[1] or "😀" in text or "日" in text
    assert byte_bpe.decode(byte_bpe.encode(empty, ranks), ranks).count() == 0


def test_pseudonyms_keep_format_and_links(spark):
    # Personal data made up for this test.
    values = ["4111 1111 1111 1111", "4785380592391139", "+1 (743) 555-3824", "DE89 3704 0044 0532 0130 00",
              "123-45-6789", "152.143.123.131", "1985-02-17", "29.02.2000", "ann.b7@mail.example.com"]
    left = ["4111111111111112", "2001-02-30", "666-45-6789", "300.1.1.1", "version 1.2", "", None]
    rows = [(i, v and f"see {v}, twice {v}.") for i, v in enumerate(values + left)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = [r.p for r in frame.select(pseudonyms.pseudonymize(F.col("text"), "key").alias("p"), "doc_id")
             .orderBy("doc_id").collect()]
    for value, result in zip(values, found):
        first, second = re.fullmatch(r"see (.*), twice (.*)\.", result["text"]).groups()
        assert first == second != value and result["replaced"] == 2
        assert re.sub(r"\d", "9", first) == re.sub(r"\d", "9", value) or "@" in value or value.count(".") == 3
    assert [r["text"] for r in found[len(values):]] == [t for _, t in rows[len(values):]]
    once = spark.createDataFrame([(r["text"],) for r in found], "text string")
    again = once.select(pseudonyms.pseudonymize(F.col("text"), "other key").alias("p"))
    assert sum(r.p["replaced"] for r in again.collect()) == 2 * len(values)  # pseudonyms are valid values themselves


def test_telephone_numbers_with_any_area_code_are_permuted(spark):
    # Telephone numbers made up for this test.
    forms = ["+1 ({}) {}-7713", "+1{}{}7713", "+1-{}-{}-7713", "({}) {}-7713", "1 ({}) {}-7713"]
    values = [form.format(*codes) for form in forms for codes in (("017", "555"), ("117", "055"), ("743", "155"), ("743", "555"))]
    found = spark.createDataFrame([(v,) for v in values + ["017 555 7713"]], "text string").select(
        "text", pseudonyms.pseudonymize(F.col("text"), "key").alias("p")).collect()
    codes = lambda text: [int(re.sub(r"\D", "", text)[-10:][i:i + 3]) for i in (0, 3)]
    for text, (fresh, replaced) in found[:-1]:
        assert replaced == 1 and fresh != text and re.sub(r"\d", "9", fresh) == re.sub(r"\d", "9", text)
        assert (min(codes(fresh)) >= 200) == (min(codes(text)) >= 200)
    assert found[-1].p["text"] == "017 555 7713"  # neither country code nor brackets
    # Different numbers never meet in one pseudonym.
    numbers = spark.range(0, 1_000_000, 37).select(F.format_string(
        "+1 (%03d) %03d-7713", F.floor(F.col("id") / 1000), F.col("id") % 1000).alias("n"))
    assert numbers.select(pseudonyms._nanp("key", F.col("n")).alias("n")).distinct().count() == numbers.count()


def test_dates_of_a_century_are_permuted(spark):
    days = spark.range(36_524).select(F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")),
                                                    "yyyy-MM-dd").alias("d"))
    fresh = days.select(pseudonyms._date("key", F.col("d")).alias("d"))
    assert fresh.distinct().count() == 36_524 and fresh.agg(F.min("d")).first()[0] == "1900-01-01"


def test_mix_meets_targets(docs, empty, texts):
    rows, taken, target = mixing.plan_mix(docs).collect(), Counter(), {}
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        assert r.size == len(WORD.findall(texts[r.doc_id] or "")) and len(r.shards) <= 3
        taken[r.source] += r.size * len(r.shards)
        target[r.source] = r.target
    # Documents are taken whole: what room is left would not hold another one.
    most = {s: max(len(r.shards) for r in rows if r.source == s) for s in target}
    for r in rows:
        room = target[r.source] - taken[r.source]
        assert room >= 0 and (len(r.shards) == most[r.source] or r.size > room)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.shards) for r in rows)
    assert mixing.mix(empty).count() == 0


def test_splitting_tree_hands_out_every_block_once():
    draws = np.array([5, 0, 1000, 37])
    quotas = [mixing.shard_quotas(draws, 7, s, seed=1) for s in range(7)]
    assert (sum(q for q, _ in quotas) == draws).all()
    for (q, before), (_, after) in zip(quotas, quotas[1:]):
        assert (before + q == after).all()
    assert mixing.fill_targets([100, 10, 0], [1, 2, 3], 110) == [80.0, 30.0, 0.0]


def test_archives_round_trip(spark):
    pages = [(1, "http://a/", "<p>é</p>\r\n\r\nWARC/1.1\r\n"), (2, "http://b/\r\nX: 1", None), (3, None, ""),
             (4, "http://c/", "<p>é</p>\r\n\r\nWARC/1.1\r\n"), (5, "http://d/", "x" * 200_000)]
    frame = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, digest string")
    path = f"{spark.sparkContext.getCheckpointDir()}/archive-test-{random.random()}"
    warc.write_archives(warc.resolve_revisits(frame), path)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    last = {(html or ""): i for i, _, html in pages}
    for i, _, html in pages:
        payload, original = (html or "").encode(), last[html or ""]
        assert got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if original == i else ("revisit", original))
        assert bytes(got[i].payload) == (payload if original == i else b"")


def test_near_duplicates_match_brute_force(docs, empty, texts):
    def shingles(text):
        words = WORD.findall(text or "")
        width = min(5, len(words))
        return frozenset(tuple(words[i:i + width]) for i in range(len(words) - width + 1)) if words else None

    sets = [shingles(t) for t in texts]
    alike = lambda a, b: a and b and len(a & b) >= 0.8 * len(a | b)
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j in range(len(texts)) if i == j or alike(sets[i], sets[j])) for i in range(len(texts))]
    links = [len({s for s in sets if s != sets[i] and alike(sets[i], s)}) for i in range(len(texts))]
    got = {r.doc_id: (r.class_id, r.n_links) for r in chosen_path.near_duplicates(docs).collect()}
    assert got == {i: (label[i], links[i]) for i in range(len(texts))}
    kept = chosen_path.drop_near_duplicates(docs)
    assert {r.doc_id for r in kept.collect()} == set(label) and kept.columns == docs.columns
    assert chosen_path.near_duplicates(empty).count() == 0


def test_low_similarity_makes_all_the_runs_it_needs(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=7))
    rows = []
    for i in range(60):  # 100 words in common of 200: 96 of 292 shingles
        shared = [word() for _ in range(100)]
        rows += [(2 * i + j, " ".join(shared + [word() for _ in range(98)])) for j in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = chosen_path.near_duplicates(docs, similarity=0.3, recall=0.99).collect()
    assert chosen_path.runs_needed(0.3, 0.99) > chosen_path.POSITIONS // 2 - 1
    assert sum(r.class_id == r.doc_id // 2 * 2 for r in found) >= 0.98 * len(rows)


def test_block_pairs_of_one_group_are_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(chosen_path, "BLOCK_SETS", 10)
    texts = [f"a b c d e f g h i j k l m n o p q r s t {i}" for i in range(60)]
    members = spark.createDataFrame([(chosen_path._set_id(chosen_path.shingles(t)), 1, t) for t in texts],
                                    "set_id long, group long, text string")
    links = chosen_path._verify(members, 0.8).withColumn("task", F.spark_partition_id())
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # else a test's few rows end up in one task
    try:
        assert links.select("task").distinct().count() > 1
    finally:
        spark.conf.unset(coalesce)
    assert {r.n for r in links.groupBy("set_id").agg(F.sum("links").alias("n")).collect()} == {59}


def test_classifiers_on_held_out_texts(spark, empty):
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(200)]
    rows = []
    for i in range(600):
        text = rng.choices(words, k=rng.randint(20, 60))
        grade = i % 3
        text += ["vileword"] * (grade == 1) + ["!!", "%%"] * 20 * (grade == 0)
        rows.append((i, " ".join(text), grade))
    rows += [(1000, None, None), (1001, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    seen = frame.where("doc_id % 4 <> 2").select(F.col("doc_id").alias("key"), F.col("grade").alias("label"))
    grade = {i: g for i, _, g in rows}
    toxic = toxicity.train(frame, seen.withColumn("label", (F.col("label") == 1).cast("int")))
    scores = toxicity.score(frame, toxic).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    held = [r for r in scores if r.doc_id % 4 == 2 and r.doc_id < 1000]
    assert np.mean([r.predicted == (grade[r.doc_id] == 1) for r in held]) > 0.95
    model = quality_grades.train(frame, seen, levels=3)
    assert model[-2] <= model[-1]
    graded = [r for r in quality_grades.grade(frame, model).collect() if r.doc_id % 4 == 2 and r.doc_id < 1000]
    assert np.mean([r.selected == (grade[r.doc_id] >= 1) for r in graded]) > 0.95
    none = toxicity.train(frame, seen.limit(0))
    assert {r.score for r in toxicity.score(frame, none).collect()} == {0.5} and toxicity.score(empty, none).count() == 0


def test_shards_claim_equal_shares_and_move_little():
    names = [f"s{i}" for i in range(10)]
    before, after = lookup_shards.fill_table(names, 10_007), lookup_shards.fill_table(names[:-1], 10_007)
    counts = Counter(before).values()
    assert max(counts) - min(counts) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.1 * len(before)


def test_placement_covers_every_document(docs, empty, texts):
    placed = lookup_shards.place(docs, ["a", "b", "c"], size=101).collect()
    assert sorted(r.doc_id for r in placed) == list(range(len(texts))) and {r.shard for r in placed} == {"a", "b", "c"}
    assert lookup_shards.place(empty, ["a"]).count() == 0


def test_top_k_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = {i: rng.normal(size=40).astype(np.float32).tolist() for i in range(300)}
    vectors[7] = vectors[8] = vectors[9]  # ties
    rows = [*vectors.items(), (900, None), (901, [1.0, None]), (902, [float("nan")] * 40), (950, [float("inf")] * 40)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    monkeypatch.setattr(topk_search, "CANDIDATE_BLOCK", 90)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk_search.top_k(frame, F.col("vec_id") % 50 == 0).collect()}
    scaled = {i: np.floor(256 * np.array(v, float)) for i, v in vectors.items()}
    expected = {}
    for q in range(0, 300, 50):
        best = sorted((-int(scaled[q] @ v), i) for i, v in scaled.items() if i != q)[:5]
        expected |= {(q, k): (i, -s) for k, (s, i) in enumerate(best, 1)}
    assert got == expected
    assert topk_search.top_k(frame.limit(0), F.lit(True)).count() == 0
