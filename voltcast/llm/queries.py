"""The corpus operators applied to the tables of a data folder.

Every function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm import (alignment, byte_bpe, chosen_path, host_rules, lookup_shards, mixing, pseudonyms, quality_grades,
                          simhash, topk_search, toxicity, warc, whitening)
from voltcast.session import checkpoint_dir

PSEUDONYM_KEY_CONF = "voltcast.pseudonym.key"
# For trials only: whoever knows the key can reverse the pseudonyms.
TRIAL_KEY = "trial-key"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SHARDS = [f"shard-{i:03d}" for i in range(128)]


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret in ``voltcast.pseudonym.key``, or the trial key."""
    return spark.conf.get(PSEUDONYM_KEY_CONF, TRIAL_KEY)


def ranks() -> dict[bytes, int]:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources at weights 1, 2, 3, … takes."""
    plan = mixing.plan_mix(_read(spark, data_dir, "documents"))
    return plan.withColumn("taken", F.col("size") * F.size("shards"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with personal numbers, dates and addresses replaced by pseudonyms."""
    found = pseudonyms.pseudonymize(F.col("text"), pseudonym_key(spark))
    return _read(spark, data_dir, "documents").select("doc_id", found.alias("found")).select("doc_id", "found.*")


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document: 0 poor, 1 good but toxic, 2 good."""
    docs, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    rating = F.when(F.col("quality") == 0, 0).otherwise(F.col("quality") + (F.col("toxic") == 0).cast("int"))
    model = quality_grades.train(docs, labels.select(F.col("doc_id").alias("key"), rating.alias("label")), levels=3)
    return quality_grades.grade(docs, model)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the bytes they decode to."""
    table = ranks()
    decoded = byte_bpe.decode(byte_bpe.encode(_read(spark, data_dir, "documents"), table), table)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          byte_bpe.ids_digest(F.col("ids")).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels and held out from the rest."""
    docs, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    seen = labels.where(~held_out).select(F.col("doc_id").alias("key"), F.col("toxic").alias("label"))
    return toxicity.score(docs, toxicity.train(docs, seen)).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of a deduplicated archive of all pages, as read back from its files."""
    path = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(warc.resolve_revisits(_read(spark, data_dir, "pages")), path)
    return warc.read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to, and its number of links."""
    return chosen_path.near_duplicates(_read(spark, data_dir, "documents"))


def host_judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and the verdict on every document, given how its host's documents do."""
    judged = host_rules.judge(_read(spark, data_dir, "documents"), carry=["doc_id"])
    return judged.select("doc.doc_id", "rules.*")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    return lookup_shards.place(_read(spark, data_dir, "documents"), SHARDS)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return topk_search.top_k(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along its 16 directions of most variance, each scaled to unit variance."""
    found = whitening.whiten(_read(spark, data_dir, "embeddings"))
    place = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value")
    return found.select("vec_id", "n", "deviation", "identity_error", place).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"),
        "value.whitened", "value.explained", "identity_error")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near documents it belongs to."""
    found = simhash.near_documents(_read(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a sentence-piece vocabulary cut every document, and how usual its links are."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as definition:
        byte_level = definition.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        pieces = model.read()
    return alignment.alignment_summary(_read(spark, data_dir, "documents"), byte_level, pieces)
