"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it kept. All but the last
return the columns of ``documents``; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm import byte_bpe, chosen_path, host_rules, mixing, pseudonyms
from voltcast.llm.common import stored
from voltcast.llm.queries import pseudonym_key, ranks


def reject_by_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that break the rules, whose limits are higher on hosts that seldom do."""
    return host_rules.judge(docs).where("rules.kept").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near copies."""
    return chosen_path.drop_near_duplicates(docs)


def pseudonymize_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal numbers, dates and addresses by pseudonyms."""
    return pseudonyms.pseudonymize_documents(docs, pseudonym_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or drops documents so that the sources reach their target weights."""
    return mixing.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return byte_bpe.encode(docs, ranks()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality rules", reject_by_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("pseudonyms", pseudonymize_personal_data),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to ``documents``, each written to shared storage before the next."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
