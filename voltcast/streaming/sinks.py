"""Replay-safe micro-batch sinks and readers of their output.

A micro-batch is written to ``batch_id=<b>/attempt=<run>``. A replay in the
same run replaces its own attempt folder; a replay after a restart writes a
new attempt, and readers keep only the newest attempt of every batch. No
output of an earlier run is ever removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltcast.session import run_tag


def batch_path(uri: str, df: DataFrame, batch_id: int) -> str:
    """Folder of this run's attempt at micro-batch ``batch_id``."""
    return f"{uri}/batch_id={batch_id}/attempt={run_tag(df.sparkSession)}"


def batch_writer(uri: str, partition_by: tuple[str, ...] = (), prepare: Callable[[DataFrame], DataFrame] = lambda df: df):
    """A ``foreachBatch`` function writing ``prepare`` of each micro-batch to its attempt folder."""
    def write(df: DataFrame, batch_id: int) -> None:
        writer = prepare(df).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(batch_path(uri, df, batch_id))
    return write


def read_batches(spark: SparkSession, uri: str) -> DataFrame:
    """All batches under ``uri`` (``batch_id`` as a column), newest attempt of each."""
    rows = spark.read.parquet(uri)
    newest = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return rows.join(F.broadcast(newest), ["batch_id", "attempt"]).drop("attempt")


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """For update-mode output: the row of the newest batch for each key."""
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return updates.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")


def run_available(query_builder, checkpoint: str):
    """Start a stream on everything available now and wait for it to finish."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
