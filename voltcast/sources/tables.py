"""Parquet tables: read, write, publish, partition by month, list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.session import run_tag


def read_table(spark: SparkSession, uri: str) -> DataFrame:
    """A Parquet file, folder or object-store prefix."""
    return spark.read.parquet(uri)


def write_table(df: DataFrame, uri: str, partition_by: tuple[str, ...] = (), replace: bool = False) -> str:
    """Snappy Parquet at ``uri``.

    Existing data is never removed unless ``replace`` is set; jobs set it only
    for folders of their own run.
    """
    writer = df.write.mode("overwrite" if replace else "errorifexists").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(uri)
    return uri


def publish(df: DataFrame, store_uri: str, name: str) -> str:
    """Publish a stage's table under ``parquets/<name>/version=<run>``; the newest version is current.

    Earlier versions stay; a run replaces only its own version.
    """
    version = run_tag(df.sparkSession)
    return write_table(df, f"{store_uri.rstrip('/')}/parquets/{name}/version={version}", replace=True)


def latest_version(spark: SparkSession, uri: str) -> DataFrame:
    """The newest ``version=`` folder of a published table."""
    versions = spark.read.parquet(uri)
    newest = versions.agg(F.max("version").alias("version"))
    return versions.join(F.broadcast(newest), "version").drop("version")


def write_and_reload(spark: SparkSession, df: DataFrame, uri: str, partition_by: tuple[str, ...] = (),
                     replace: bool = False) -> DataFrame:
    """Write ``df`` and return the written table, cutting the lineage at the file."""
    write_table(df, uri, partition_by, replace)
    return spark.read.schema(df.schema).parquet(uri)  # folder names would otherwise be read as numbers


def folder_name(key: Column) -> Column:
    """An object key as one folder name that is written as it reads, without escapes."""
    return F.regexp_replace(key, r"[^A-Za-z0-9._@-]", "_")


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _filesystem(spark, path)
    return fs.exists(hpath)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, in order of their names."""
    fs, hpath = _filesystem(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(hpath) or [])


def listing_signature(spark: SparkSession, path: str) -> tuple:
    """Paths, sizes and modification times of the files under ``path``; changes when the data does."""
    fs, hpath = _filesystem(spark, path)
    files = fs.listFiles(hpath, True)
    entries = []
    while files.hasNext():
        status = files.next()
        entries.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(entries))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _filesystem(spark, path)
    return fs.getFileStatus(hpath).isDirectory()


def list_dataset(spark: SparkSession, uri: str) -> DataFrame:
    """Path and byte size of each file under a prefix, recursively."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet").load(uri)
        .select(F.col("path"), F.col("length").alias("bytes"))
    )
