"""The charging-session export: read it and give it types.

The export carries every field as text, with mixed-case headers, comma
decimals, day-first times and assorted missing-value tokens.
:func:`type_sessions` turns it into the typed session table every other
stage reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.functions.text import null_if_token, parse_decimal, parse_integer
from voltcast.functions.timefn import parse_wallclock
from voltcast.schema import SESSION_COLUMNS, TYPED_SESSION_SCHEMA
from voltcast.sources.csv_records import read_csv_records

TIME_COLUMNS = ("start_plugin", "end_plugout")
DECIMAL_COLUMNS = ("el_kwh", "duration_hours")
HOUR_COLUMNS = {"start_plugin_hour": "int", "end_plugout_hour": "long"}


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case column names, each space becoming ``_``; colliding names are an error."""
    names = [c.lower().replace(" ", "_") for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalisation: {names}")
    return df.toDF(*names)


def type_sessions(raw: DataFrame) -> DataFrame:
    """Typed session table from the raw export (any header case, text fields).

    Text cells that are empty or a missing-value token become null; times,
    hours and decimals are parsed strictly (unparsable text is null). Columns
    beyond the known ones pass through after the known ones.
    """
    df = normalize_names(raw)
    missing = [c for c in SESSION_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"session export lacks columns {missing}")
    exprs = []
    for field in TYPED_SESSION_SCHEMA.fields:
        name = field.name
        src = F.col(name)
        if name == "session_id":
            if dict(df.dtypes)[name] == "string":
                expr = parse_integer(src, "long")
            else:
                expr = src.cast("long")
        else:
            text = null_if_token(src.cast("string"))
            if name in TIME_COLUMNS:
                expr = parse_wallclock(text)
            elif name in DECIMAL_COLUMNS:
                expr = parse_decimal(text)
            elif name in HOUR_COLUMNS:
                expr = parse_integer(text, HOUR_COLUMNS[name])
            else:
                expr = text
        exprs.append(expr.cast(field.dataType).alias(name))
    extra = [F.col(c) for c in df.columns if c not in SESSION_COLUMNS]
    return df.select(*exprs, *extra)


def spread_narrow_scan(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer tasks than the cluster has cores.

    A large export in one file with one row group is read by a single task,
    and typing is CPU-bound text parsing. Large inputs arrive in many files
    and row groups and are left alone; column pruning still applies, so only
    the columns a job needs are redistributed.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores)
    return df


def read_session_export(spark: SparkSession, path: str) -> DataFrame:
    """Raw export stored as Parquet (all fields text except the id)."""
    return spread_narrow_scan(spark.read.parquet(path))


def read_session_csv(spark: SparkSession, path: str, sep: str = ";", encoding: str = "UTF-8",
                     line_breaks: bool = False) -> DataFrame:
    """Raw export as a ``;``-separated CSV with a header; every field is read as text.

    Comma decimals cannot be read by the CSV reader's number parsing, so
    parsing is left to :func:`type_sessions`. Quotes inside quoted fields are
    doubled. Set ``line_breaks`` for exports whose fields hold line breaks.
    """
    if line_breaks:
        return read_csv_records(spark, path, sep, encoding)
    return (
        spark.read.option("header", True).option("escape", '"').option("sep", sep).option("encoding", encoding)
        .option("inferSchema", False).option("mode", "PERMISSIVE").csv(path)
    )


def read_typed_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Typed sessions from an export stored as Parquet."""
    return type_sessions(read_session_export(spark, path))
