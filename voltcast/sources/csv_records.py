"""CSV files whose quoted fields hold line breaks, read by many tasks.

Spark splits a text file into blocks at line ends, but a line end may lie inside
a quoted field. A line starts inside a field exactly if an odd number of quotes
precedes it in its file. Each block's quotes are counted on their own; a running
parity over the blocks then tells how each block starts, and only the lines of
records with line breaks are brought together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_records(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """One row per record of the files under ``path``: its ``file``, its ``record`` text, and whether it is the ``first``.

    Blank lines between records are left out.
    """
    lines = spark.read.option("lineSep", "\n").option("encoding", encoding).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value",
        (F.regexp_count("value", F.lit('"')) % 2).alias("odd"))
    in_block = Window.partitionBy("file", "block").orderBy("line")
    upto = F.sum("odd").over(in_block.rowsBetween(Window.unboundedPreceding, 0))
    # Written once: both passes below must see the same blocks.
    lines = lines.withColumn("turned", (upto - F.col("odd")) % 2).checkpoint(eager=True)

    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(
        F.sum("odd").alias("odd"), F.count_if(F.col("turned") == 0).alias("even"), F.count_if(F.col("turned") == 1).alias("uneven"))
    blocks = blocks.withColumn("inside", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
    blocks = blocks.withColumn("opened", F.when(F.col("inside") == 0, F.col("even")).otherwise(F.col("uneven")))
    last_open = F.last(F.when(F.col("opened") > 0, F.struct("block", F.col("opened").alias("number"))), ignorenulls=True)
    blocks = blocks.select("file", "block", "inside", last_open.over(earlier).alias("unfinished"))

    opens = F.col("turned") == F.col("inside")
    placed = lines.join(blocks, ["file", "block"]).withColumn("opens", opens).withColumn(
        "number", F.count_if("opens").over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
    own = F.struct("block", "number")
    placed = placed.select("file", "block", "line", "value", (F.col("opens") & (F.col("odd") == 0)).alias("whole"),
                           F.when(F.col("number") > 0, own).otherwise(F.col("unfinished")).alias("of"))
    is_first = (F.col("of.block") == 0) & (F.col("of.number") == 1)
    parts = F.sort_array(F.collect_list(F.struct("block", "line", "value")))
    joined = placed.where("not whole").groupBy("file", "of").agg(
        F.array_join(F.transform(parts, lambda part: part["value"]), "\n").alias("record"))
    records = placed.where("whole").select("file", F.col("value").alias("record"), is_first.alias("first")).unionByName(
        joined.select("file", "record", is_first.alias("first")))
    # A carriage return at the end of a record belongs to the line end: inside a field it would be quoted.
    return records.withColumn("record", F.regexp_replace("record", r"\r\z", "")).where("record <> ''")


def read_csv_records(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """All fields as text, under the names of the header that starts each file.

    Quotes inside quoted fields are doubled; an empty field is null. Files may
    list the same columns in different orders.
    """
    records = read_records(spark, path, encoding).checkpoint(eager=True)
    options = {"sep": sep, "escape": '"', "multiLine": "true"}
    headers = records.where("first").select("file", F.col("record").alias("header"))
    layouts = [r["header"] for r in headers.select("header").distinct().collect()]  # one per order of columns
    if not layouts:
        raise ValueError(f"no header in {path}")
    rows = records.where("not first").join(headers, "file")
    tables = []
    for layout in layouts:
        unnamed = ", ".join(f"_{i} string" for i in range(layout.count(sep) + 1))
        names = spark.range(1).select(F.from_csv(F.lit(layout), unnamed, options).alias("names")).first()["names"]
        schema = ", ".join(f"`{name}` string" for name in names if name is not None)
        tables.append(rows.where(F.col("header") == layout).select(F.from_csv("record", schema, options).alias("f")).select("f.*"))
    table = tables[0]
    for other in tables[1:]:
        table = table.unionByName(other)
    return table
