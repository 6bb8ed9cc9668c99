"""Exact order statistics (medians, quartiles) that never gather a whole group.

Spark's exact ``percentile`` keeps every value of a group in one aggregation
buffer, which does not survive a hot group holding a third of 100 TB. Here the
range of a group's values is cut into cells, rows are only counted per cell
(map-side combined), and the cells that hold a wanted rank are cut again. A cell
is settled when all its values are equal, however many copies there are, or when
it is small enough to sort.

Interpolation follows the usual linear rule: position ``p·(n−1)`` from 0,
and a value between the two neighbouring order statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltcast.session import checkpoint_dir

# Cells with at most this many rows are sorted in one task.
DEFAULT_BAND_LIMIT = 20_000
_CELLS = 1024
# Cell tables up to this many rows are broadcast to the value scan.
_BROADCAST_ROWS = 200_000


def _members(values: DataFrame, cells: DataFrame) -> DataFrame:
    """The values inside ``cells``, each with its cell's columns."""
    cells = F.broadcast(cells) if cells.count() <= _BROADCAST_ROWS else cells
    return values.join(cells, "group").where(F.col("v").between(F.col("lo"), F.col("hi")))


def _cell() -> Column:
    """The part of ``lo`` to ``hi`` that ``v`` lies in; ``lo`` has a part of its own, so every cut narrows the range."""
    # Halves keep the width of the widest ranges finite.
    share = (F.col("v") / 2 - F.col("lo") / 2) / F.nullif(F.col("hi") / 2 - F.col("lo") / 2, F.lit(0.0))
    inner = F.when(F.isnan(share), 0).otherwise(F.floor(F.coalesce(share, F.lit(0.0)) * (_CELLS - 2)))
    return F.when(F.col("v") == F.col("lo"), 0).when(F.col("v") == F.col("hi"), _CELLS).otherwise(inner + 1)


def _cut(values: DataFrame, cells: DataFrame) -> DataFrame:
    """The smaller cells within ``cells`` that hold the wanted ranks."""
    parts = _members(values, cells).groupBy("group", F.col("lo").alias("parent"), _cell().alias("cell")).agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("*").alias("rows"),
        F.first("before").alias("before"), F.first("ranks").alias("ranks"))
    upto = F.sum("rows").over(Window.partitionBy("group", "parent").orderBy("cell"))
    placed = parts.withColumn("before", F.col("before") + upto - F.col("rows"))
    inside = F.filter("ranks", lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("rows")))
    return placed.select("group", "lo", "hi", "rows", "before", inside.alias("ranks")).where(F.size("ranks") > 0)


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: list[float],
    keys: list[str] | tuple[str, ...] = (),
    names: list[str] | None = None,
    band_limit: int = DEFAULT_BAND_LIMIT,
    materialize: bool = True,
) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value`` per group of ``keys``.

    Returns one row per group with at least one non-null, non-NaN value:
    ``keys…, n, <names…>``. The values are scanned a few times; no more than
    ``band_limit`` of them are ever sorted in one task. With ``materialize`` the
    narrow ``(keys, value)`` projection is checkpointed once, so the input plan
    (parsing, joins) runs a single time.
    """
    keys = list(keys)
    names = names or [f"q{i}" for i in range(len(probs))]
    checkpoint_dir(df.sparkSession)
    group = F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(1).alias("all"))
    values = (
        df.select(group.alias("group"), F.col(value).cast("double").alias("v"))
        .where(F.col("v").isNotNull() & ~F.isnan("v"))
    )
    if materialize:
        values = values.checkpoint(eager=True)
    totals = values.groupBy("group").agg(
        F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).checkpoint(eager=True)
    position = [(F.col("n") - 1) * F.lit(float(p)) for p in probs]
    ends = [(F.floor(at).cast("long"), F.ceil(at).cast("long")) for at in position]
    cells = totals.select("group", "lo", "hi", F.col("n").alias("rows"), F.lit(0).cast("long").alias("before"),
                          F.array_distinct(F.array(*[end for pair in ends for end in pair])).alias("ranks"))
    wide = (F.col("rows") > band_limit) & (F.col("lo") < F.col("hi"))
    settled = cells.where(~wide)
    open_ = cells.where(wide)
    while not open_.isEmpty():
        parts = _cut(values, open_).checkpoint(eager=True)
        settled, open_ = settled.unionByName(parts.where(~wide)), parts.where(wide)

    equal = settled.where("lo = hi").select(
        "group", F.transform("ranks", lambda r: F.struct(r.alias("rank"), F.col("lo").alias("v"))).alias("found"))
    ordered = _members(values, settled.where("lo < hi")).groupBy("group", "lo").agg(
        F.sort_array(F.collect_list("v")).alias("vs"), F.first("before").alias("before"), F.first("ranks").alias("ranks"))
    ranked = ordered.select("group", F.transform("ranks", lambda r: F.struct(
        r.alias("rank"), F.get("vs", (r - F.col("before")).cast("int")).alias("v"))).alias("found"))
    found = equal.unionByName(ranked).groupBy("group").agg(
        F.map_from_entries(F.flatten(F.collect_list("found"))).alias("at"))

    def quantile(at: Column, low: Column, high: Column) -> Column:
        low, high = F.col("at")[low], F.col("at")[high]
        return F.when(low == high, low).otherwise(low + (high - low) * (at - F.floor(at)))

    return totals.join(found, "group").select(
        *[F.col("group")[k].alias(k) for k in keys], "n",
        *[quantile(at, *pair).alias(name) for at, pair, name in zip(position, ends, names)])
