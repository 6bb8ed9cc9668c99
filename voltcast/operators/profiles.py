"""Exploratory profiles of sessions and demand, as tables.

Every profile is one or two aggregations whose partial results are combined
before the shuffle, so a hot station or hour never sends its rows to a
single task. Exact quartiles go through :mod:`voltcast.operators.order_stats`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltcast.operators.order_stats import exact_quantiles
from voltcast.operators.scalars import with_statistic
from voltcast.schema import MONTH_LABELS, WEEKDAY_LABELS

HOURS_OF_DAY = 24
WEEKEND_LABELS = ("Saturday", "Sunday")


def _started(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("start_plugin").isNotNull())


def hour_of_day_profile(clean: DataFrame) -> DataFrame:
    """Sum and mean session energy per start hour, always 24 rows (hours 0-23)."""
    agg = _started(clean).groupBy("start_plugin_hour").agg(
        F.coalesce(F.sum("el_kwh"), F.lit(0.0)).alias("total_kwh"),
        F.avg("el_kwh").alias("mean_kwh"),
    )
    domain = clean.sparkSession.range(HOURS_OF_DAY).select(F.col("id").cast("int").alias("start_plugin_hour"))
    return domain.join(F.broadcast(agg), "start_plugin_hour", "left")


def labelled_hour_profile(clean: DataFrame, label_col: str, labels: list[str]) -> DataFrame:
    """Energy summed by start hour, one column per label in ``labels`` order.

    A cell without sessions is 0, unless the label never occurs at all, in
    which case its whole column is null. Rows with a null label are left out.
    """
    df = _started(clean).where(F.col(label_col).isNotNull())
    aggs = []
    for lab in labels:
        hit = F.col(label_col) == F.lit(lab)
        aggs.append(F.coalesce(F.sum(F.when(hit, F.col("el_kwh"))), F.lit(0.0)).alias(f"s_{lab}"))
        aggs.append(F.count_if(hit).alias(f"c_{lab}"))
    per_hour = df.groupBy("start_plugin_hour").agg(*aggs)
    everywhere = Window.partitionBy()  # at most 24 rows: one per hour of day
    return per_hour.select(
        "start_plugin_hour",
        *[
            F.when(F.sum(f"c_{lab}").over(everywhere) > 0, F.col(f"s_{lab}")).alias(lab)
            for lab in labels
        ],
    )


def weekday_hour_profile(clean: DataFrame) -> DataFrame:
    return labelled_hour_profile(clean, "weekdays_plugin", WEEKDAY_LABELS)


def month_hour_profile(clean: DataFrame) -> DataFrame:
    return labelled_hour_profile(clean, "month_plugin", MONTH_LABELS)


def weekend_hour_profile(clean: DataFrame) -> DataFrame:
    """Energy by start hour for weekday and weekend sessions; null where a group has no session."""
    weekend = F.coalesce(F.col("weekdays_plugin").isin(*WEEKEND_LABELS), F.lit(False))
    return _started(clean).groupBy("start_plugin_hour").agg(
        F.when(F.count_if(~weekend) > 0, F.coalesce(F.sum(F.when(~weekend, F.col("el_kwh"))), F.lit(0.0)))
        .alias("weekday_kwh"),
        F.when(F.count_if(weekend) > 0, F.coalesce(F.sum(F.when(weekend, F.col("el_kwh"))), F.lit(0.0)))
        .alias("weekend_kwh"),
    )


def station_totals(clean: DataFrame) -> DataFrame:
    """Per station: total energy (0 if all null), sessions and mean energy."""
    return clean.where(F.col("garage_id").isNotNull()).groupBy("garage_id").agg(
        F.coalesce(F.sum("el_kwh"), F.lit(0.0)).alias("total_kwh"),
        F.count("*").alias("n_sessions"),
        F.avg("el_kwh").alias("avg_kwh"),
    )


def iqr_outliers(df: DataFrame, value: str, k: float = 1.5) -> DataFrame:
    """Rows whose ``value`` lies above ``q3 + k·(q3 − q1)`` (upper side only), with that bound."""
    quart = exact_quantiles(df, value, [0.25, 0.75], names=["q1", "q3"])
    bound = quart.select((F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))).alias("upper_bound"))
    return with_statistic(df, bound).where(F.col(value) > F.col("upper_bound"))


def station_iqr_outliers(clean: DataFrame) -> DataFrame:
    totals = station_totals(clean).checkpoint(eager=True)
    return iqr_outliers(totals, "total_kwh").select("garage_id", "total_kwh", "n_sessions", "upper_bound")


def top_stations(clean: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` stations with the most energy (ties by station code), ranked 1…k."""
    top = station_totals(clean).orderBy(F.desc("total_kwh"), F.asc("garage_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("total_kwh"), F.asc("garage_id")))  # k rows
    return top.select(rank.cast("int").alias("rank"), "garage_id", "total_kwh", "n_sessions")


def unpivot_measures(df: DataFrame, measures: list[str], keys: list[str] = (), measure_col="measure", value_col="value") -> DataFrame:
    """Long format: one row per input row and measure."""
    keys = list(keys)
    return df.select(
        *keys,
        F.explode(F.array(*[
            F.struct(F.lit(m).alias(measure_col), F.col(m).cast("double").alias(value_col)) for m in measures
        ])).alias("_m"),
    ).select(*keys, f"_m.{measure_col}", f"_m.{value_col}")


def describe(df: DataFrame, measures: list[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per measure (nulls ignored)."""
    long = unpivot_measures(df, measures).where(F.col("value").isNotNull()).checkpoint(eager=True)
    moments = long.groupBy("measure").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"),
    )
    quart = exact_quantiles(long, "value", [0.25, 0.5, 0.75], keys=["measure"], names=["p25", "p50", "p75"],
                            materialize=False)
    return moments.join(quart.drop("n"), "measure", "left").select(
        "measure", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def category_counts(clean: DataFrame, columns=("plugin_category", "duration_category")) -> DataFrame:
    """Sessions per non-null label of each column."""
    long = clean.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("label")) for c in columns
    ])).alias("_c")).select("_c.*")
    return long.where(F.col("label").isNotNull()).groupBy("column_name", "label").agg(
        F.count("*").alias("sessions")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Type name, row count and null count of every column, from one aggregation."""
    agg = df.agg(
        F.count("*").alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(df.columns)],
    )
    types = dict(df.dtypes)
    return agg.select(F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
            F.col("_rows").alias("rows"), F.col(f"_m{i}").alias("missing"),
        ) for i, c in enumerate(df.columns)
    ])).alias("_p")).select("_p.*")


def histograms(long: DataFrame, bins: dict[str, int]) -> DataFrame:
    """Equal-width bins from min to max per measure; the last bin holds the maximum.

    ``long`` has columns ``measure, value``. Empty bins are included; a measure
    without values has no rows.
    """
    spark = long.sparkSession
    values = long.where(F.col("value").isNotNull() & ~F.isnan("value")).select("measure", "value")
    values = values.checkpoint(eager=True)
    spec = spark.createDataFrame([(m, int(b)) for m, b in bins.items()], "measure string, bins int")
    bounds = values.groupBy("measure").agg(F.min("value").alias("lo"), F.max("value").alias("hi")) \
        .join(F.broadcast(spec), "measure")
    width = (F.col("hi") - F.col("lo")) / F.col("bins")
    bounds = bounds.withColumn("width", width)
    guess = F.floor((F.col("value") - F.col("lo")) / F.col("width")).cast("int")

    def edge(b):
        return F.col("lo") + b * F.col("width")

    fixed = (
        F.when(F.col("width") == 0, F.lit(0))
        .otherwise(
            F.when(F.col("value") < edge(F.col("g")), F.col("g") - 1)
            .when(F.col("value") >= edge(F.col("g") + 1), F.col("g") + 1)
            .otherwise(F.col("g"))
        )
    )
    binned = (
        values.join(F.broadcast(bounds), "measure")
        .withColumn("g", F.when(F.col("width") > 0, guess))
        .withColumn("bin", F.least(F.greatest(fixed, F.lit(0)), F.col("bins") - 1))
        .groupBy("measure", "bin").agg(F.count("*").alias("count"))
    )
    grid = bounds.select("measure", "lo", "width", "bins", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    return grid.join(binned, ["measure", "bin"], "left").select(
        "measure", F.col("bin").cast("int").alias("bin"),
        F.when(F.col("width") == 0, F.col("lo")).otherwise(edge(F.col("bin"))).alias("bin_lo"),
        F.when(F.col("width") == 0, F.col("lo")).otherwise(edge(F.col("bin") + 1)).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def box_statistics(long: DataFrame, keys: list[str]) -> DataFrame:
    """Quartiles, whiskers (extreme values within 1.5 IQR) and outlier count per group.

    ``long`` has ``keys…`` and ``value``; nulls are ignored.
    """
    keys = list(keys)
    values = long.where(F.col("value").isNotNull() & ~F.isnan("value")).select(*keys, "value")
    values = values.checkpoint(eager=True)
    quart = exact_quantiles(values, "value", [0.25, 0.5, 0.75], keys=keys, names=["q1", "median", "q3"],
                            materialize=False)
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1")).checkpoint(eager=True)
    fence_lo = F.col("q1") - F.lit(1.5) * F.col("iqr")
    fence_hi = F.col("q3") + F.lit(1.5) * F.col("iqr")
    joined = values.join(F.broadcast(quart) if quart.count() <= 100_000 else quart, keys)
    inside = F.col("value").between(fence_lo, fence_hi)
    whiskers = joined.groupBy(*keys).agg(
        F.min(F.when(inside, F.col("value"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("value"))).alias("whisker_high"),
        F.count_if(~inside).alias("outliers"),
    )
    return quart.join(whiskers, keys).select(
        *keys, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def joint_counts(clean: DataFrame) -> DataFrame:
    """Start hour against 5-kWh energy cells and against plug-out hour: sessions per cell."""
    energy = clean.select(
        F.lit("energy").alias("pairing"), "start_plugin_hour",
        (F.floor(F.col("el_kwh") / 5) * 5).cast("double").alias("y_bin"),
    )
    end_hour = clean.select(
        F.lit("end_hour").alias("pairing"), "start_plugin_hour",
        F.col("end_plugout_hour").cast("double").alias("y_bin"),
    )
    both = energy.unionByName(end_hour).where(
        F.col("start_plugin_hour").isNotNull() & F.col("y_bin").isNotNull()
    )
    return both.groupBy("pairing", "start_plugin_hour", "y_bin").agg(F.count("*").alias("sessions"))


def pairwise_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every column pair (x before y), over rows where both are present."""
    pairs = [(columns[i], columns[j]) for i in range(len(columns)) for j in range(i + 1, len(columns))]
    aggs = []
    for i, (x, y) in enumerate(pairs):
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        xs = F.when(both, F.col(x).cast("double"))
        ys = F.when(both, F.col(y).cast("double"))
        aggs += [
            F.count_if(both).alias(f"n{i}"), F.corr(xs, ys).alias(f"r{i}"),
            F.var_pop(xs).alias(f"vx{i}"), F.var_pop(ys).alias(f"vy{i}"),
        ]
    row = df.agg(*aggs)

    def ok(i):
        return (F.col(f"n{i}") >= 2) & (F.col(f"vx{i}") > 0) & (F.col(f"vy{i}") > 0)

    return row.select(F.explode(F.array(*[
        F.struct(
            F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"n{i}").alias("n"),
            F.when(ok(i), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(f"r{i}")))).alias("corr"),
        ) for i, (x, y) in enumerate(pairs)
    ])).alias("_p")).select("_p.*")


def log_skew(df: DataFrame, col: str) -> DataFrame:
    """Bias-corrected skewness of ``ln(1 + coalesce(col, 0))`` (values ≤ −1 left out)."""
    x = F.coalesce(F.col(col), F.lit(0.0))
    v = df.select(F.when(x > -1, F.log1p(x)).alias("v")).where(F.col("v").isNotNull())
    n = F.col("n").cast("double")
    bias = F.sqrt(n * (n - 1)) / (n - 2)
    # The built-in skewness is null where all values are equal.
    return v.agg(F.count("v").alias("n"), F.skewness("v").alias("biased")).select(
        "n", F.when(F.col("n") >= 3, bias * F.col("biased")).alias("skew"))


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """``min(n, rows)`` rows without replacement, the same for a seed whatever the partitioning.

    Each row's sort key is a hash of the seed and the row's content; the
    smallest ``n`` keys win (a distributed top-k, never a full sort).
    """
    cols = [F.col(c) for c in df.columns]
    key = F.xxhash64(F.lit(seed), *cols)
    ordered = df.withColumn("_key", key).orderBy("_key", *df.columns)
    return ordered.limit(n).drop("_key")


def approx_quantiles(long: DataFrame, probs: list[float], keys: list[str], accuracy: int = 10_000) -> DataFrame:
    """Sketch quantiles of ``value`` per group; rank error at most ``n/accuracy``; ``n`` exact."""
    keys = list(keys)
    values = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    agg = values.groupBy(*keys).agg(
        F.count("*").alias("n"), F.percentile_approx("value", probs, accuracy).alias("qs")
    )
    return agg.select(*keys, "n", F.posexplode("qs").alias("i", "value")).select(
        *keys, F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"),
        "n", "value",
    )

