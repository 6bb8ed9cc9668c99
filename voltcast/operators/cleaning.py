"""Session repairs, in the order the cleaning run applies them.

1. the charging rate: exact median of energy over stated duration;
2. imputation of duration, plug-out, plug-out hour and band for sessions
   that lack both plug-out and duration;
3. reconciliation of stated durations with the clock (tolerance 0.1 h);
4. the start hour recomputed from the start time;
5. the hour bucket every demand series groups by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltcast.functions.numeric import duration_band, ieee_divide
from voltcast.functions.text import null_if_token
from voltcast.functions.timefn import add_hours, elapsed_hours, hour_floor
from voltcast.operators.order_stats import exact_quantiles
from voltcast.operators.scalars import with_statistic
from voltcast.session import checkpoint_dir
from voltcast.sources.sessions import normalize_names, type_sessions

RECONCILE_TOLERANCE_HOURS = 0.1


def charging_rates(sessions: DataFrame) -> DataFrame:
    """``rate = el_kwh / duration_hours`` for sessions with plug-out, duration and energy.

    Energy over zero hours is ±infinity and counts; 0/0 is left out.
    """
    complete = sessions.where(
        F.col("end_plugout").isNotNull() & F.col("duration_hours").isNotNull() & F.col("el_kwh").isNotNull()
    )
    return complete.select(ieee_divide(F.col("el_kwh"), F.col("duration_hours")).alias("rate")).where(
        F.col("rate").isNotNull()
    )


def median_charging_rate(sessions: DataFrame) -> DataFrame:
    """One row ``rate, n_rates``: the exact median rate (null when there is none)."""
    checkpoint_dir(sessions.sparkSession)
    rates = charging_rates(sessions).checkpoint(eager=True)
    med = exact_quantiles(rates, "rate", [0.5], names=["rate"], materialize=False).select(
        F.lit(1).alias("_k"), "rate"
    )
    total = rates.agg(F.count("*").alias("n_rates")).withColumn("_k", F.lit(1))
    return total.join(med, "_k", "left").select("rate", "n_rates")


def approx_median_charging_rate(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median rate from a mergeable sketch: rank error at most ``n/accuracy``; ``n_rates`` exact."""
    rates = charging_rates(sessions)
    return rates.agg(
        F.percentile_approx("rate", 0.5, accuracy).alias("rate"),
        F.count("*").alias("n_rates"),
    )


def median_rate_value(sessions: DataFrame) -> float | None:
    """The median charging rate as a driver-side scalar (one row comes back)."""
    row = median_charging_rate(sessions).first()
    return None if row is None else row["rate"]


def _missing_both() -> Column:
    return F.col("end_plugout").isNull() & F.col("duration_hours").isNull()


def imputed_values(rate: float | None) -> dict[str, Column]:
    """Expressions for the repaired fields of a session lacking plug-out and duration."""
    duration = ieee_divide(F.col("el_kwh"), F.lit(rate).cast("double"))
    duration = F.when(~F.isnan(duration), duration)
    end = add_hours(F.col("start_plugin"), duration)
    return {
        "duration_hours": duration,
        "end_plugout": end,
        "end_plugout_hour": F.hour(end).cast("long"),
        "duration_category": duration_band(duration),
    }


def impute_missing(sessions: DataFrame, rate: float | None) -> DataFrame:
    """Fill duration, plug-out, plug-out hour and band where plug-out and duration are both missing."""
    missing = _missing_both()
    values = imputed_values(rate)
    return sessions.withColumns({
        name: F.when(missing, expr).otherwise(F.col(name)) for name, expr in values.items()
    })


def reconcile_durations(sessions: DataFrame, tol: float = RECONCILE_TOLERANCE_HOURS) -> DataFrame:
    """Replace a stated duration by the clock's when they differ by more than ``tol`` hours."""
    actual = elapsed_hours(F.col("start_plugin"), F.col("end_plugout"))
    off = F.abs(F.col("duration_hours") - actual) > F.lit(tol)
    return sessions.withColumn(
        "duration_hours", F.when(off, actual).otherwise(F.col("duration_hours"))
    )


def repair_start_hour(sessions: DataFrame) -> DataFrame:
    """``start_plugin_hour`` always equals the hour of ``start_plugin``."""
    return sessions.withColumn("start_plugin_hour", F.hour("start_plugin"))


def assign_hour(sessions: DataFrame) -> DataFrame:
    """``hour``: the start time truncated to the hour (a session's whole energy goes there)."""
    return sessions.withColumn("hour", hour_floor(F.col("start_plugin")))


def clean_sessions(sessions: DataFrame, rate: float | None = None) -> DataFrame:
    """All repairs on typed sessions; repeats are kept. ``rate`` defaults to the exact median."""
    if rate is None:
        rate = median_rate_value(sessions)
    df = impute_missing(sessions, rate)
    df = reconcile_durations(df)
    df = repair_start_hour(df)
    return assign_hour(df)


def imputed_sessions(sessions: DataFrame, rate: float | None) -> DataFrame:
    """Rows lacking plug-out and duration, with the values imputation gives them."""
    values = imputed_values(rate)
    return sessions.where(_missing_both()).select(
        "session_id", "start_plugin", "el_kwh",
        values["duration_hours"].alias("duration_hours"),
        values["end_plugout"].alias("end_plugout"),
        values["end_plugout_hour"].alias("end_plugout_hour"),
        values["duration_category"].alias("duration_category"),
    )


def reconciled_sessions(sessions: DataFrame, rate: float | None, tol: float = RECONCILE_TOLERANCE_HOURS) -> DataFrame:
    """Rows whose stated duration (after imputation) is off the clock by more than ``tol``."""
    df = impute_missing(sessions, rate)
    actual = elapsed_hours(F.col("start_plugin"), F.col("end_plugout"))
    return df.select(
        "session_id", "start_plugin", "end_plugout",
        F.col("duration_hours").alias("stated_hours"),
        actual.alias("elapsed_hours"),
        "duration_category",
    ).where(F.abs(F.col("stated_hours") - F.col("elapsed_hours")) > F.lit(tol))


def start_hour_repairs(sessions: DataFrame) -> DataFrame:
    """Rows whose stated start hour is null or differs from the hour of the start."""
    repaired = F.hour("start_plugin")
    return sessions.where(F.col("start_plugin").isNotNull()).select(
        "session_id", "start_plugin",
        F.col("start_plugin_hour").alias("stated_hour"),
        repaired.alias("repaired_hour"),
    ).where(F.col("stated_hour").isNull() | (F.col("stated_hour") != F.col("repaired_hour")))


def incomplete_sessions(sessions: DataFrame) -> DataFrame:
    """Rows without plug-out, duration and band, before any repair."""
    return sessions.where(
        F.col("end_plugout").isNull() & F.col("duration_hours").isNull() & F.col("duration_category").isNull()
    )


def long_sessions(clean: DataFrame, hours: float = 24.0) -> DataFrame:
    """Cleaned rows with a duration above ``hours``."""
    return clean.where(F.col("duration_hours") > F.lit(hours)).select(
        "session_id", "garage_id", "start_plugin", "end_plugout", "duration_hours", "el_kwh"
    )


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct full row (nulls compare equal)."""
    return df.dropDuplicates()


def quality_counts(raw: DataFrame, rate: float | None) -> DataFrame:
    """Counts of raw defects and of what cleaning repaired or left behind, in one row.

    Flags are set on each row as it goes through the repairs, so one pass
    counts everything; distinct full rows take one more (map-side combined)
    aggregation.
    """
    raw_n = normalize_names(raw)
    keep = raw_n.select(
        "*", F.col("start_plugin").alias("_start_text"), F.col("el_kwh").alias("_kwh_text")
    )
    df = type_sessions(keep)
    missing_both = F.col("end_plugout").isNull() & F.col("duration_hours").isNull()
    df = df.withColumns({
        "_imputed": missing_both,
        "_incomplete": missing_both & F.col("duration_category").isNull(),
        "_start_fixed": F.col("start_plugin").isNotNull() & (
            F.col("start_plugin_hour").isNull() | (F.col("start_plugin_hour") != F.hour("start_plugin"))
        ),
    })
    df = impute_missing(df, rate)
    actual = elapsed_hours(F.col("start_plugin"), F.col("end_plugout"))
    df = df.withColumn("_reconciled", F.abs(F.col("duration_hours") - actual) > F.lit(RECONCILE_TOLERANCE_HOURS))
    df = reconcile_durations(df)
    band_now = duration_band(F.col("duration_hours"))
    counts = df.agg(
        F.count("*").alias("rows"),
        F.count_if(null_if_token(F.col("_start_text")).isNotNull() & F.col("start_plugin").isNull())
        .alias("unparsed_start"),
        F.count_if(null_if_token(F.col("_kwh_text")).isNotNull() & F.col("el_kwh").isNull()).alias("unparsed_kwh"),
        F.count_if("_incomplete").alias("incomplete"),
        F.count_if("_imputed").alias("imputed"),
        F.count_if(F.coalesce(F.col("_reconciled"), F.lit(False))).alias("reconciled"),
        F.count_if("_start_fixed").alias("start_hour_fixed"),
        F.count_if(F.col("duration_category").isNotNull() & F.col("duration_hours").isNotNull()
                   & (F.col("duration_category") != band_now)).alias("stale_bands"),
        F.count_if(F.col("duration_hours") < 0).alias("negative_durations"),
    )
    distinct_rows = raw.dropDuplicates().agg(F.count("*").alias("distinct_rows"))
    return with_statistic(counts, distinct_rows).select(
        "rows", "distinct_rows", "unparsed_start", "unparsed_kwh", "incomplete", "imputed", "reconciled",
        "start_hour_fixed", "stale_bands", "negative_durations",
    )
