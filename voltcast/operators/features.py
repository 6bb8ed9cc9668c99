"""Past-only features of an hourly demand series.

Every look-back counts observed rows, not clock hours: an hour without
sessions has no row, so ``lag_24`` is the 24th earlier row. All frames end
at the previous row, so no feature sees its own hour's demand.

With series keys every window is partitioned by the keys, so each series is
processed independently and in parallel. Without keys the whole series is
one window partition; that is bounded by the number of hours (8,784 a year),
not by the number of sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltcast.functions.numeric import cyclical
from voltcast.functions.timefn import calendar_columns
from voltcast.schema import FEATURES, TARGET

LAGS = (1, 24, 168)
ROLLING_MEANS = (3, 6, 24, 168)
ROLLING_STD = 24
SLOT_COLUMNS = ("hour_of_day", "day_of_week")


def _full_frame(agg, col, w, n):
    frame = w.rowsBetween(-n, -1)
    return F.when(F.count(col).over(frame) == n, agg(col).over(frame))


def demand_features(hourly: DataFrame, keys: list[str] | tuple[str, ...] = (), drop_incomplete: bool = True) -> DataFrame:
    """The 22 features plus ``hour``, the target and the keys.

    Rows lacking any history a feature needs are dropped unless
    ``drop_incomplete`` is false.
    """
    keys = list(keys)
    y = F.col(TARGET)
    w = Window.partitionBy(*keys).orderBy("hour")
    cal = calendar_columns(F.col("hour"))
    df = hourly.withColumns(cal)
    hour_sin, hour_cos = cyclical(F.col("hour_of_day"), 24)
    dow_sin, dow_cos = cyclical(F.col("day_of_week"), 7)
    month_sin, month_cos = cyclical(F.col("month"), 12, offset=1)
    slot = Window.partitionBy(*keys, *SLOT_COLUMNS).orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    exprs = {
        "n_sessions_lag1": F.lag("n_sessions", 1).over(w).cast("double"),
        "avg_kwh_lag1": F.lag("avg_kwh", 1).over(w),
        "hour_sin": hour_sin, "hour_cos": hour_cos,
        "dow_sin": dow_sin, "dow_cos": dow_cos,
        "month_sin": month_sin, "month_cos": month_cos,
    }
    for lag in LAGS:
        exprs[f"lag_{lag}"] = F.lag(y, lag).over(w)
    exprs["diff_lag1"] = F.lag(y, 1).over(w) - F.lag(y, 2).over(w)
    for n in ROLLING_MEANS[:3]:
        exprs[f"roll_mean_{n}h"] = _full_frame(F.avg, TARGET, w, n)
    exprs[f"roll_std_{ROLLING_STD}h"] = _full_frame(F.stddev_samp, TARGET, w, ROLLING_STD)
    exprs["roll_mean_168h"] = _full_frame(F.avg, TARGET, w, 168)
    exprs["hour_dow_mean"] = F.avg(y).over(slot)
    df = df.withColumns(exprs)
    out = df.select(*keys, "hour", TARGET, *FEATURES)
    if drop_incomplete:
        out = out.dropna(subset=[TARGET, *FEATURES])
    return out


def slot_history(hourly: DataFrame, hour_of_day: int = 10, day_of_week: int = 4, keys=()) -> DataFrame:
    """Observed hours of one hour-of-week slot with the slot's past-only mean and ``lag_168``."""
    full = demand_features(hourly, keys, drop_incomplete=False)
    return full.where(
        (F.col("hour_of_day") == hour_of_day) & (F.col("day_of_week") == day_of_week)
    ).select(*keys, "hour", TARGET, "hour_dow_mean", "lag_168")
