"""Column contracts shared by every stage."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw export columns after name normalisation, in export order.
SESSION_COLUMNS = [
    "session_id", "user_id", "garage_id", "user_type", "shared_id",
    "start_plugin", "start_plugin_hour", "end_plugout", "end_plugout_hour",
    "el_kwh", "duration_hours", "month_plugin", "weekdays_plugin",
    "plugin_category", "duration_category", "remarks",
]

TYPED_SESSION_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("garage_id", T.StringType()),
    T.StructField("user_type", T.StringType()),
    T.StructField("shared_id", T.StringType()),
    T.StructField("start_plugin", T.TimestampNTZType()),
    T.StructField("start_plugin_hour", T.IntegerType()),
    T.StructField("end_plugout", T.TimestampNTZType()),
    T.StructField("end_plugout_hour", T.LongType()),
    T.StructField("el_kwh", T.DoubleType()),
    T.StructField("duration_hours", T.DoubleType()),
    T.StructField("month_plugin", T.StringType()),
    T.StructField("weekdays_plugin", T.StringType()),
    T.StructField("plugin_category", T.StringType()),
    T.StructField("duration_category", T.StringType()),
    T.StructField("remarks", T.StringType()),
])

CLEAN_SESSION_COLUMNS = SESSION_COLUMNS + ["hour"]

TARGET = "total_kwh"

# The 22 model inputs in the serving contract's order.
FEATURES = [
    "n_sessions_lag1", "avg_kwh_lag1", "hour_of_day", "day_of_week", "month",
    "is_weekend", "hour_sin", "hour_cos", "dow_sin", "dow_cos", "month_sin",
    "month_cos", "lag_1", "lag_24", "lag_168", "diff_lag1", "roll_mean_3h",
    "roll_mean_6h", "roll_mean_24h", "roll_std_24h", "roll_mean_168h",
    "hour_dow_mean",
]

# Integer-typed features of the serving contract; the other 18 are doubles.
INTEGER_FEATURES = ["hour_of_day", "day_of_week", "month", "is_weekend"]

FEATURE_SCHEMA = T.StructType([
    T.StructField(name, T.IntegerType() if name in INTEGER_FEATURES else T.DoubleType())
    for name in FEATURES
])

# Duration bands of the export, each including its upper edge in hours.
DURATION_BANDS = [
    (3.0, "Less than 3 hours"),
    (6.0, "Between 3 and 6 hours"),
    (9.0, "Between 6 and 9 hours"),
    (12.0, "Between 9 and 12 hours"),
    (15.0, "Between 12 and 15 hours"),
    (18.0, "Between 15 and 18 hours"),
]
LONGEST_BAND = "More than 18 hours"

WEEKDAY_LABELS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
MONTH_LABELS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Model families the training run fits.
FAMILIES = ["lr", "dt", "xgb", "lgb"]
