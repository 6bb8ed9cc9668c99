"""Plain-SQL statements of what the exactly-defined jobs return.

Each constant is a complete SELECT over the input tables registered as views
under their own names (``charge_sessions``, ``model_reports``, …), written for
an embedded SQL engine such as DuckDB. The test suite runs them next to the
Spark jobs and compares the results; they are a second statement of the same
rules, not a way to run the jobs.
"""

from __future__ import annotations

from voltcast.functions.text import NULL_TOKENS
from voltcast.schema import DURATION_BANDS, FEATURES, LONGEST_BAND, MONTH_LABELS, WEEKDAY_LABELS

def _nan(col: str) -> str:
    """NaN test that also catches NaN payloads some engines' ``isnan`` misses."""
    return f"(CAST({col} AS VARCHAR) IN ('nan', '-nan', 'NaN'))"


_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _text(col: str) -> str:
    return f"CASE WHEN \"{col}\" IN ({_TOKENS}) THEN NULL ELSE \"{col}\" END"


def _time(col: str) -> str:
    t = f"trim({_text(col)})"
    return (
        "TRY_CAST(CASE "
        f"WHEN regexp_full_match({t}, '\\d{{2}}\\.\\d{{2}}\\.\\d{{4}} \\d{{2}}:\\d{{2}}') "
        f"THEN regexp_replace({t}, '^(\\d{{2}})\\.(\\d{{2}})\\.(\\d{{4}}) (\\d{{2}}):(\\d{{2}})$', '\\3-\\2-\\1 \\4:\\5:00') "
        f"WHEN regexp_full_match({t}, '\\d{{2}}\\.\\d{{2}}\\.\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN regexp_replace({t}, '^(\\d{{2}})\\.(\\d{{2}})\\.(\\d{{4}}) (\\d{{2}}):(\\d{{2}}):(\\d{{2}})$', '\\3-\\2-\\1 \\4:\\5:\\6') "
        f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN {t} "
        "END AS TIMESTAMP)"
    )


def _decimal(col: str) -> str:
    t = f"trim({_text(col)})"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)') "
            f"THEN TRY_CAST(replace({t}, ',', '.') AS DOUBLE) END")


def _integer(col: str, dtype: str) -> str:
    t = f"trim({_text(col)})"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {dtype}) END"


def _band(d: str) -> str:
    parts = " ".join(f"WHEN {d} <= {upper} THEN '{label}'" for upper, label in DURATION_BANDS)
    return f"CASE WHEN {d} IS NULL THEN NULL {parts} ELSE '{LONGEST_BAND}' END"


TYPED_SESSIONS = f"""
SELECT CAST(session_ID AS BIGINT) AS session_id,
  {_text('User_ID')} AS user_id, {_text('Garage_ID')} AS garage_id, {_text('User_type')} AS user_type,
  {_text('Shared_ID')} AS shared_id, {_time('Start_plugin')} AS start_plugin,
  {_integer('Start_plugin_hour', 'INTEGER')} AS start_plugin_hour, {_time('End_plugout')} AS end_plugout,
  {_integer('End_plugout_hour', 'BIGINT')} AS end_plugout_hour, {_decimal('El_kWh')} AS el_kwh,
  {_decimal('Duration_hours')} AS duration_hours, {_text('month_plugin')} AS month_plugin,
  {_text('weekdays_plugin')} AS weekdays_plugin, {_text('Plugin_category')} AS plugin_category,
  {_text('Duration_category')} AS duration_category, {_text('Remarks')} AS remarks
FROM charge_sessions
"""

_RATES = """
SELECT CASE WHEN duration_hours = 0 THEN CASE WHEN el_kwh > 0 THEN 'inf'::DOUBLE WHEN el_kwh < 0 THEN '-inf'::DOUBLE END
            ELSE el_kwh / duration_hours END AS rate
FROM typed WHERE end_plugout IS NOT NULL AND duration_hours IS NOT NULL AND el_kwh IS NOT NULL
"""

_MEDIAN = "SELECT quantile_cont(rate, 0.5) AS rate, count(rate) AS n_rates FROM rates WHERE rate IS NOT NULL"

_IMPUTED_DURATION = "(t.el_kwh / m.rate)"
_IMPUTED_END = f"(t.start_plugin + to_microseconds(CAST(trunc({_IMPUTED_DURATION} * 3600000000.0) AS BIGINT)))"

_STAGED = f"""
SELECT t.session_id, t.user_id, t.garage_id, t.user_type, t.shared_id, t.start_plugin, t.start_plugin_hour,
  CASE WHEN miss THEN {_IMPUTED_END} ELSE t.end_plugout END AS end_plugout,
  CASE WHEN miss THEN hour({_IMPUTED_END}) ELSE t.end_plugout_hour END AS end_plugout_hour,
  t.el_kwh,
  CASE WHEN miss THEN {_IMPUTED_DURATION} ELSE t.duration_hours END AS duration_hours,
  t.month_plugin, t.weekdays_plugin, t.plugin_category,
  CASE WHEN miss THEN {_band(_IMPUTED_DURATION)} ELSE t.duration_category END AS duration_category,
  t.remarks
FROM (SELECT *, end_plugout IS NULL AND duration_hours IS NULL AS miss FROM typed) t, med m
"""

_ELAPSED = "((epoch_us(end_plugout) - epoch_us(start_plugin)) / 3600000000.0)"

_CLEAN = f"""
SELECT session_id, user_id, garage_id, user_type, shared_id, start_plugin,
  CAST(hour(start_plugin) AS INTEGER) AS start_plugin_hour, end_plugout, CAST(end_plugout_hour AS BIGINT) AS end_plugout_hour,
  el_kwh,
  CASE WHEN abs(duration_hours - {_ELAPSED}) > 0.1 THEN {_ELAPSED} ELSE duration_hours END AS duration_hours,
  month_plugin, weekdays_plugin, plugin_category, duration_category, remarks,
  date_trunc('hour', start_plugin) AS hour
FROM staged
"""

_PREFIX = f"WITH typed AS ({TYPED_SESSIONS}), rates AS ({_RATES}), med AS ({_MEDIAN}), staged AS ({_STAGED}), clean AS ({_CLEAN})\n"


def over_sessions(body: str) -> str:
    """``body`` with CTEs ``typed``, ``rates``, ``med``, ``staged`` and ``clean`` in scope."""
    return _PREFIX + body


INGEST_SESSIONS_SQL = over_sessions("SELECT * FROM typed")
CLEAN_SESSIONS_SQL = over_sessions("SELECT * FROM clean")
MEDIAN_CHARGING_RATE_SQL = over_sessions("SELECT CASE WHEN n_rates > 0 THEN rate END AS rate, n_rates FROM med")
IMPUTE_MISSING_SESSIONS_SQL = over_sessions(
    f"SELECT t.session_id, t.start_plugin, t.el_kwh, {_IMPUTED_DURATION} AS duration_hours, "
    f"{_IMPUTED_END} AS end_plugout, CAST(hour({_IMPUTED_END}) AS BIGINT) AS end_plugout_hour, "
    f"{_band(_IMPUTED_DURATION)} AS duration_category "
    "FROM typed t, med m WHERE t.end_plugout IS NULL AND t.duration_hours IS NULL"
)
RECONCILE_DURATIONS_SQL = over_sessions(
    f"SELECT session_id, start_plugin, end_plugout, duration_hours AS stated_hours, {_ELAPSED} AS elapsed_hours, "
    f"duration_category FROM staged WHERE abs(duration_hours - {_ELAPSED}) > 0.1"
)
START_HOUR_REPAIRS_SQL = over_sessions(
    "SELECT session_id, start_plugin, start_plugin_hour AS stated_hour, CAST(hour(start_plugin) AS INTEGER) AS repaired_hour "
    "FROM typed WHERE start_plugin IS NOT NULL AND (start_plugin_hour IS NULL OR start_plugin_hour <> hour(start_plugin))"
)
DEDUPE_SESSIONS_SQL = over_sessions("SELECT DISTINCT * FROM clean")
INCOMPLETE_SESSIONS_SQL = over_sessions(
    "SELECT * FROM typed WHERE end_plugout IS NULL AND duration_hours IS NULL AND duration_category IS NULL"
)
LONG_SESSIONS_SQL = over_sessions(
    "SELECT session_id, garage_id, start_plugin, end_plugout, duration_hours, el_kwh FROM clean WHERE duration_hours > 24"
)


def _hourly(keys: list[str]) -> str:
    k = "".join(f"{c}, " for c in keys)
    notnull = "".join(f" AND {c} IS NOT NULL" for c in keys)
    return (f"SELECT {k}date_trunc('hour', start_plugin) AS hour, coalesce(sum(el_kwh), 0) AS total_kwh, "
            f"count(*) AS n_sessions, avg(el_kwh) AS avg_kwh FROM typed WHERE start_plugin IS NOT NULL{notnull} "
            f"GROUP BY ALL")


HOURLY_DEMAND_SQL = over_sessions(_hourly([]))
STATION_HOURLY_DEMAND_SQL = over_sessions(_hourly(["garage_id"]))


def _features(keys: list[str], drop: bool = True) -> str:
    part = ", ".join(keys)
    pw = f"PARTITION BY {part} " if keys else ""
    w = f"({pw}ORDER BY hour)"

    def frame(n):
        return f"({pw}ORDER BY hour ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"

    def roll(fn, n):
        return f"CASE WHEN count(total_kwh) OVER {frame(n)} = {n} THEN {fn}(total_kwh) OVER {frame(n)} END"

    slot_keys = ", ".join([*keys, "hour(hour)", "isodow(hour)"])
    k = "".join(f"{c}, " for c in keys)
    body = f"""
SELECT {k}hour, total_kwh,
  CAST(lag(n_sessions, 1) OVER {w} AS DOUBLE) AS n_sessions_lag1,
  lag(avg_kwh, 1) OVER {w} AS avg_kwh_lag1,
  CAST(hour(hour) AS INTEGER) AS hour_of_day, CAST(isodow(hour) - 1 AS INTEGER) AS day_of_week,
  CAST(month(hour) AS INTEGER) AS month, CASE WHEN isodow(hour) >= 6 THEN 1 ELSE 0 END AS is_weekend,
  sin(2 * pi() * hour(hour) / 24) AS hour_sin, cos(2 * pi() * hour(hour) / 24) AS hour_cos,
  sin(2 * pi() * (isodow(hour) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(hour) - 1) / 7) AS dow_cos,
  sin(2 * pi() * (month(hour) - 1) / 12) AS month_sin, cos(2 * pi() * (month(hour) - 1) / 12) AS month_cos,
  lag(total_kwh, 1) OVER {w} AS lag_1, lag(total_kwh, 24) OVER {w} AS lag_24,
  lag(total_kwh, 168) OVER {w} AS lag_168,
  lag(total_kwh, 1) OVER {w} - lag(total_kwh, 2) OVER {w} AS diff_lag1,
  {roll('avg', 3)} AS roll_mean_3h, {roll('avg', 6)} AS roll_mean_6h, {roll('avg', 24)} AS roll_mean_24h,
  {roll('stddev_samp', 24)} AS roll_std_24h, {roll('avg', 168)} AS roll_mean_168h,
  avg(total_kwh) OVER (PARTITION BY {slot_keys} ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    AS hour_dow_mean
FROM hourly"""
    if not drop:
        return body
    cond = " AND ".join(f"{c} IS NOT NULL" for c in ["total_kwh", *FEATURES])
    return f"SELECT * FROM ({body}) WHERE {cond}"


BUILD_DEMAND_FEATURES_SQL = _PREFIX.rstrip("\n") + f", hourly AS ({_hourly([])})\n" + _features([])
BUILD_STATION_FEATURES_SQL = _PREFIX.rstrip("\n") + f", hourly AS ({_hourly(['garage_id'])})\n" + _features(["garage_id"])
CATEGORY_DEMAND_FEATURES_SQL = (
    _PREFIX.rstrip("\n") + f", hourly AS ({_hourly(['plugin_category'])})\n" + _features(["plugin_category"])
)
SLOT_HISTORY_SQL = (
    _PREFIX.rstrip("\n") + f", hourly AS ({_hourly([])})\n"
    + f"SELECT hour, total_kwh, hour_dow_mean, lag_168 FROM ({_features([], drop=False)}) "
    + "WHERE hour_of_day = 10 AND day_of_week = 4"
)
_FEATURE_TABLE = _PREFIX.rstrip("\n") + f", hourly AS ({_hourly([])}), feats AS ({_features([])})\n"
HOLDOUT_SPLIT_SQL = _FEATURE_TABLE + (
    "SELECT hour, CASE WHEN row_number() OVER (ORDER BY hour DESC) <= 720 THEN 'test' ELSE 'train' END AS split FROM feats"
)
BACKCAST_SPLIT_SQL = _FEATURE_TABLE + (
    "SELECT hour, CASE WHEN row_number() OVER (ORDER BY hour) <= 720 THEN 'test' ELSE 'train' END AS split FROM feats"
)
MATERIALIZE_TEST_FEATURES_SQL = _FEATURE_TABLE + (
    "SELECT * FROM feats QUALIFY row_number() OVER (ORDER BY hour DESC) <= 720"
)
EDGE_WEEK_SLICE_SQL = _FEATURE_TABLE + (
    "SELECT 'first' AS side, hour, total_kwh, lag_24 FROM feats QUALIFY row_number() OVER (ORDER BY hour) <= 168 "
    "UNION ALL SELECT 'last', hour, total_kwh, lag_24 FROM feats QUALIFY row_number() OVER (ORDER BY hour DESC) <= 168"
)
NAIVE_FORECAST_ERRORS_SQL = _FEATURE_TABLE + """, test AS (SELECT * FROM feats QUALIFY row_number() OVER (ORDER BY hour DESC) <= 720),
pairs AS (SELECT 'lag_24' AS predictor, total_kwh AS y, lag_24 AS p FROM test
          UNION ALL SELECT 'hour_dow_mean', total_kwh, hour_dow_mean FROM test),
agg AS (SELECT predictor, count(*) AS n, avg(abs(y - p)) AS mae, avg((y - p) * (y - p)) AS mse,
               sum((y - p) * (y - p)) AS sse, var_pop(y) * count(*) AS sst FROM pairs GROUP BY predictor)
SELECT predictor, n, mae, mse, sqrt(mse) AS rmse,
  CASE WHEN sst > 0 THEN 1 - sse / sst WHEN sse = 0 THEN 1.0 ELSE 0.0 END AS r2 FROM agg
"""

STATION_TOTALS_SQL = over_sessions(
    "SELECT garage_id, coalesce(sum(el_kwh), 0) AS total_kwh, count(*) AS n_sessions, avg(el_kwh) AS avg_kwh "
    "FROM clean WHERE garage_id IS NOT NULL GROUP BY garage_id"
)
_TOTALS = _PREFIX.rstrip("\n") + (
    ", totals AS (SELECT garage_id, coalesce(sum(el_kwh), 0) AS total_kwh, count(*) AS n_sessions "
    "FROM clean WHERE garage_id IS NOT NULL GROUP BY garage_id)\n"
)
TOP_STATIONS_SQL = _TOTALS + (
    "SELECT CAST(row_number() OVER (ORDER BY total_kwh DESC, garage_id) AS INTEGER) AS rank, garage_id, total_kwh, n_sessions "
    "FROM totals QUALIFY rank <= 15"
)
STATION_IQR_OUTLIERS_SQL = _TOTALS + (
    ", fence AS (SELECT quantile_cont(total_kwh, 0.75) + 1.5 * (quantile_cont(total_kwh, 0.75) - quantile_cont(total_kwh, 0.25)) "
    "AS upper_bound FROM totals) "
    "SELECT garage_id, total_kwh, n_sessions, upper_bound FROM totals, fence WHERE total_kwh > upper_bound"
)
HOUR_OF_DAY_PROFILE_SQL = over_sessions(
    "SELECT CAST(h.h AS INTEGER) AS start_plugin_hour, a.total_kwh, a.mean_kwh FROM range(24) h(h) LEFT JOIN "
    "(SELECT start_plugin_hour, coalesce(sum(el_kwh), 0) AS total_kwh, avg(el_kwh) AS mean_kwh FROM clean "
    "WHERE start_plugin IS NOT NULL GROUP BY 1) a ON a.start_plugin_hour = h.h"
)
WEEKEND_HOUR_PROFILE_SQL = over_sessions(
    "SELECT start_plugin_hour, "
    "CASE WHEN count_if(NOT coalesce(weekdays_plugin IN ('Saturday', 'Sunday'), false)) > 0 THEN "
    "coalesce(sum(el_kwh) FILTER (WHERE NOT coalesce(weekdays_plugin IN ('Saturday', 'Sunday'), false)), 0) END AS weekday_kwh, "
    "CASE WHEN count_if(coalesce(weekdays_plugin IN ('Saturday', 'Sunday'), false)) > 0 THEN "
    "coalesce(sum(el_kwh) FILTER (WHERE coalesce(weekdays_plugin IN ('Saturday', 'Sunday'), false)), 0) END AS weekend_kwh "
    "FROM clean WHERE start_plugin IS NOT NULL GROUP BY 1"
)


def _labelled(label_col: str, labels: list[str]) -> str:
    cells = ", ".join(
        f"CASE WHEN sum(count_if({label_col} = '{lab}')) OVER () > 0 THEN "
        f"coalesce(sum(el_kwh) FILTER (WHERE {label_col} = '{lab}'), 0) END AS \"{lab}\""
        for lab in labels
    )
    return over_sessions(
        f"SELECT start_plugin_hour, {cells} FROM clean WHERE start_plugin IS NOT NULL AND {label_col} IS NOT NULL "
        "GROUP BY start_plugin_hour"
    )


WEEKDAY_HOUR_PROFILE_SQL = _labelled("weekdays_plugin", WEEKDAY_LABELS)
MONTH_HOUR_PROFILE_SQL = _labelled("month_plugin", MONTH_LABELS)

CATEGORY_COUNTS_SQL = over_sessions(
    "SELECT 'plugin_category' AS column_name, plugin_category AS label, count(*) AS sessions FROM clean "
    "WHERE plugin_category IS NOT NULL GROUP BY 2 UNION ALL "
    "SELECT 'duration_category', duration_category, count(*) FROM clean WHERE duration_category IS NOT NULL GROUP BY 2"
)
DEMAND_SUMMARY_SQL = _PREFIX.rstrip("\n") + f", hourly AS ({_hourly([])}), long AS (" + (
    "SELECT 'total_kwh' AS measure, total_kwh AS v FROM hourly UNION ALL SELECT 'n_sessions', n_sessions FROM hourly "
    "UNION ALL SELECT 'avg_kwh', avg_kwh FROM hourly)\n"
    "SELECT measure, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, "
    "quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max "
    "FROM long WHERE v IS NOT NULL GROUP BY measure"
)


def _box(long_cte: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    on = " AND ".join(f"l.{c} = q.{c}" for c in keys)
    return _PREFIX.rstrip("\n") + f", long AS ({long_cte}), " + f"""
q AS (SELECT {k}, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM long WHERE v IS NOT NULL GROUP BY {k}),
w AS (SELECT {", ".join("q." + c for c in keys)}, q.n, q.q1, q.median, q.q3,
             min(v) FILTER (WHERE v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
             max(v) FILTER (WHERE v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
      FROM long l JOIN q ON {on} WHERE v IS NOT NULL GROUP BY ALL)
SELECT {", ".join("w." + c for c in keys)}, w.n, w.q1, w.median, w.q3, w.whisker_low, w.whisker_high,
  count_if(l.v < w.whisker_low OR l.v > w.whisker_high) AS outliers
FROM long l JOIN w ON {on.replace('q.', 'w.')} WHERE l.v IS NOT NULL GROUP BY ALL
"""


BOX_STATS_SQL = _box(
    "SELECT 'el_kwh' AS measure, el_kwh AS v FROM clean UNION ALL SELECT 'duration_hours', duration_hours FROM clean",
    ["measure"],
)
GROUPED_BOX_STATS_SQL = _box(
    " UNION ALL ".join(
        f"SELECT '{g}' AS grouping, {expr} AS group_value, '{m}' AS measure, {m} AS v FROM clean WHERE {expr} IS NOT NULL"
        for g, expr in (("weekdays_plugin", "weekdays_plugin"), ("month_plugin", "month_plugin"),
                        ("start_plugin_hour", "CAST(start_plugin_hour AS VARCHAR)"))
        for m in ("el_kwh", "duration_hours")
    ),
    ["grouping", "group_value", "measure"],
)
START_HOUR_ENERGY_JOINT_SQL = over_sessions(
    "SELECT pairing, start_plugin_hour, y_bin, count(*) AS sessions FROM ("
    "SELECT 'energy' AS pairing, start_plugin_hour, floor(el_kwh / 5) * 5 AS y_bin FROM clean UNION ALL "
    "SELECT 'end_hour', start_plugin_hour, CAST(end_plugout_hour AS DOUBLE) FROM clean) "
    "WHERE start_plugin_hour IS NOT NULL AND y_bin IS NOT NULL GROUP BY ALL"
)


def _pairs() -> str:
    cols = ["start_plugin_hour", "end_plugout_hour", "el_kwh", "duration_hours"]
    parts = []
    for i, x in enumerate(cols):
        for y in cols[i + 1:]:
            parts.append(
                f"SELECT '{x}' AS x, '{y}' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_pop({x}) > 0 "
                f"AND var_pop({y}) > 0 THEN greatest(-1.0, least(1.0, corr({x}, {y}))) END AS corr "
                f"FROM clean WHERE {x} IS NOT NULL AND {y} IS NOT NULL"
            )
    return over_sessions(" UNION ALL ".join(parts))


PAIRWISE_CORRELATIONS_SQL = _pairs()
LOG_ENERGY_SKEW_SQL = over_sessions(
    "SELECT count(v) AS n, CASE WHEN count(v) >= 3 AND var_pop(v) > 0 THEN "
    "sqrt(count(v) * (count(v) - 1)) / (count(v) - 2) * "
    "(sum(power(v - m, 3)) / count(v)) / power(sum(power(v - m, 2)) / count(v), 1.5) END AS skew "
    "FROM (SELECT v, avg(v) OVER () AS m FROM (SELECT ln(1 + coalesce(el_kwh, 0)) AS v FROM clean "
    "WHERE coalesce(el_kwh, 0) > -1))"
)
COLUMN_PROFILE_SQL = over_sessions(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS rows, count_if({c} IS NULL) AS missing FROM clean"
    for c, t in [
        ("session_id", "bigint"), ("user_id", "string"), ("garage_id", "string"), ("user_type", "string"),
        ("shared_id", "string"), ("start_plugin", "timestamp_ntz"), ("start_plugin_hour", "int"),
        ("end_plugout", "timestamp_ntz"), ("end_plugout_hour", "bigint"), ("el_kwh", "double"),
        ("duration_hours", "double"), ("month_plugin", "string"), ("weekdays_plugin", "string"),
        ("plugin_category", "string"), ("duration_category", "string"), ("remarks", "string"),
        ("hour", "timestamp_ntz"),
    ]
))

SERVING_CALL_COUNTS_SQL = """
SELECT model_name, count(*) AS calls, CAST(sum(n_rows) AS BIGINT) AS rows_scored FROM scoring_log
WHERE endpoint = '/predict' AND status_code = 200 AND model_name IS NOT NULL GROUP BY model_name
"""
SERVING_LATENCY_HISTOGRAM_SQL = f"""
WITH obs AS (SELECT latency_seconds AS v FROM scoring_log WHERE endpoint = '/predict' AND status_code = 200
             AND latency_seconds IS NOT NULL AND NOT {_nan('latency_seconds')}),
b(le) AS (VALUES (0.005), (0.01), (0.025), (0.05), (0.075), (0.1), (0.25), (0.5), (0.75), (1.0), (2.5), (5.0),
                 (7.5), (10.0), ('inf'::DOUBLE))
SELECT CAST(b.le AS DOUBLE) AS le, (SELECT count(*) FROM obs WHERE v <= b.le) AS cumulative_count,
  (SELECT coalesce(sum(v), 0) FROM obs) AS latency_sum, (SELECT count(*) FROM obs) AS latency_count FROM b
"""
_REPORT_NAME = "regexp_replace(regexp_extract(model_path, '([^/\\\\]*)$', 1), '(.)\\.[^.]*$', '\\1')"
REPORT_INVENTORY_SQL = f"""
WITH r AS (SELECT *, {_REPORT_NAME} AS model_name FROM model_reports)
SELECT metrics_path, model_name,
  CASE WHEN strpos(model_name, '_model_') > 0 THEN split_part(model_name, '_model_', 1) END AS family,
  CASE WHEN regexp_full_match(regexp_extract(model_name, '_model_(.*)$', 1), '\\d{{8}}_\\d{{4}}')
       THEN TRY_STRPTIME(regexp_extract(model_name, '_model_(.*)$', 1), '%Y%m%d_%H%M') END AS trained_at,
  test_data, CASE WHEN test_data IS NOT NULL THEN strpos(test_data, 'head') > 0 END AS is_head,
  mae, rmse, r2, written_at
FROM r
"""
LATEST_REPORT_PER_FAMILY_SQL = f"""
WITH r AS (SELECT *, {_REPORT_NAME} AS model_name FROM model_reports),
f AS (SELECT *, CASE WHEN strpos(model_name, '_model_') > 0 THEN split_part(model_name, '_model_', 1) END AS family FROM r)
SELECT family, model_name, metrics_path, written_at, mae FROM f WHERE family IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY family ORDER BY written_at DESC, metrics_path DESC) = 1
"""
PROMOTE_CHAMPION_SQL = f"""
SELECT {_REPORT_NAME} AS model_name, model_path, mae, rmse, r2, test_data, metrics_path FROM model_reports
WHERE mae IS NOT NULL AND NOT {_nan('mae')} ORDER BY mae, model_name, metrics_path LIMIT 1
"""
_MISSING = ", ".join(
    f"CASE WHEN {n} IS NULL{'' if n in ('hour_of_day', 'day_of_week', 'month', 'is_weekend') else ' OR ' + _nan(n)} "
    f"THEN '{n}' END" for n in FEATURES
)
VALIDATE_FEATURE_FILES_SQL = f"""
SELECT file_key, row_in_file, arrived_at, feature_row_id, len(m) = 0 AS valid, m AS missing_fields
FROM (SELECT *, list_filter([{_MISSING}], lambda x: x IS NOT NULL) AS m FROM feature_batches)
"""

STATION_DEMAND_GAPS_SQL = _PREFIX.rstrip("\n") + f", hourly AS ({_hourly(['garage_id'])})\n" + """
SELECT garage_id, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS observed_hours,
  date_diff('hour', min(hour), max(hour)) + 1 AS clock_hours,
  date_diff('hour', min(hour), max(hour)) + 1 - count(*) AS missing_hours,
  coalesce(max(gap), 0) AS longest_gap_hours
FROM (SELECT garage_id, hour, date_diff('hour', lag(hour) OVER (PARTITION BY garage_id ORDER BY hour), hour) - 1 AS gap
      FROM hourly) GROUP BY garage_id
"""
STATION_NAIVE_FORECAST_ERRORS_SQL = (
    _PREFIX.rstrip("\n") + f", hourly AS ({_hourly(['garage_id'])}), feats AS ({_features(['garage_id'])})\n"
    + """, test AS (SELECT * FROM feats WHERE garage_id IN (SELECT garage_id FROM feats GROUP BY 1 HAVING count(*) > 720)
               QUALIFY row_number() OVER (PARTITION BY garage_id ORDER BY hour DESC) <= 720),
pairs AS (SELECT garage_id, 'lag_24' AS predictor, total_kwh AS y, lag_24 AS p FROM test
          UNION ALL SELECT garage_id, 'hour_dow_mean', total_kwh, hour_dow_mean FROM test),
agg AS (SELECT garage_id, predictor, count(*) AS n, avg(abs(y - p)) AS mae, avg((y - p) * (y - p)) AS mse,
               sum((y - p) * (y - p)) AS sse, var_pop(y) * count(*) AS sst FROM pairs GROUP BY ALL)
SELECT garage_id, predictor, n, mae, sqrt(mse) AS rmse,
  CASE WHEN sst > 0 THEN 1 - sse / sst WHEN sse = 0 THEN 1.0 ELSE 0.0 END AS r2 FROM agg
"""
)

_RAW_TOKENS = f"({_TOKENS})"
SESSION_QUALITY_COUNTS_SQL = over_sessions(f"""
SELECT (SELECT count(*) FROM charge_sessions) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM charge_sessions)) AS distinct_rows,
  (SELECT count(*) FROM charge_sessions c WHERE Start_plugin NOT IN {_RAW_TOKENS}
     AND {_time('Start_plugin')} IS NULL) AS unparsed_start,
  (SELECT count(*) FROM charge_sessions c WHERE El_kWh NOT IN {_RAW_TOKENS} AND {_decimal('El_kWh')} IS NULL)
    AS unparsed_kwh,
  (SELECT count(*) FROM typed WHERE end_plugout IS NULL AND duration_hours IS NULL AND duration_category IS NULL)
    AS incomplete,
  (SELECT count(*) FROM typed WHERE end_plugout IS NULL AND duration_hours IS NULL) AS imputed,
  (SELECT count(*) FROM staged WHERE abs(duration_hours - {_ELAPSED}) > 0.1) AS reconciled,
  (SELECT count(*) FROM typed WHERE start_plugin IS NOT NULL
     AND (start_plugin_hour IS NULL OR start_plugin_hour <> hour(start_plugin))) AS start_hour_fixed,
  (SELECT count(*) FROM clean WHERE duration_category IS NOT NULL AND duration_hours IS NOT NULL
     AND duration_category <> {_band('duration_hours')}) AS stale_bands,
  (SELECT count(*) FROM clean WHERE duration_hours < 0) AS negative_durations
""")
PARTITION_SESSIONS_BY_MONTH_SQL = over_sessions(
    "SELECT *, CAST(year(start_plugin) AS INTEGER) AS year, CAST(month(start_plugin) AS INTEGER) AS month FROM clean"
)

STATION_HOLDOUT_SPLIT_SQL = (
    _PREFIX.rstrip("\n") + f", hourly AS ({_hourly(['garage_id'])}), feats AS ({_features(['garage_id'])})\n"
    + "SELECT garage_id, hour, CASE WHEN row_number() OVER (PARTITION BY garage_id ORDER BY hour DESC) <= 720 "
    + "THEN 'test' ELSE 'train' END AS split FROM feats "
    + "WHERE garage_id IN (SELECT garage_id FROM feats GROUP BY 1 HAVING count(*) > 720)"
)
STREAM_HOURLY_DEMAND_SQL = HOURLY_DEMAND_SQL
REQUEST_RATE_PER_MINUTE_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS window_start, count(*) AS calls, count(*) / 60.0 AS per_second
FROM scoring_log WHERE endpoint = '/predict' GROUP BY 1
"""
STREAM_HOURLY_MODEL_CALLS_SQL = """
SELECT model_name, date_trunc('hour', ts) AS hour, count(*) AS calls, CAST(sum(n_rows) AS BIGINT) AS rows_scored
FROM scoring_log WHERE endpoint = '/predict' AND status_code = 200 AND model_name IS NOT NULL GROUP BY ALL
"""


def _record(path: str) -> str:
    return f"json_extract_string(j, '$.Records[' || pos || ']{path}')"


_NOTICES = f"""
notices AS (SELECT notice_id, min(received_at) AS received_at, arg_min(payload, received_at) AS payload
            FROM arrival_notices GROUP BY notice_id),
readable AS (SELECT notice_id, received_at, payload::JSON AS j FROM notices
             WHERE json_valid(payload) AND json_type(payload::JSON, '$.Records') = 'ARRAY'),
records AS (SELECT notice_id, received_at, j, unnest(range(CAST(json_array_length(j, '$.Records') AS BIGINT))) AS pos FROM readable),
parsed AS (
  SELECT notice_id, CAST(pos AS INTEGER) AS record_pos, received_at,
    {_record('.s3.bucket.name')} AS bucket,
    url_decode(replace({_record('.s3.object.key')}, '+', ' ')) AS object_key,
    TRY_CAST({_record('.s3.object.size')} AS BIGINT) AS size,
    TRY_CAST(regexp_replace({_record('.eventTime')}, 'Z$', '') AS TIMESTAMP) AS event_time,
    {_record('.eventName')} AS event_name
  FROM records)
"""
PARSE_ARRIVAL_NOTICES_SQL = "WITH " + _NOTICES + "SELECT * FROM parsed"
SCORE_NOTICES_SQL = "WITH " + _NOTICES + """,
deliveries AS (SELECT file_key, arrived_at, count(*) AS n FROM feature_batches GROUP BY ALL),
firsts AS (SELECT file_key, arg_min(n, arrived_at) AS n FROM deliveries GROUP BY file_key)
SELECT p.notice_id, p.record_pos, p.object_key, coalesce(f.n, 0) AS rows_written,
  CASE WHEN f.file_key IS NOT NULL THEN 'scored' ELSE 'missing' END AS status
FROM parsed p LEFT JOIN firsts f ON p.object_key = f.file_key WHERE p.object_key IS NOT NULL
"""


def _instance_check(name: str) -> str:
    kind = f"json_type(inst, '$.{name}')"
    text = f"trim(json_extract_string(inst, '$.{name}'))"
    if name in ("hour_of_day", "day_of_week", "month", "is_weekend"):
        value = f"TRY_CAST(json_extract(inst, '$.{name}') AS DOUBLE)"
        ok = (f"({kind} IN ('BIGINT', 'UBIGINT') OR ({kind} = 'DOUBLE' AND {value} = floor({value})) "
              f"OR ({kind} = 'VARCHAR' AND regexp_full_match({text}, '[+-]?[0-9]+')))")
    else:
        ok = (f"({kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR ({kind} = 'VARCHAR' AND "
              f"regexp_full_match({text}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')))")
    return f"CASE WHEN NOT coalesce({ok}, false) THEN '{name}' END"


VALIDATE_REQUEST_INSTANCES_SQL = f"""
WITH q AS (SELECT request_id, any_value(body) AS body FROM predict_requests GROUP BY request_id),
v AS (SELECT request_id, body::JSON AS j FROM q
      WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT' AND json_type(body::JSON, '$.instances') = 'ARRAY'),
i AS (SELECT request_id, j, unnest(range(CAST(json_array_length(j, '$.instances') AS BIGINT))) AS pos FROM v),
f AS (SELECT request_id, pos, json_extract(j, '$.instances[' || pos || ']') AS inst FROM i),
b AS (SELECT request_id, pos,
        list_sort(list_filter([{", ".join(_instance_check(n) for n in FEATURES)}], lambda x: x IS NOT NULL)) AS bad
      FROM f)
SELECT request_id, CAST(pos AS INTEGER) AS pos, len(bad) = 0 AS valid, bad AS bad_fields FROM b
"""

# Every statement above, by the name of the job it describes.
STATION_PEAK_OCCUPANCY_SQL = _PREFIX + """, stays AS (
  SELECT DISTINCT session_id, garage_id, start_plugin AS s, end_plugout AS e FROM clean
  WHERE garage_id IS NOT NULL AND end_plugout > start_plugin),
at_start AS (
  SELECT a.garage_id, a.s, count(*) AS present
  FROM (SELECT DISTINCT garage_id, s FROM stays) a JOIN stays b ON a.garage_id = b.garage_id AND b.s <= a.s AND b.e > a.s
  GROUP BY ALL),
peaks AS (SELECT garage_id, max(present) AS peak, arg_min(s, (-present, s)) AS first FROM at_start GROUP BY garage_id)
SELECT garage_id, count(*) AS sessions, any_value(peak) AS peak_sessions, any_value(first) AS peak_start
FROM stays JOIN peaks USING (garage_id) GROUP BY garage_id
"""

STATION_HOURLY_LOAD_SQL = _PREFIX + """, stays AS (
  SELECT garage_id, coalesce(el_kwh, 0) AS kwh, start_plugin AS s,
    CASE WHEN end_plugout > start_plugin THEN end_plugout ELSE start_plugin + INTERVAL 1 MICROSECOND END AS e
  FROM clean WHERE garage_id IS NOT NULL AND start_plugin IS NOT NULL),
hours AS (
  SELECT *, unnest(generate_series(date_trunc('hour', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour FROM stays)
SELECT garage_id, hour,
  sum(kwh * (epoch_us(least(e, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(s, hour))) / (epoch_us(e) - epoch_us(s))) AS load_kwh,
  count(*) AS sessions
FROM hours GROUP BY garage_id, hour
"""

BY_JOB = {
    "ingest_sessions": INGEST_SESSIONS_SQL,
    "clean_sessions": CLEAN_SESSIONS_SQL,
    "median_charging_rate": MEDIAN_CHARGING_RATE_SQL,
    "impute_missing_sessions": IMPUTE_MISSING_SESSIONS_SQL,
    "reconcile_durations": RECONCILE_DURATIONS_SQL,
    "start_hour_repairs": START_HOUR_REPAIRS_SQL,
    "dedupe_sessions": DEDUPE_SESSIONS_SQL,
    "incomplete_sessions": INCOMPLETE_SESSIONS_SQL,
    "long_sessions": LONG_SESSIONS_SQL,
    "hourly_demand": HOURLY_DEMAND_SQL,
    "station_hourly_demand": STATION_HOURLY_DEMAND_SQL,
    "build_demand_features": BUILD_DEMAND_FEATURES_SQL,
    "build_station_features": BUILD_STATION_FEATURES_SQL,
    "category_demand_features": CATEGORY_DEMAND_FEATURES_SQL,
    "slot_history": SLOT_HISTORY_SQL,
    "holdout_split": HOLDOUT_SPLIT_SQL,
    "backcast_split": BACKCAST_SPLIT_SQL,
    "materialize_test_features": MATERIALIZE_TEST_FEATURES_SQL,
    "edge_week_slice": EDGE_WEEK_SLICE_SQL,
    "naive_forecast_errors": NAIVE_FORECAST_ERRORS_SQL,
    "station_peak_occupancy": STATION_PEAK_OCCUPANCY_SQL,
    "station_hourly_load": STATION_HOURLY_LOAD_SQL,
    "station_totals": STATION_TOTALS_SQL,
    "top_stations": TOP_STATIONS_SQL,
    "station_iqr_outliers": STATION_IQR_OUTLIERS_SQL,
    "hour_of_day_profile": HOUR_OF_DAY_PROFILE_SQL,
    "weekday_hour_profile": WEEKDAY_HOUR_PROFILE_SQL,
    "month_hour_profile": MONTH_HOUR_PROFILE_SQL,
    "weekend_hour_profile": WEEKEND_HOUR_PROFILE_SQL,
    "category_counts": CATEGORY_COUNTS_SQL,
    "demand_summary": DEMAND_SUMMARY_SQL,
    "box_stats": BOX_STATS_SQL,
    "grouped_box_stats": GROUPED_BOX_STATS_SQL,
    "start_hour_energy_joint": START_HOUR_ENERGY_JOINT_SQL,
    "pairwise_correlations": PAIRWISE_CORRELATIONS_SQL,
    "log_energy_skew": LOG_ENERGY_SKEW_SQL,
    "column_profile": COLUMN_PROFILE_SQL,
    "serving_call_counts": SERVING_CALL_COUNTS_SQL,
    "serving_latency_histogram": SERVING_LATENCY_HISTOGRAM_SQL,
    "report_inventory": REPORT_INVENTORY_SQL,
    "latest_report_per_family": LATEST_REPORT_PER_FAMILY_SQL,
    "promote_champion": PROMOTE_CHAMPION_SQL,
    "validate_feature_files": VALIDATE_FEATURE_FILES_SQL,
    "station_demand_gaps": STATION_DEMAND_GAPS_SQL,
    "station_naive_forecast_errors": STATION_NAIVE_FORECAST_ERRORS_SQL,
    "session_quality_counts": SESSION_QUALITY_COUNTS_SQL,
    "partition_sessions_by_month": PARTITION_SESSIONS_BY_MONTH_SQL,
    "station_holdout_split": STATION_HOLDOUT_SPLIT_SQL,
    "stream_hourly_demand": STREAM_HOURLY_DEMAND_SQL,
    "request_rate_per_minute": REQUEST_RATE_PER_MINUTE_SQL,
    "stream_hourly_model_calls": STREAM_HOURLY_MODEL_CALLS_SQL,
    "parse_arrival_notices": PARSE_ARRIVAL_NOTICES_SQL,
    "score_notices": SCORE_NOTICES_SQL,
    "validate_request_instances": VALIDATE_REQUEST_INSTANCES_SQL,
}
