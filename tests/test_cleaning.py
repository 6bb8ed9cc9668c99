"""Parsing and repair rules on small hand-made sessions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import export_rows, session
from voltcast.operators import cleaning as C
from voltcast.sources.sessions import type_sessions


def typed(spark, rows):
    return type_sessions(export_rows(spark, rows))


def test_text_parsing(spark):
    # Made-up export cells, including deliberately broken ones.
    rows = [
        session("05.03.2024 07:05", kwh="26,6", hours=" 1.5 ", user_id="NA"),
        session("2024-03-05 07:05:09", kwh="err", hours="NaN", user_id=" a "),
        session("31.02.2024 10:15", kwh="1d", hours="-0,25", user_id="#N/A"),
        session("31.03.2024 02:30", kwh="-3", hours="", user_id=""),
        session("unknown", kwh="0.", hours=",5", user_id="null"),
        session("05.03.2024 07:05:30", kwh=" 12 ", hours="inf"),
    ]
    got = typed(spark, rows).orderBy("session_id").select("start_plugin", "el_kwh", "duration_hours", "user_id").collect()
    assert got[0] == (dt.datetime(2024, 3, 5, 7, 5), 26.6, 1.5, None)
    assert got[1] == (dt.datetime(2024, 3, 5, 7, 5, 9), None, None, " a ")
    assert got[2] == (None, None, -0.25, None)
    # A wall-clock time inside a daylight-saving gap is an ordinary time.
    assert got[3] == (dt.datetime(2024, 3, 31, 2, 30), -3.0, None, None)
    assert got[4] == (None, 0.0, 0.5, None)
    assert got[5] == (dt.datetime(2024, 3, 5, 7, 5, 30), 12.0, None, None)


def test_hour_fields_parse_integers_only(spark):
    rows = [session("05.03.2024 07:05", start_plugin_hour=" 7 ", end_plugout_hour="7.5"),
            session("05.03.2024 07:05", start_plugin_hour="x", end_plugout_hour="12")]
    got = typed(spark, rows).orderBy("session_id").select("start_plugin_hour", "end_plugout_hour").collect()
    assert got == [(7, None), (None, 12)]


def test_even_count_median(spark):
    rows = [session("01.01.2024 10:00", kwh=k, hours="1", end="01.01.2024 11:00") for k in (1, 2, 4, 10)]
    assert C.median_charging_rate(typed(spark, rows)).first() == (3.0, 4)


def test_zero_durations_count_as_infinite_rates(spark):
    pairs = [(1, 1), (2, 1), (5, 0), (0, 0)]
    rows = [session("01.01.2024 10:00", kwh=k, hours=h, end="01.01.2024 11:00") for k, h in pairs]
    assert C.median_charging_rate(typed(spark, rows)).first() == (2.0, 3)


def test_no_rates_gives_null_median(spark):
    rows = [session("01.01.2024 10:00", kwh=1)]
    assert C.median_charging_rate(typed(spark, rows)).first() == (None, 0)


def test_imputation_fills_both_and_bands(spark):
    rows = [session("01.01.2024 23:00", kwh=7)]
    out = C.clean_sessions(typed(spark, rows), rate=2.0).first()
    assert out["duration_hours"] == 3.5
    assert out["end_plugout"] == dt.datetime(2024, 1, 2, 2, 30)
    assert out["end_plugout_hour"] == 2
    assert out["duration_category"] == "Between 3 and 6 hours"


def test_one_side_missing_is_not_imputed(spark):
    rows = [session("01.01.2024 10:00", kwh=7, end="01.01.2024 12:00")]
    assert C.clean_sessions(typed(spark, rows), rate=2.0).first()["duration_hours"] is None


@pytest.mark.parametrize("kwh,band", [(6, "Less than 3 hours"), (6.02, "Between 3 and 6 hours"),
                                      (36, "Between 15 and 18 hours"), (36.02, "More than 18 hours")])
def test_band_edges(spark, kwh, band):
    rows = [session("01.01.2024 10:00", kwh=kwh)]
    assert C.clean_sessions(typed(spark, rows), rate=2.0).first()["duration_category"] == band


def test_reconciliation_tolerance_and_stale_band(spark):
    rows = [
        session("01.01.2024 10:00", kwh=5, end="01.01.2024 12:00", hours="2,05", duration_category="Less than 3 hours"),
        session("01.01.2024 10:00", kwh=5, end="01.01.2024 12:00", hours="2,5", duration_category="Less than 3 hours"),
        session("01.01.2024 10:00", kwh=5, end="01.01.2024 10:30", hours="0,6", duration_category="x"),
    ]
    out = C.clean_sessions(typed(spark, rows), rate=2.0).orderBy("session_id").collect()
    assert [r["duration_hours"] for r in out] == [2.05, 2.0, 0.6]
    assert [r["duration_category"] for r in out] == ["Less than 3 hours", "Less than 3 hours", "x"]


def test_start_hour_repaired_and_bucketed(spark):
    rows = [session("01.01.2024 22:50", kwh=30, end="02.01.2024 06:00", start_plugin_hour="5")]
    out = C.clean_sessions(typed(spark, rows), rate=2.0).first()
    assert out["start_plugin_hour"] == 22
    assert out["hour"] == dt.datetime(2024, 1, 1, 22, 0)


def test_audit_lists(spark):
    rows = [
        session("01.01.2024 10:00", kwh=4, end="01.01.2024 12:00", hours="2", start_plugin_hour="9"),
        session("01.01.2024 10:00", kwh=4, end="01.01.2024 12:00", hours="3", start_plugin_hour="10"),
        session("01.01.2024 10:00", kwh=4, start_plugin_hour="10"),
        session(None, kwh=4, start_plugin_hour="3"),
    ]
    t = typed(spark, rows)
    assert C.start_hour_repairs(t).select("session_id").collect() == [(1,)]
    assert C.reconciled_sessions(t, 2.0).select("session_id", "elapsed_hours").collect() == [(2, 2.0)]
    assert [r.session_id for r in C.incomplete_sessions(t).collect()] == [3, 4]
    imputed = C.imputed_sessions(t, 2.0).orderBy("session_id").collect()
    assert [(r.session_id, r.duration_hours, r.end_plugout) for r in imputed] == [(3, 2.0, dt.datetime(2024, 1, 1, 12)), (4, 2.0, None)]


def test_duplicates_removed_only_when_identical(spark):
    rows = [session("01.01.2024 10:00", kwh=4, session_id=1), session("01.01.2024 10:00", kwh=4, session_id=1),
            session("01.01.2024 10:00", kwh=5, session_id=1)]
    clean = C.clean_sessions(typed(spark, rows), rate=2.0)
    assert C.drop_duplicate_rows(clean).count() == 2
    assert clean.where(F.col("session_id") == 1).count() == 3


def test_wall_clock_arithmetic_ignores_the_session_zone(spark):
    # Made-up sessions inside and around a daylight-saving gap of a European zone.
    rows = [session("31.03.2024 02:30", kwh=20, end="31.03.2024 16:40", hours="14,166667"),
            session("31.03.2024 01:30", kwh=7)]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Oslo")
    try:
        out = C.clean_sessions(typed(spark, rows), rate=7.0).orderBy("session_id").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert out[0].duration_hours == 14.166667
    assert out[1].end_plugout == dt.datetime(2024, 3, 31, 2, 30) and out[1].end_plugout_hour == 2


def test_wall_clock_micros_round_trip(spark):
    from voltcast.functions.timefn import from_wallclock_micros, wallclock_micros

    df = spark.sql("SELECT explode(array(timestamp_ntz'1969-12-31 23:59:59.999999', "
                   "timestamp_ntz'2024-03-31 02:30:00.5', timestamp_ntz'2000-02-29 00:00:00')) AS ts")
    back = df.select("ts", from_wallclock_micros(wallclock_micros(F.col("ts"))).alias("b")).collect()
    assert all(r.ts == r.b for r in back)
    assert df.select(wallclock_micros(F.col("ts")).alias("m")).first().m == -1
