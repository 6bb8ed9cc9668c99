"""Sketch quantiles stay within their stated rank error of the exact answer."""

from __future__ import annotations

import math

import numpy as np

from voltcast.plans import profiles, sessions


def rank_ok(sorted_values, value, target, tol):
    """Some 1-based rank r holding ``value`` has |r − target| ≤ tol."""
    lo = int(np.searchsorted(sorted_values, value, side="left")) + 1
    hi = int(np.searchsorted(sorted_values, value, side="right"))
    return lo <= hi and (lo - tol <= target <= hi + tol)


def test_approx_median_rate_within_rank_bound(spark, duck, small_dir):
    row = sessions.approx_median_charging_rate(spark, small_dir).first()
    sql = sessions_rates_sql()
    rates = np.sort(np.array([r[0] for r in duck.execute(sql).fetchall()], dtype=float))
    assert row.n_rates == len(rates)
    assert rank_ok(rates, row.rate, len(rates) / 2, 0.001 * len(rates) + 1)


def sessions_rates_sql():
    from voltcast.plans.sql_definitions import over_sessions

    return over_sessions("SELECT rate FROM rates WHERE rate IS NOT NULL")


def test_approx_demand_quantiles_within_rank_bound(spark, duck, small_dir):
    from voltcast.plans.sql_definitions import HOURLY_DEMAND_SQL, over_sessions

    exact = {
        "total_kwh": np.sort([r[1] for r in duck.execute(HOURLY_DEMAND_SQL).fetchall()]),
        "el_kwh": np.sort([r[0] for r in duck.execute(over_sessions(
            "SELECT el_kwh FROM clean WHERE el_kwh IS NOT NULL")).fetchall()]),
    }
    rows = profiles.approx_demand_quantiles(spark, small_dir).orderBy("measure", "p").collect()
    assert len(rows) == 14
    for r in rows:
        vals = exact[r.measure]
        assert r.n == len(vals)
        assert rank_ok(vals, r.value, r.p * r.n, 0.01 * r.n + 1)
    for m in exact:
        seq = [r.value for r in rows if r.measure == m]
        assert seq == sorted(seq)


def test_station_quantiles_within_rank_bound(spark, duck, small_dir):
    from voltcast.plans.sql_definitions import STATION_HOURLY_DEMAND_SQL

    per_station = {}
    for g, _, total, _, _ in duck.execute(STATION_HOURLY_DEMAND_SQL).fetchall():
        per_station.setdefault(g, []).append(total)
    rows = profiles.approx_station_hourly_quantiles(spark, small_dir).collect()
    assert {r.garage_id for r in rows} == set(per_station)
    for r in rows:
        vals = np.sort(per_station[r.garage_id])
        assert r.hours == len(vals) and r.p50 <= r.p95
        for p, v in ((0.5, r.p50), (0.95, r.p95)):
            assert rank_ok(vals, v, p * r.hours, 0.01 * r.hours + 1)
    assert not any(math.isnan(r.p50) for r in rows)
