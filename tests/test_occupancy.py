"""Cars plugged in at once, and energy by clock hour. All sessions are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from voltcast.operators.occupancy import hourly_load, peak_occupancy

SCHEMA = "session_id long, garage_id string, start_plugin timestamp_ntz, end_plugout timestamp_ntz, el_kwh double"


def at(text: str) -> datetime:
    return datetime.fromisoformat(f"2024-03-{text}")


def test_peak_of_touching_sessions(spark):
    rows = [(1, "A", at("05 08:00"), at("05 12:00"), 1.0), (2, "A", at("05 09:00"), at("05 10:00"), 1.0),
            (3, "A", at("05 10:00"), at("05 11:00"), 1.0), (3, "A", at("05 10:00"), at("05 11:00"), 1.0),
            (4, "B", at("05 10:00"), at("05 10:00"), 1.0), (5, None, at("05 10:00"), at("05 11:00"), 1.0),
            (6, "C", at("05 10:00"), None, 1.0)]
    assert [tuple(r) for r in peak_occupancy(spark.createDataFrame(rows, SCHEMA)).collect()] == [("A", 3, 2, at("05 09:00"))]


def test_peak_matches_counting_at_every_start(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        start = at("01 00:00") + timedelta(minutes=15 * rng.randrange(900))
        # Station A holds most sessions; some stay for days.
        rows.append((i, rng.choice("AAAAB"), start, start + timedelta(minutes=15 * rng.choice([1, 4, 30, 400])), 1.0))
    found = {r.garage_id: (r.sessions, r.peak_sessions, r.peak_start) for r in peak_occupancy(spark.createDataFrame(rows, SCHEMA)).collect()}
    for station in "AB":
        stays = [(s, e) for _, g, s, e, _ in rows if g == station]
        present = {s: sum(a <= s < b for a, b in stays) for s, _ in stays}
        most = max(present.values())
        assert found[station] == (len(stays), most, min(s for s, n in present.items() if n == most))


def test_load_is_spread_over_the_stay(spark):
    rows = [(1, "A", at("05 08:30"), at("05 10:30"), 8.0), (2, "A", at("05 09:00"), at("05 10:00"), None),
            (3, "B", at("05 23:10"), None, 5.0), (4, "B", at("05 23:20"), at("05 22:00"), 1.0),
            (5, "C", at("01 00:00"), at("01 00:00") + timedelta(hours=2500), 2500.0)]
    loads = {(r.garage_id, r.hour): (round(r.load_kwh, 9), r.sessions) for r in hourly_load(spark.createDataFrame(rows, SCHEMA)).collect()}
    long_stay = {at("01 00:00") + timedelta(hours=h): (1.0, 1) for h in range(2500)}
    assert {hour: v for (station, hour), v in loads.items() if station == "C"} == long_stay
    assert {k: v for k, v in loads.items() if k[0] != "C"} == {
        ("A", at("05 08:00")): (2.0, 1), ("A", at("05 09:00")): (4.0, 2), ("A", at("05 10:00")): (2.0, 1),
        ("B", at("05 23:00")): (6.0, 2)}
