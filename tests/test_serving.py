"""Request validation, notice parsing and serving telemetry on made-up inputs."""

from __future__ import annotations

import datetime as dt
import json

from voltcast.ml.serving import answer_requests
from voltcast.ml.training import fit
from voltcast.operators.monitoring import call_counts, latency_histogram
from voltcast.operators.validation import missing_features, request_instances, validate_instances
from voltcast.schema import FEATURES, INTEGER_FEATURES
from voltcast.sources.notices import parse_notices, unreadable_notices

T = dt.datetime(2025, 1, 1)


def instance(**changes):
    # A made-up, well-formed instance of the 22 features.
    base = {name: (1 if name in INTEGER_FEATURES else 0.5) for name in FEATURES}
    base.update(changes)
    return {k: v for k, v in base.items() if v is not ...}


def requests(spark, bodies):
    rows = [(f"{i:032x}", T, b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id string, received_at timestamp_ntz, body string")


def test_instance_rules(spark):
    bodies = [{"instances": [
        instance(),
        instance(hour_of_day="5", lag_1="2.5", extra="ignored"),
        instance(hour_of_day=17.0),
        instance(hour_of_day=17.5),
        instance(month=None, lag_24="abc"),
        instance(day_of_week=...),
        instance(hour_of_day="17.0", lag_1=True),
    ]}]
    got = validate_instances(request_instances(requests(spark, bodies))).orderBy("pos").collect()
    assert [r.valid for r in got] == [True, True, True, False, False, False, False]
    assert got[4].bad_fields == ["lag_24", "month"]
    assert got[5].bad_fields == ["day_of_week"]
    assert got[6].bad_fields == ["hour_of_day", "lag_1"]
    assert got[1].hour_of_day == 5 and got[1].lag_1 == 2.5 and got[2].hour_of_day == 17


def test_requests_answered_in_order(spark):
    rng_rows = [tuple(float(i + j) if n not in INTEGER_FEATURES else (i + j) % 5 for j, n in enumerate(FEATURES))
                + (float(3 * i),) for i in range(60)]
    schema = ", ".join(f"{n} {'int' if n in INTEGER_FEATURES else 'double'}" for n in FEATURES) + ", total_kwh double"
    model = fit(spark.createDataFrame(rng_rows, schema), "lr")
    good = [instance(lag_1=float(i)) for i in range(5)]
    # Made-up request bodies; the fourth is deliberately cut short.
    bodies = [{"instances": good}, {"instances": []}, {"instances": [instance(), instance(month=1.5)]},
              '{"instances": [', {"rows": good}, [1, 2]]
    reqs = requests(spark, bodies)
    reqs = reqs.unionByName(reqs.limit(1))
    out = {r.request_id: r for r in answer_requests(reqs, model, "lr_model_x").collect()}
    assert len(out) == 6
    first = out[f"{0:032x}"]
    assert first.status == "ok" and first.model_name == "lr_model_x" and len(first.predictions) == 5
    assert first.predictions == sorted(first.predictions) or first.predictions == sorted(first.predictions, reverse=True)
    assert out[f"{1:032x}"].predictions == [] and out[f"{1:032x}"].n_instances == 0
    assert [out[f"{i:032x}"].status for i in (2, 3, 4, 5)] == ["rejected"] * 4
    assert out[f"{2:032x}"].n_instances == 2 and out[f"{3:032x}"].n_instances is None


def test_feature_rows_missing_fields(spark):
    schema = ", ".join(f"{n} {'int' if n in INTEGER_FEATURES else 'double'}" for n in FEATURES)
    full = tuple(1 if n in INTEGER_FEATURES else 1.0 for n in FEATURES)
    holes = tuple(None if n == "hour_of_day" else float("nan") if n == "lag_168" else v for n, v in zip(FEATURES, full))
    got = missing_features(spark.createDataFrame([full, holes], schema)).collect()
    assert got[0].valid and got[0].missing_fields == []
    assert not got[1].valid and got[1].missing_fields == ["hour_of_day", "lag_168"]


def notice(key, size=10, name="ObjectCreated:Put"):
    return {"eventName": name, "eventTime": "2025-01-05T12:00:00.000Z",
            "s3": {"bucket": {"name": "landing"}, "object": {"key": key, "size": size}}}


def test_notice_parsing(spark):
    # Made-up notices; notice 2 is deliberately cut short.
    payloads = [
        (1, json.dumps({"Records": [notice("incoming/feat+a%C3%A9.parquet"), notice("b.parquet")]})),
        (1, json.dumps({"Records": [notice("incoming/feat+a%C3%A9.parquet"), notice("b.parquet")]})),
        (2, '{"Records": [{"eventName": '),
        (3, json.dumps({"Records": []})),
        (4, json.dumps({"Other": 1})),
    ]
    df = spark.createDataFrame([(i, T, p) for i, p in payloads], "notice_id long, received_at timestamp_ntz, payload string")
    got = parse_notices(df).orderBy("notice_id", "record_pos").collect()
    assert [(r.notice_id, r.record_pos, r.object_key) for r in got] == [(1, 0, "incoming/feat aé.parquet"), (1, 1, "b.parquet")]
    assert got[0].event_time == dt.datetime(2025, 1, 5, 12) and got[0].size == 10 and got[0].bucket == "landing"
    assert sorted(r.notice_id for r in unreadable_notices(df).collect()) == [2, 4]


def test_call_counts_and_histogram(spark):
    # A made-up serving log.
    rows = [(1, T, "/predict", "m1", 200, 3, 0.004), (2, T, "/predict", "m1", 200, 2, 0.3),
            (3, T, "/predict", "m1", 500, 0, 0.1), (4, T, "/health", "m1", 200, 0, 0.001),
            (5, T, "/predict", None, 200, 1, None), (6, T, "/predict", "m2", 200, 4, float("nan"))]
    log = spark.createDataFrame(rows, "call_id long, ts timestamp_ntz, endpoint string, model_name string, "
                                      "status_code int, n_rows long, latency_seconds double")
    assert sorted(call_counts(log).collect()) == [("m1", 2, 5), ("m2", 1, 4)]
    hist = latency_histogram(log).orderBy("le").collect()
    assert len(hist) == 15 and hist[0].cumulative_count == 1 and hist[-1].cumulative_count == 2
    assert hist[-1].latency_count == 2 and abs(hist[-1].latency_sum - 0.304) < 1e-12
    empty = latency_histogram(log.limit(0)).collect()
    assert len(empty) == 15 and all(r.cumulative_count == 0 and r.latency_count == 0 for r in empty)
