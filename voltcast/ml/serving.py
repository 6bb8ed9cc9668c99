"""The prediction endpoint as a table operator: requests in, ordered predictions out."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltcast.ml.scoring import PREDICTION, score
from voltcast.operators.validation import request_instances, validate_instances
from voltcast.schema import FEATURES


def answer_requests(requests: DataFrame, model: PipelineModel, model_name: str) -> DataFrame:
    """``request_id, status, n_instances, model_name, predictions`` per distinct request.

    A request is 'ok' when its body holds an ``instances`` array and every
    instance is valid; one bad instance rejects the whole request. Instances
    of a request are scored in parallel and put back in array order.
    """
    parsed = request_instances(requests)
    instances = validate_instances(parsed)
    verdict = instances.groupBy("request_id").agg(F.bool_and("valid").alias("all_valid"))
    requests_ok = parsed.join(verdict, "request_id", "left").withColumn(
        "status",
        F.when(F.col("n_instances").isNotNull() & F.coalesce(F.col("all_valid"), F.lit(True)), F.lit("ok"))
        .otherwise(F.lit("rejected")),
    )
    good = instances.join(requests_ok.where(F.col("status") == "ok").select("request_id"), "request_id", "left_semi")
    scored = score(good.select("request_id", "pos", *FEATURES), model, model_name)
    ordered = scored.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", PREDICTION))).alias("_p")
    ).select("request_id", F.transform("_p", lambda s: s[PREDICTION]).alias("predictions"))
    empty = F.array().cast("array<double>")
    return requests_ok.join(ordered, "request_id", "left").select(
        "request_id", "status", "n_instances",
        F.when(F.col("status") == "ok", F.lit(model_name)).alias("model_name"),
        F.when(F.col("status") == "ok", F.coalesce(F.col("predictions"), empty)).alias("predictions"),
        "received_at",
    )
