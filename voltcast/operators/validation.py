"""Validation of feature rows and scoring requests against the 22-field contract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltcast.functions.numeric import is_missing
from voltcast.schema import FEATURES, INTEGER_FEATURES

_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# A string accepted where a float is expected: a plain decimal number.
_FLOAT_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def missing_features(df: DataFrame) -> DataFrame:
    """Adds ``missing_fields`` (features that are null or NaN, in contract order) and ``valid``."""
    names = F.array(*[
        F.when(F.col(n).isNull() if n in INTEGER_FEATURES else is_missing(F.col(n)), F.lit(n)) for n in FEATURES
    ])
    return df.withColumn("missing_fields", F.filter(names, lambda x: x.isNotNull())) \
        .withColumn("valid", F.size("missing_fields") == 0)


def _field_checks(inst: Column, name: str) -> tuple[Column, Column]:
    """(is the field valid, its value typed per the contract) for one JSON instance."""
    value = F.try_variant_get(inst, f"$.{name}", "variant")
    kind = F.schema_of_variant(value)
    as_double = F.try_variant_get(value, "$", "double")
    text = F.try_variant_get(value, "$", "string")
    is_number = kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")
    if name in INTEGER_FEATURES:
        whole = is_number & (kind.isin(*_INTEGER_TYPES) | (F.floor(as_double) == as_double))
        ok = F.coalesce(whole | ((kind == "STRING") & F.trim(text).rlike(_INTEGER_TEXT)), F.lit(False))
        typed = F.when(kind == "STRING", F.trim(text).try_cast("int")).otherwise(as_double.try_cast("int"))
    else:
        ok = F.coalesce(is_number | ((kind == "STRING") & F.trim(text).rlike(_FLOAT_TEXT)), F.lit(False))
        typed = F.when(kind == "STRING", F.trim(text).try_cast("double")).otherwise(as_double)
    return ok, F.when(ok, typed)


def request_instances(requests: DataFrame) -> DataFrame:
    """Requests with their instances parsed.

    Returns one row per distinct ``request_id`` with ``n_instances`` (null when
    the body is not an object with an ``instances`` array) and ``instances``
    (array of variants).
    """
    unique = requests.dropDuplicates(["request_id"])
    doc = F.try_parse_json(F.col("body"))
    is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))
    arr = F.when(is_object, F.try_variant_get(doc, "$.instances", "array<variant>"))
    return unique.select("request_id", "received_at", arr.alias("instances")).withColumn(
        "n_instances", F.size("instances").cast("int")
    ).withColumn("n_instances", F.when(F.col("instances").isNotNull(), F.col("n_instances")))


def validate_instances(parsed: DataFrame) -> DataFrame:
    """One row per request and instance position: validity, bad fields and typed features."""
    exploded = parsed.where(F.col("instances").isNotNull()).select(
        "request_id", F.posexplode("instances").alias("pos", "_inst")
    )
    checks = {name: _field_checks(F.col("_inst"), name) for name in FEATURES}
    bad = F.array_sort(F.filter(
        F.array(*[F.when(~ok, F.lit(name)) for name, (ok, _) in checks.items()]), lambda x: x.isNotNull()
    ))
    return exploded.select(
        "request_id", F.col("pos").cast("int").alias("pos"),
        bad.alias("bad_fields"),
        *[typed.alias(name) for name, (_, typed) in checks.items()],
    ).withColumn("valid", F.size("bad_fields") == 0)
