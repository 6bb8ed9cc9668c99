"""Object-created notices for arriving feature files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltcast.functions.text import url_decode_key
from voltcast.functions.timefn import parse_iso_wallclock


def latest_unique(notices: DataFrame) -> DataFrame:
    """One row per ``notice_id``: the first received copy."""
    return notices.groupBy("notice_id").agg(
        F.min("received_at").alias("received_at"),
        F.min_by("payload", "received_at").alias("payload"),
    )


def with_records(notices: DataFrame) -> DataFrame:
    """Adds ``readable`` (valid JSON with a ``Records`` array) and the records as variants."""
    doc = F.try_parse_json(F.col("payload"))
    records = F.try_variant_get(doc, "$.Records", "array<variant>")
    return notices.withColumn("_records", records).withColumn("readable", F.col("_records").isNotNull())


def parse_notices(notices: DataFrame) -> DataFrame:
    """One row per readable notice and record, with the decoded object key."""
    df = with_records(latest_unique(notices)).where(F.col("readable"))
    rec = F.col("_rec")
    return df.select("notice_id", "received_at", F.posexplode("_records").alias("record_pos", "_rec")).select(
        "notice_id",
        F.col("record_pos").cast("int").alias("record_pos"),
        "received_at",
        F.try_variant_get(rec, "$.s3.bucket.name", "string").alias("bucket"),
        url_decode_key(F.try_variant_get(rec, "$.s3.object.key", "string")).alias("object_key"),
        F.try_variant_get(rec, "$.s3.object.size", "bigint").alias("size"),
        parse_iso_wallclock(F.try_variant_get(rec, "$.eventTime", "string")).alias("event_time"),
        F.try_variant_get(rec, "$.eventName", "string").alias("event_name"),
    )


def unreadable_notices(notices: DataFrame) -> DataFrame:
    """Notices whose payload is not JSON with a ``Records`` array (to be quarantined)."""
    return with_records(latest_unique(notices)).where(~F.col("readable")).select("notice_id", "received_at", "payload")
