"""How busy stations are over time: cars plugged in at once, and energy by clock hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltcast.functions.timefn import from_wallclock_micros, wallclock_micros

HOUR_MICROS = 3_600_000_000
# Stays are cut into runs of this many hours before they are cut into hours, so that one long stay is no huge array.
HOURS_AT_ONCE = 1_000


def peak_occupancy(sessions: DataFrame) -> DataFrame:
    """Per station, the most sessions plugged in at one moment, and the first such moment.

    A session occupies its station from its start up to, but not including, its
    end. Rows equal in session, station, start and end are one session; rows
    without a station, or that do not end after they start, are left out.

    Arrivals and departures are added up per moment, then swept day by day. A
    day's net change is all that the next days need from it, so no task sorts a
    whole station.
    """
    stays = sessions.where(F.col("garage_id").isNotNull() & (F.col("end_plugout") > F.col("start_plugin"))).select(
        "session_id", "garage_id", "start_plugin", "end_plugout").distinct()
    events = stays.select("garage_id", F.inline(F.array(
        F.struct(F.col("start_plugin").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("end_plugout").alias("moment"), F.lit(-1).alias("change")))))
    moments = events.groupBy("garage_id", "moment").agg(
        F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("arrived")
    ).withColumn("day", F.to_date("moment"))
    within_day = Window.partitionBy("garage_id", "day").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    days = moments.withColumn("present", F.sum("change").over(within_day)).groupBy("garage_id", "day").agg(
        F.sum("change").alias("change"), F.sum("arrived").alias("arrived"),
        F.max("present").alias("most"), F.min(F.struct(-F.col("present"), "moment"))["moment"].alias("moment"))
    earlier_days = Window.partitionBy("garage_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier_days), F.lit(0))
    return days.withColumn("peak", carried + F.col("most")).groupBy("garage_id").agg(
        F.sum("arrived").alias("sessions"), F.max("peak").alias("peak_sessions"),
        F.min(F.struct(-F.col("peak"), "moment"))["moment"].alias("peak_start"))


def hourly_load(sessions: DataFrame) -> DataFrame:
    """Energy per station and clock hour, each session's spread evenly over its stay.

    A session that does not end after it starts, or has no end, gives all its
    energy to the hour of its start; missing energy counts as zero. ``sessions``
    counts those with a part in the hour. Rows without station or start are left out.
    """
    start, end = wallclock_micros(F.col("start_plugin")), wallclock_micros(F.col("end_plugout"))
    hour_of = lambda micros: micros - F.pmod(micros, F.lit(HOUR_MICROS))
    stays = sessions.where("garage_id is not null and start_plugin is not null").select(
        "garage_id", F.coalesce("el_kwh", F.lit(0.0)).alias("kwh"), start.alias("start"),
        F.when(end > start, end).otherwise(start + 1).alias("end"))
    last = hour_of(F.col("end") - 1)
    runs = stays.select("*", last.alias("last"), F.explode(
        F.sequence(hour_of(F.col("start")), last, F.lit(HOUR_MICROS * HOURS_AT_ONCE))).alias("run"))
    hours = runs.select("garage_id", "kwh", "start", "end", F.explode(F.sequence(
        F.col("run"), F.least("last", F.col("run") + HOUR_MICROS * (HOURS_AT_ONCE - 1)), F.lit(HOUR_MICROS))).alias("hour"))
    inside = F.least("end", F.col("hour") + HOUR_MICROS) - F.greatest("start", "hour")
    return hours.groupBy("garage_id", "hour").agg(
        F.sum(F.col("kwh") * (inside / (F.col("end") - F.col("start")))).alias("load_kwh"), F.count("*").alias("sessions")
    ).select("garage_id", from_wallclock_micros(F.col("hour")).alias("hour"), "load_kwh", "sessions")
