"""Gapless hourly series: one Celsius value per station and hour, bad rows set
aside, and the sharpest changes from one hour to the next.

Scale notes: readings are dealt out to tasks and reduced to one row per station and hour (in several
steps that all combine map-side, so copies and restated hours cost nothing
later) before anything is ordered. What a station then sends to one task is at
most the 8,760 hours of a year, per state it was reported in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import decimal_number, tenths_f_to_celsius, whole_number
from quarry.operators.dealing import deal_out, distinct_in_shares
from quarry.plans.readings import hour_of_year, read_raw_readings
from quarry.session import fresh_dir, fresh_table_name
from quarry.sources.tables import create_table_as, write_new_parquet

# Differences of raw readings are compared to this many decimals, so that the
# rounding of doubles cannot separate equal ones.
RAW_DECIMALS = 6


def parsed_hours(raw: DataFrame) -> DataFrame:
    """The raw rows with ``_hour`` (hours since January 1, 0:00 of a 365-day
    year), ``_temp`` (the reading as a number) and ``_reason``, why a row can't
    be used: 'time' or 'temperature', null for a usable row."""
    parts = raw.select("*", whole_number("month").alias("_m"), whole_number("day").alias("_d"),
                       whole_number("hour").alias("_h"), decimal_number("temp").alias("_temp"))
    timed = parts.withColumn("_hour", hour_of_year("_m", "_d", "_h")).drop("_m", "_d", "_h")
    return timed.withColumn("_reason", F.when(F.col("_hour").isNull(), "time").when(F.col("_temp").isNull(), "temperature"))


def _usable(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("_reason").isNull())


def _calendar(hour: Column) -> list[Column]:
    """Month, day and hour of the day for an hour of a 365-day year."""
    day = F.date_add(F.lit("2001-01-01").cast("date"), F.floor(hour / 24).cast("int"))
    return [F.month(day).alias("month"), F.dayofmonth(day).alias("day"), (hour % 24).cast("int").alias("hour")]


def hourly_station_series(parsed: DataFrame) -> DataFrame:
    """(station, month, day, hour, celsius, measured): every hour from a
    station's first to its last usable one. A measured hour has the mean of its
    distinct Celsius values; the others lie on the straight line between the
    measured hours around them. The year doesn't wrap around."""
    values = distinct_in_shares(_usable(parsed).select("station", "_hour", tenths_f_to_celsius("_temp").alias("celsius")), "station", "_hour")
    hours = deal_out(values.groupBy("station", "_hour").agg(F.avg("celsius").alias("celsius")), "station")
    following = Window.partitionBy("station").orderBy("_hour")
    pairs = hours.select("station", "_hour", "celsius", F.lead("_hour").over(following).alias("_next_hour"),
                         F.lead("celsius").over(following).alias("_next"))
    last = F.coalesce(F.col("_next_hour") - 1, F.col("_hour"))
    filled = pairs.select("*", F.explode(F.sequence(F.col("_hour"), last)).alias("_at"))
    ahead = F.col("_at") - F.col("_hour")
    share = ahead / (F.col("_next_hour") - F.col("_hour"))
    celsius = F.when(ahead == 0, F.col("celsius")).otherwise(F.col("celsius") + (F.col("_next") - F.col("celsius")) * share)
    return filled.select("station", *_calendar(F.col("_at")), celsius.alias("celsius"), (ahead == 0).alias("measured"))


def largest_hourly_changes(parsed: DataFrame) -> DataFrame:
    """(state, station, direction, delta, month, day, hour): per station and
    state of the later row, the sharpest 'drop' (earlier minus later Celsius
    above 0) and the sharpest 'rise' (below 0) from one hour to the next, with
    the later row's time; the earliest of equal ones. Any usable row is
    compared with any of the hour before. Only the extremes of an hour can
    take part, so those are all that is kept of it."""
    values = distinct_in_shares(_usable(parsed).select("station", "state", "_hour", "_temp"), "station", "_hour")
    hours = deal_out(values.groupBy("station", "state", "_hour").agg(F.min("_temp").alias("low"), F.max("_temp").alias("high")), "station")
    before = Window.partitionBy("station").orderBy("_hour").rangeBetween(-1, -1)
    pairs = hours.select("*", F.min("low").over(before).alias("low_before"), F.max("high").over(before).alias("high_before"))

    def change(earlier: str, later: str, time: Column) -> Column:
        return F.struct(F.round(F.col(earlier) - F.col(later), RAW_DECIMALS).alias("size"), time.alias("order"),
                        (tenths_f_to_celsius(earlier) - tenths_f_to_celsius(later)).alias("delta"), F.col("_hour").alias("at"))

    drop, rise = change("high_before", "low", -F.col("_hour")), change("low_before", "high", F.col("_hour"))
    best = pairs.groupBy("station", "state").agg(
        F.max(F.when(drop["size"] > 0, drop)).alias("drop"), F.min(F.when(rise["size"] < 0, rise)).alias("rise"))
    rows = best.select("state", "station", F.explode(F.create_map(
        F.lit("drop"), F.col("drop"), F.lit("rise"), F.col("rise"))).alias("direction", "change"))
    return rows.filter(F.col("change").isNotNull()) \
        .select("state", "station", "direction", "change.delta", *_calendar(F.col("change.at")))


# ---------------------------------------------------------------- jobs

def hourly_station_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the gapless hourly series as a table and, beside it, the raw rows
    it couldn't use with the reason; returns the stored series."""
    parsed, name = parsed_hours(read_raw_readings(spark, root)), fresh_table_name("hourly_station_series")
    out = fresh_dir(spark, name)
    write_new_parquet(parsed.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason").drop("_hour", "_temp"),
                      out + "/quarantine")
    return create_table_as(hourly_station_series(parsed), name, out + "/series")


def largest_hourly_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Each station's sharpest drop and rise within one hour."""
    return largest_hourly_changes(parsed_hours(read_raw_readings(spark, root)))
