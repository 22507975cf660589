"""The temperature to expect at a station and hour, to replace missing or
faulty readings.

The estimate is what is typical of the state at that hour of the day in that
month, plus how much warmer or colder the station usually is. The station's
part is drawn towards zero where it has few readings or hardly differs.

Scale notes: learning takes two aggregates that combine map-side, over
readings joined with a table of one row per state, month and hour.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import tenths_f_to_celsius, whole_number
from quarry.plans.readings import read_raw_readings
from quarry.plans.series import parsed_hours
from quarry.plans.taste import damped_offsets
from quarry.session import ensure_checkpoint_dir, fresh_dir
from quarry.sources.tables import write_new_parquet

HELD_OUT_DAYS = (5, 15, 25)


@dataclass
class Climate:
    """A learned model, as stored tables: ``mean`` (one row), ``typical``
    (state, month, hour, typical) and ``stations`` (station, warmer)."""

    mean: DataFrame
    typical: DataFrame
    stations: DataFrame


def usable_readings(raw: DataFrame) -> DataFrame:
    """(station, state, month, day, hour, celsius) of the rows with a valid time and reading."""
    return parsed_hours(raw).filter(F.col("_reason").isNull()).select(
        "station", "state", *[whole_number(c).alias(c) for c in ("month", "day", "hour")], tenths_f_to_celsius("_temp").alias("celsius"))


def _with_typical(readings: DataFrame, mean: DataFrame, typical: DataFrame) -> DataFrame:
    """``readings`` with ``typical``, the overall mean where the state, month and hour are unknown."""
    known = typical.toDF("_state", "_month", "_hour", "_typical")
    same = F.col("state").eqNullSafe(F.col("_state")) & (F.col("month") == F.col("_month")) & (F.col("hour") == F.col("_hour"))
    return readings.join(known, same, "left").withColumn("typical", F.coalesce("_typical", mean.scalar())) \
        .drop("_state", "_month", "_hour", "_typical")


def learn_climate(readings: DataFrame, path: str) -> Climate:
    """Fit the model to ``readings`` and store it in the new folder ``path``."""
    mean = write_new_parquet(readings.agg(F.avg("celsius").alias("mean")), path + "/mean")
    typical = write_new_parquet(readings.groupBy("state", "month", "hour").agg(F.avg("celsius").alias("typical")), path + "/typical")
    rest = _with_typical(readings, mean, typical).select("station", (F.col("celsius") - F.col("typical")).alias("rest"))
    return Climate(mean, typical, write_new_parquet(damped_offsets(rest, "station", "warmer"), path + "/stations"))


def stored_climate(spark: SparkSession, path: str) -> Climate:
    """A model learned earlier."""
    return Climate(*[spark.read.parquet(f"{path}/{part}") for part in ("mean", "typical", "stations")])


def estimate_readings(hours: DataFrame, climate: Climate) -> DataFrame:
    """``hours`` (station, state, month, hour and others) with ``typical`` and
    ``expected``, the Celsius value to expect; no rows without a learned model."""
    known = _with_typical(hours, climate.mean, climate.typical).filter(F.col("typical").isNotNull()).join(climate.stations, "station", "left")
    return known.select(*hours.columns, "typical", (F.col("typical") + F.coalesce("warmer", F.lit(0.0))).alias("expected"))


def estimate_errors(estimates: DataFrame) -> DataFrame:
    """(hours, error, error_of_typical): root mean squared differences from the
    actual values, of the estimates and of what is typical of the state."""
    def error(of: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("actual") - F.col(of), F.lit(2.0))))
    return estimates.agg(F.count("actual").alias("hours"), error("expected").alias("error"), error("typical").alias("error_of_typical"))


def estimate_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """Learn from all days but the 5th, 15th and 25th and estimate those. The
    model, the estimates and both errors are stored under one new folder."""
    ensure_checkpoint_dir(spark)
    out = fresh_dir(spark, "climate")
    readings, held_out = usable_readings(read_raw_readings(spark, root)), F.col("day").isin(*HELD_OUT_DAYS)
    climate = learn_climate(readings.filter(~held_out), out + "/model")
    hours = readings.filter(held_out).groupBy("station", "state", "month", "day", "hour").agg(F.expr("avg(DISTINCT celsius)").alias("actual"))
    estimates = write_new_parquet(estimate_readings(hours, climate), out + "/estimates")
    write_new_parquet(estimate_errors(estimates), out + "/errors")
    return estimates.drop("typical")
