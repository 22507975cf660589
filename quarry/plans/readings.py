"""Hourly station readings: typed loading, hottest states, step changes.

Raw readings arrive as eleven strings per row (station, month, day, hour,
temp in tenths of a degree Fahrenheit, flag, latitude, longitude, elevation,
state, name) with header lines, blanks, padding and repeats mixed in. The jobs
first derive *loaded readings* -- rows whose trimmed month is a whole number,
with Celsius computed per row -- and then aggregate, rank or compare them.

Scale notes: every aggregate is a hash aggregate with a map-side partial step,
so a state holding a large share of the rows costs no more than any other.
The step-change jobs order each station's readings in windows keyed by
(station, month) rather than by station alone, and stitch month boundaries
back together through a small per-(station, month) table; one busy station is
thereby spread over up to twelve tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.functions.parsing import (
    decimal_number, season_of, tenths_f_to_celsius, whole_number,
)
from quarry.operators.dealing import distinct_in_shares
from quarry.session import fresh_dir
from quarry.sources.csv import merge_csv_parts, read_csv_inferred, write_delimited
from quarry.sources.tables import read_table, replace_table, store_table, write_new_parquet

RAW_COLUMNS = ["station", "month", "day", "hour", "temp", "flag", "latitude",
               "longitude", "elevation", "state", "name"]
RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS])

# Means within this relative distance of the best are treated as equal, so
# that float rounding in a distributed sum cannot split a true tie.
TIE_TOLERANCE = 1e-9


def read_raw_readings(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings with the declared all-string schema."""
    return read_table(spark, root, "readings", RAW_SCHEMA)


def typed_readings(raw: DataFrame) -> DataFrame:
    """Loaded readings: integers for whole-number month, day and hour, doubles
    for numeric temp and coordinates, Celsius per row, rows without a month
    dropped (header lines included). Text columns are kept as delivered."""
    return (
        raw.select(
            F.col("station"),
            whole_number("month").alias("month"),
            whole_number("day").alias("day"),
            whole_number("hour").alias("hour"),
            tenths_f_to_celsius(decimal_number("temp")).alias("celsius"),
            F.col("flag"),
            decimal_number("latitude").alias("latitude"),
            decimal_number("longitude").alias("longitude"),
            decimal_number("elevation").alias("elevation"),
            F.col("state"),
            F.col("name"),
        )
        .filter(F.col("month").isNotNull())
    )


def top_per_period(groups: DataFrame, period, value: str = "avg_temp", ties: bool = True,
                   key: str = "state") -> DataFrame:
    """Rows whose value equals the highest of their period (within
    TIE_TOLERANCE, relative); ties are all kept, or with ``ties=False`` only
    the smallest ``key`` among them (nulls first). The window runs over one
    row per group, never over raw readings."""
    periods = [period] if isinstance(period, str) else list(period)
    best = F.col("_best")
    slack = F.lit(TIE_TOLERANCE) * F.greatest(F.lit(1.0), F.abs(best))
    top = groups.withColumn("_best", F.max(value).over(Window.partitionBy(*periods))) \
        .filter(F.col(value) >= best - slack).drop("_best")
    if ties:
        return top
    first = Window.partitionBy(*periods).orderBy(F.asc_nulls_first(key))
    return top.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") == 1).drop("_n")


def top_state_per_month(loaded: DataFrame, ties: bool = True) -> DataFrame:
    """(state, month, avg_temp) of the state or states with the highest mean
    Celsius in each month; groups without any reading are ignored. With
    ``ties=False`` one state per month, the smallest."""
    groups = (
        loaded.groupBy("state", "month")
        .agg(F.avg("celsius").alias("avg_temp"))
        .filter(F.col("avg_temp").isNotNull())
    )
    return top_per_period(groups, "month", ties=ties).select("state", "month", "avg_temp")


def top_state_per_season(loaded: DataFrame, labels: dict | None = None, ties: bool = True) -> DataFrame:
    """(state, season, avg_temp) of the hottest state or states per season.
    The mean is over the readings of the season, not over monthly means."""
    groups = (
        loaded.withColumn("season", season_of("month", labels))
        .groupBy("state", "season")
        .agg(F.avg("celsius").alias("avg_temp"))
        .filter(F.col("avg_temp").isNotNull())
    )
    return top_per_period(groups, "season", ties=ties).select("state", "season", "avg_temp")


def period_mean_ranking(loaded: DataFrame, first_month: int = 6, last_month: int = 8,
                        limit: int | None = None) -> DataFrame:
    """Every state by mean Celsius over the given months, hottest first
    (null means last, then state). ``limit`` keeps only the first rows."""
    ranked = (
        loaded.filter(F.col("month").between(first_month, last_month))
        .groupBy("state")
        .agg(F.avg("celsius").alias("avg_temp"))
        .orderBy(F.desc_nulls_last("avg_temp"), F.asc_nulls_first("state"))
    )
    return ranked.limit(limit) if limit is not None else ranked


def mean_by_state_month(loaded: DataFrame) -> DataFrame:
    """Mean Celsius and number of loaded rows for every (state, month)."""
    return loaded.groupBy("state", "month").agg(
        F.avg("celsius").alias("avg_temp"),
        F.count(F.lit(1)).alias("reading_count"),
    )


# ---------------------------------------------------------------- step changes

_DAYS_BEFORE_MONTH = [0, 31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334]
_DAYS_IN_MONTH = [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]


def hour_of_year(month, day, hour):
    """Hours since January 1, 0:00 of a non-leap year; null for an invalid
    or incomplete time."""
    m, d, h = F.col(month), F.col(day), F.col(hour)
    before = F.try_element_at(F.array(*[F.lit(x) for x in _DAYS_BEFORE_MONTH]), m)
    length = F.try_element_at(F.array(*[F.lit(x) for x in _DAYS_IN_MONTH]), m)
    valid = m.between(1, 12) & d.between(1, length) & h.between(0, 23)
    return F.when(valid, ((before + d - 1) * 24 + h).cast("bigint"))


def step_deltas(loaded: DataFrame) -> DataFrame:
    """Every distinct loaded reading with its station's previous reading and
    the number of its exact ``copies``.

    Copies are folded before readings are ordered, so that a flooded station
    costs no task more than its hours. Each further copy follows the one before
    without a change; ``unchanged_copies`` is that change. Readings of a station are ordered by (month, day, hour), nulls first, and
    equal times by Celsius, nulls first, then by state (nulls first), so that
    the result does not depend on the input order. Adds prev_month, prev_day, prev_hour,
    prev_celsius (null for a station's first reading, which also gets
    has_prev = false) and delta = prev_celsius - celsius.

    The window is keyed by (station, month) so a station is ordered in up to
    twelve independent tasks; the reading before the first one of a month is
    the last reading of the station's nearest earlier month, found on a small
    per-(station, month) table and joined back on the same keys.
    """
    # station is never null in readings; stating it lets both branches below
    # share one exchange (the boundary join would otherwise add the filter
    # to one side only).
    base = loaded.filter(F.col("station").isNotNull()).groupBy("station", "state", "month", "day", "hour", "celsius").agg(
        F.count(F.lit(1)).alias("copies"))
    w = Window.partitionBy("station", "month").orderBy(
        F.asc_nulls_first("day"), F.asc_nulls_first("hour"), F.asc_nulls_first("celsius"),
        F.asc_nulls_first("state"))
    seq = (
        base.withColumn("_rn", F.row_number().over(w))
        .withColumn("_lag_day", F.lag("day").over(w))
        .withColumn("_lag_hour", F.lag("hour").over(w))
        .withColumn("_lag_celsius", F.lag("celsius").over(w))
    )
    # The last reading of each (station, month), taken from the window's own
    # numbering: the aggregate reuses the window's partitioning, and both
    # branches share one exchange, so the readings are scanned once. They only
    # do while both need the same columns, hence the copies here.
    last = seq.groupBy("station", "month").agg(
        F.max_by(F.struct(F.col("day").alias("d"), F.col("hour").alias("h"), F.col("celsius").alias("c"), F.col("copies").alias("n")),
                 "_rn").alias("_last"))
    wm = Window.partitionBy("station").orderBy("month")
    boundary = last.select(
        "station", "month",
        F.lag("month").over(wm).alias("_b_month"),
        F.lag("_last").over(wm).alias("_b"),
    )
    first = F.col("_rn") == 1
    joined = seq.join(boundary, ["station", "month"], "left")
    out = joined.select(
        "station", "state", "month", "day", "hour", "celsius", "copies",
        F.when(first, F.col("_b_month")).otherwise(F.col("month")).alias("prev_month"),
        F.when(first, F.col("_b.d")).otherwise(F.col("_lag_day")).alias("prev_day"),
        F.when(first, F.col("_b.h")).otherwise(F.col("_lag_hour")).alias("prev_hour"),
        F.when(first, F.col("_b.c")).otherwise(F.col("_lag_celsius")).alias("prev_celsius"),
        (~first | F.col("_b_month").isNotNull()).alias("has_prev"),
    )
    return out.withColumn("delta", F.col("prev_celsius") - F.col("celsius"))


def unchanged_copies() -> Column:
    """0.0 for a reading with a temperature that was delivered more than once:
    the change from one copy to the next."""
    return F.when((F.col("copies") > 1) & F.col("celsius").isNotNull(), F.lit(0.0))


def _hourly_only(deltas: DataFrame) -> DataFrame:
    """``deltas`` with null for changes between readings not one hour apart."""
    step = hour_of_year("month", "day", "hour") - hour_of_year("prev_month", "prev_day", "prev_hour")
    return deltas.withColumn("delta", F.when(step == 1, F.col("delta")))


def step_change_extremes(loaded: DataFrame, consecutive_only: bool = False) -> DataFrame:
    """(state, station, max_delta, min_delta) of previous-minus-current
    changes, grouped by station and the state of the later reading; positive
    means cooling. With ``consecutive_only``, only changes between readings
    exactly one hour apart count and groups without one are left out."""
    d = step_deltas(loaded)
    d = _hourly_only(d) if consecutive_only else d.withColumn("unchanged", unchanged_copies())
    high, low = ("delta", "delta") if consecutive_only else (F.greatest("delta", "unchanged"), F.least("delta", "unchanged"))
    out = d.groupBy("station", "state").agg(F.max(high).alias("max_delta"), F.min(low).alias("min_delta"))
    if consecutive_only:
        out = out.filter(F.col("max_delta").isNotNull())
    return out.select("state", "station", "max_delta", "min_delta")


def largest_step_change(loaded: DataFrame, consecutive_only: bool = False) -> DataFrame:
    """Per (station, state of the later reading) the change with the largest
    absolute value and the later reading's time; ties go to the earliest time
    (nulls first), then the larger change. With ``consecutive_only``, only
    changes from one hour to the next count."""
    d = step_deltas(loaded)
    d = _hourly_only(d) if consecutive_only else d.withColumn("delta", F.coalesce("delta", unchanged_copies()))
    d = d.filter(F.col("delta").isNotNull())
    never = F.lit(-(2 ** 40)).cast("bigint")
    best = F.struct(
        F.abs("delta").alias("a"),
        (-F.col("month").cast("bigint")).alias("m"),
        (-F.coalesce(F.col("day").cast("bigint"), never)).alias("d"),
        (-F.coalesce(F.col("hour").cast("bigint"), never)).alias("h"),
        F.col("delta").alias("delta"),
        F.col("month").alias("month"), F.col("day").alias("day"), F.col("hour").alias("hour"),
    )
    return (
        d.groupBy("station", "state").agg(F.max(best).alias("_b"))
        .select("state", "station", "_b.delta", "_b.month", "_b.day", "_b.hour")
    )


# ---------------------------------------------------------------- raw lookups

def hottest_day(raw: DataFrame, month: int = 7, hour: int = 12) -> DataFrame:
    """Per station the day of the warmest reading at the given month and
    hour, with that raw reading (tenths of a degree Fahrenheit); ties go to
    the earliest day."""
    rows = raw.select(
        "station",
        whole_number("month").alias("month"), whole_number("day").alias("day"),
        whole_number("hour").alias("hour"), decimal_number("temp").alias("temp_raw"),
    ).filter(
        (F.col("month") == month) & (F.col("hour") == hour)
        & F.col("day").isNotNull() & F.col("temp_raw").isNotNull()
    )
    best = F.struct(F.col("temp_raw").alias("t"), (-F.col("day").cast("bigint")).alias("nd"), F.col("day").alias("day"))
    return rows.groupBy("station").agg(F.max(best).alias("_b")).select(
        "station", "_b.day", F.col("_b.t").alias("temp_raw"))


def _at_instant(raw: DataFrame, month: int, day: int, hour: int) -> DataFrame:
    return raw.filter(
        (whole_number("month") == month) & (whole_number("day") == day) & (whole_number("hour") == hour))


def snapshot_at(raw: DataFrame, month: int = 9, day: int = 22, hour: int = 17) -> DataFrame:
    """Station, name and raw reading of every row taken at one instant,
    ordered by name, then reading."""
    return (
        _at_instant(raw, month, day, hour)
        .select("station", "name", decimal_number("temp").alias("temp_raw"))
        .orderBy(F.asc_nulls_first("name"), F.asc_nulls_first("temp_raw"), F.asc_nulls_first("station"))
    )


def count_readings_at(raw: DataFrame, month: int = 9, day: int = 22, hour: int = 17) -> DataFrame:
    """Number of rows taken at one instant, whatever the reading."""
    return _at_instant(raw, month, day, hour).agg(F.count(F.lit(1)).alias("reading_count"))


# ---------------------------------------------------------------- jobs

def load_readings_job(spark: SparkSession, root: str, table: str = "readings_typed") -> DataFrame:
    """Read raw readings with the declared schema, convert them and make them
    the contents of the typed Parquet table named ``table``, in place of those
    of an earlier load; returns the rows of this load."""
    typed, path = typed_readings(read_raw_readings(spark, root)), fresh_dir(spark, table)
    if spark.catalog.tableExists(table):
        replace_table(spark, table, lambda _: typed, path)
    else:
        store_table(typed, table, path)
    return spark.read.parquet(path)


def _loaded(spark: SparkSession, root: str) -> DataFrame:
    return typed_readings(read_raw_readings(spark, root))


def top_state_per_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Hottest state or states per month by mean Celsius."""
    return top_state_per_month(_loaded(spark, root))


def top_state_per_season_job(spark: SparkSession, root: str) -> DataFrame:
    """Hottest state or states per season by mean Celsius."""
    return top_state_per_season(_loaded(spark, root))


def summer_state_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    """Every state by mean June-August Celsius, hottest first."""
    return period_mean_ranking(_loaded(spark, root), 6, 8)


def mean_temp_by_state_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean Celsius and loaded rows per state and month."""
    return mean_by_state_month(_loaded(spark, root))


def step_change_extremes_job(spark: SparkSession, root: str) -> DataFrame:
    """Largest and smallest previous-minus-current change per station and state."""
    return step_change_extremes(_loaded(spark, root))


def step_change_extremes_consecutive_job(spark: SparkSession, root: str) -> DataFrame:
    """The same for readings exactly one hour apart."""
    return step_change_extremes(_loaded(spark, root), consecutive_only=True)


def largest_step_change_job(spark: SparkSession, root: str) -> DataFrame:
    """Each station's single largest change and when it happened."""
    return largest_step_change(_loaded(spark, root))


def hottest_july_noon_per_station_job(spark: SparkSession, root: str) -> DataFrame:
    """Each station's warmest July noon reading and its day."""
    return hottest_day(read_raw_readings(spark, root), 7, 12)


def snapshot_at_job(spark: SparkSession, root: str) -> DataFrame:
    """Stations, names and raw readings on September 22 at hour 17."""
    return snapshot_at(read_raw_readings(spark, root), 9, 22, 17)


def count_readings_at_job(spark: SparkSession, root: str) -> DataFrame:
    """Number of readings on September 22 at hour 17."""
    return count_readings_at(read_raw_readings(spark, root), 9, 22, 17)


# ---------------------------------------------------------------- CSV exchange

def first_half_year(raw: DataFrame) -> Column:
    """True for rows whose trimmed month is a whole number from 1 to 6."""
    return F.coalesce(whole_number("month").between(1, 6), F.lit(False))


def export_half_years(raw: DataFrame, folder: str) -> list[str]:
    """Write raw readings as two CSV datasets with header lines and CR LF
    line ends: months 1-6 and everything else. Returns their paths."""
    first, second = f"{folder}/first_half", f"{folder}/second_half"
    write_delimited(raw.filter(first_half_year(raw)), first, header=True, line_sep="\r\n")
    write_delimited(raw.filter(~first_half_year(raw)), second, header=True, line_sep="\r\n")
    return [first, second]


def readings_csv_roundtrip_job(spark: SparkSession, root: str) -> DataFrame:
    """Export the raw readings as two half-year CSV files and read them back
    as one table with the declared schema; a file whose header names the
    columns in another order fails the read."""
    paths = export_half_years(read_raw_readings(spark, root), fresh_dir(spark, "readings_csv"))
    return merge_csv_parts(spark, paths, RAW_SCHEMA)


def readings_csv_inferred_job(spark: SparkSession, root: str) -> DataFrame:
    """Read exported readings with names from the header and inferred types."""
    paths = export_half_years(read_raw_readings(spark, root), fresh_dir(spark, "readings_csv"))
    return read_csv_inferred(spark, paths)


# ---------------------------------------------------------------- data quality

HOURS_PER_YEAR = 8760


def restated_readings(loaded: DataFrame) -> DataFrame:
    """Station hours reported with more than one distinct Celsius value:
    (station, month, day, hour, min_celsius, max_celsius, distinct_values).
    Repeats of the same value are not restatements."""
    timed = loaded.filter(F.col("day").isNotNull() & F.col("hour").isNotNull() & F.col("celsius").isNotNull())
    values = distinct_in_shares(timed.select("station", "month", "day", "hour", "celsius"), "station", "month", "day", "hour")
    return (
        values.groupBy("station", "month", "day", "hour")
        .agg(F.min("celsius").alias("min_celsius"), F.max("celsius").alias("max_celsius"),
             F.count(F.lit(1)).alias("distinct_values"))
        .filter(F.col("distinct_values") > 1)
    )


def station_coverage(loaded: DataFrame) -> DataFrame:
    """Per station: hours of the year with a usable reading (valid time and
    a Celsius value), their share of the 8,760 hours, and the longest run of
    hours without one between two usable hours (null with fewer than two).

    Distinct usable hours of a station are bounded by the hours of a year,
    so the per-station window holds at most 8,760 rows whatever the input."""
    timed = loaded.filter(F.col("celsius").isNotNull()).select("station", hour_of_year("month", "day", "hour").alias("h"))
    hours = distinct_in_shares(timed.filter(F.col("h").isNotNull()), "station")
    w = Window.partitionBy("station").orderBy("h")
    gaps = hours.withColumn("_gap", F.col("h") - F.lag("h").over(w) - 1)
    return gaps.groupBy("station").agg(
        F.count(F.lit(1)).alias("usable_hours"),
        (F.count(F.lit(1)) / F.lit(float(HOURS_PER_YEAR))).alias("coverage"),
        F.max("_gap").cast("bigint").alias("longest_gap_hours"),
    )


def readings_quality(raw: DataFrame) -> DataFrame:
    """Per state as delivered: raw rows, header lines, rows without a usable
    month, loaded rows without a usable temperature, and surplus copies of
    exactly repeated rows."""
    header = F.lit(True)
    for c in RAW_COLUMNS:
        header = header & (F.col(c) == F.lit(c.upper()))
    month = whole_number("month")
    copies = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    surplus = copies.groupBy("state").agg(F.sum(F.col("_n") - 1).alias("repeated_rows"))
    counts = raw.groupBy("state").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(F.coalesce(header, F.lit(False)), 1)).alias("header_rows"),
        F.count(F.when(month.isNull(), 1)).alias("no_month_rows"),
        F.count(F.when(month.isNotNull() & decimal_number("temp").isNull(), 1)).alias("no_temp_rows"),
    )
    return counts.join(surplus, counts["state"].eqNullSafe(surplus["state"])).select(
        counts["state"], "raw_rows", "header_rows", "no_month_rows", "no_temp_rows",
        F.col("repeated_rows").cast("bigint").alias("repeated_rows"))


def restated_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """Station hours reported with more than one Celsius value."""
    return restated_readings(_loaded(spark, root))


def station_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Usable hours and the longest gap per station."""
    return station_coverage(_loaded(spark, root))


def readings_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Header lines, unusable months and temperatures, and copies per state."""
    return readings_quality(read_raw_readings(spark, root))


def monthly_anomalies(loaded: DataFrame, z: float = 3.0) -> DataFrame:
    """Readings more than ``z`` sample standard deviations from the mean of
    their (state, month), to flag sensor faults before ranking.

    The per-(state, month) statistics are one aggregate (combined map-side),
    null state included. They are stored first: Spark then knows the size of
    that small table and sends it to the readings, so that no state's readings
    are shuffled into one task."""
    stats = write_new_parquet(
        loaded.groupBy("state", "month").agg(
            F.avg("celsius").alias("mean_celsius"), F.stddev_samp("celsius").alias("sd_celsius")),
        fresh_dir(loaded.sparkSession, "monthly_statistics"))
    rows = loaded.filter(F.col("celsius").isNotNull()).select("station", "state", "month", "day", "hour", "celsius")
    joined = rows.join(stats.withColumnRenamed("state", "_state").withColumnRenamed("month", "_month"),
                       rows["state"].eqNullSafe(F.col("_state")) & (rows["month"] == F.col("_month")))
    score = F.when(F.col("sd_celsius") > 0, (F.col("celsius") - F.col("mean_celsius")) / F.col("sd_celsius"))
    return joined.filter(F.abs(score) > z).select(
        "station", "state", "month", "day", "hour", "celsius", "mean_celsius", score.alias("z_score"))


def monthly_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    """Readings more than three standard deviations from their state's monthly mean."""
    return monthly_anomalies(_loaded(spark, root))


def flag_summary(loaded: DataFrame) -> DataFrame:
    """Per state and quality flag (as delivered, '' and null kept apart):
    loaded readings, how many have a usable temperature and their mean
    Celsius, to decide which flags to leave out of the rankings."""
    return loaded.groupBy("state", "flag").agg(
        F.count(F.lit(1)).alias("readings"), F.count("celsius").alias("with_temp"),
        F.avg("celsius").alias("avg_temp"))


def flag_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Loaded readings and mean Celsius per state and quality flag."""
    return flag_summary(_loaded(spark, root))


def seasonal_step_changes(loaded: DataFrame, labels: dict | None = None) -> DataFrame:
    """Per state and season of the later reading: the largest and smallest
    change between a station's successive readings (previous minus
    current), and how many changes were measured, to see when stations
    swing most. Same ordering and null rules as ``step_change_extremes``."""
    d = step_deltas(loaded).withColumn("unchanged", unchanged_copies()).filter("delta is not null or unchanged is not null")
    changes = F.col("delta").isNotNull().cast("bigint") + F.when(F.col("unchanged").isNotNull(), F.col("copies") - 1).otherwise(0)
    return d.groupBy("state", season_of("month", labels).alias("season")).agg(
        F.max(F.greatest("delta", "unchanged")).alias("max_delta"), F.min(F.least("delta", "unchanged")).alias("min_delta"),
        F.sum(changes).alias("changes"))


def seasonal_step_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Change extremes per state and season."""
    return seasonal_step_changes(_loaded(spark, root))


def station_moves(loaded: DataFrame) -> DataFrame:
    """Stations reported at more than one latitude, longitude or elevation:
    the number of distinct non-null values of each and their ranges, to
    catch relocated or mislabelled stations."""
    per = loaded.select("station", "latitude", "longitude", "elevation").distinct()
    out = per.groupBy("station").agg(
        F.countDistinct("latitude").alias("latitudes"), F.countDistinct("longitude").alias("longitudes"),
        F.countDistinct("elevation").alias("elevations"),
        F.min("latitude").alias("min_latitude"), F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"), F.max("longitude").alias("max_longitude"),
        F.min("elevation").alias("min_elevation"), F.max("elevation").alias("max_elevation"),
    )
    return out.filter((F.col("latitudes") > 1) | (F.col("longitudes") > 1) | (F.col("elevations") > 1))


def station_moves_job(spark: SparkSession, root: str) -> DataFrame:
    """Stations reported at more than one position."""
    return station_moves(_loaded(spark, root))


def hottest_station_per_state(loaded: DataFrame) -> DataFrame:
    """Per state and month, the station or stations with the highest mean
    Celsius (ties within the tolerance kept), to see which sites drive a
    state's ranking. The ranking window holds one row per station."""
    groups = loaded.groupBy("state", "month", "station").agg(F.avg("celsius").alias("avg_temp")) \
        .filter(F.col("avg_temp").isNotNull())
    return top_per_period(groups, ["state", "month"]).select("state", "month", "station", "avg_temp")


def hottest_station_per_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Hottest station or stations per state and month."""
    return hottest_station_per_state(_loaded(spark, root))


def readings_daily_range(loaded: DataFrame) -> DataFrame:
    """Per station and day (month and whole-number day) with at least two
    readings in Celsius (repeated deliveries count once): the lowest, the
    highest, their spread and the number of readings, to find days with implausible swings."""
    days = loaded.filter(F.col("day").isNotNull() & F.col("celsius").isNotNull())
    return (
        distinct_in_shares(days.select("station", "month", "day", "hour", "celsius"), "station", "month", "day").groupBy("station", "month", "day")
        .agg(F.min("celsius").alias("min_celsius"), F.max("celsius").alias("max_celsius"),
             F.count(F.lit(1)).alias("readings"))
        .filter(F.col("readings") > 1)
        .withColumn("spread", F.col("max_celsius") - F.col("min_celsius"))
    )


def readings_daily_range_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily Celsius spread per station."""
    return readings_daily_range(_loaded(spark, root))
