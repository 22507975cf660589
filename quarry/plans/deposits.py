"""Mineral deposits: distinct (country, commodity) lists with gapless ids,
partitioned storage, commodity sets and lookups.

Commodity strings are kept whole ('Copper, Iron' and 'Iron, Copper' are two
values) except where a job explicitly splits them on commas.

Scale notes: deduplication is a hash aggregate that combines map-side, so a
(country, commodity) pair repeated across a third of the rows collapses to
one row per map task before any shuffle; only distinct pairs are then
range-partitioned for numbering, where no key can be hot.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quarry.functions.parsing import trim_ws
from quarry.operators.numbering import number_rows
from quarry.session import fresh_dir, fresh_table_name
from quarry.sources.csv import register_external_csv, write_delimited
from quarry.sources.orc import write_orc_partitioned
from quarry.sources.tables import create_table_as, read_table

CSV_SCHEMA = StructType([
    StructField("dep_id", LongType(), True),
    StructField("country", StringType(), True),
    StructField("commodity", StringType(), True),
])


def read_deposits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "deposits")


def dedupe_and_number(deposits: DataFrame, cols: tuple[str, ...] = ("country", "commodity")) -> DataFrame:
    """Distinct rows of ``cols``, sorted ascending (code-point order, nulls
    first) and numbered 1..n without gaps as ``id``."""
    pairs = deposits.select(*cols).distinct()
    return number_rows(pairs, [F.asc_nulls_first(c) for c in cols], "id")


def commodity_sets(deposits: DataFrame) -> DataFrame:
    """(country, min_list): the sorted distinct non-null commodity strings of
    each country; all-null countries get an empty list. Pairs are made
    distinct before they are grouped, so a country with most of the rows
    sends each commodity once, not once per map task."""
    pairs = deposits.select("country", "commodity").distinct()
    return pairs.groupBy("country").agg(F.sort_array(F.collect_set("commodity")).alias("min_list"))


def countries_with_commodity(deposits: DataFrame, item: str = "Diamond") -> DataFrame:
    """Non-null countries having a deposit whose commodity is exactly ``item``."""
    return (deposits.filter((F.col("commodity") == item) & F.col("country").isNotNull())
            .select("country").distinct())


def countries_with_commodity_part(deposits: DataFrame, item: str = "Gold") -> DataFrame:
    """Non-null countries having a deposit listing ``item`` among its
    comma-separated, blank-trimmed commodities."""
    pattern = r"(?:^|,)\s*" + re.escape(item) + r"\s*(?:,|\z)"
    return (deposits.filter(F.col("commodity").rlike(pattern) & F.col("country").isNotNull())
            .select("country").distinct())


def deposit_changes(deposits: DataFrame) -> DataFrame:
    """Rows removed by deduplication: raw (country, commodity) rows against
    their distinct list, as a multiset difference with side and copies.

    The distinct list holds every pair once, so only the raw side can hold
    more: each pair seen n > 1 times gives ('before', n - 1). That is one
    grouped count (combined map-side) instead of a general difference; see
    ``quarry.operators.sets.diff_rows`` for two unrelated inputs."""
    counts = deposits.groupBy("country", "commodity").agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") > 1).select(
        "country", "commodity", F.lit("before").alias("side"), (F.col("_n") - 1).alias("copies"))


# ---------------------------------------------------------------- jobs

def dedupe_and_number_job(spark: SparkSession, root: str) -> DataFrame:
    """Number the distinct pairs and save them as header-less CSV."""
    numbered = dedupe_and_number(read_deposits(spark, root))
    write_delimited(numbered, fresh_dir(spark, "deposits_numbered"), header=False)
    return numbered


def write_deposits_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the numbered pairs as Snappy ORC partitioned by country and
    return the table read back."""
    numbered = dedupe_and_number(read_deposits(spark, root))
    return write_orc_partitioned(numbered, fresh_dir(spark, "deposits_by_country"), ["country"])


def country_commodity_sets_job(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct commodity strings per country, stored as a table."""
    sets = commodity_sets(read_deposits(spark, root))
    name = fresh_table_name("country_commodity_sets")
    return create_table_as(sets, name, fresh_dir(spark, name))


def countries_with_commodity_job(spark: SparkSession, root: str) -> DataFrame:
    """Countries with a deposit whose commodity is exactly 'Diamond'."""
    return countries_with_commodity(read_deposits(spark, root), "Diamond")


def countries_with_commodity_part_job(spark: SparkSession, root: str) -> DataFrame:
    """Countries with a deposit listing 'Gold' among its commodities."""
    return countries_with_commodity_part(read_deposits(spark, root), "Gold")


def deposit_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw (country, commodity) rows that deduplication removed, with copies."""
    return deposit_changes(read_deposits(spark, root))


def deposits_csv_roundtrip_job(spark: SparkSession, root: str) -> DataFrame:
    """Export dep_id, country, commodity as quoted CSV with a header, name the
    folder as an external table and read it back with the declared schema."""
    path = fresh_dir(spark, "deposits_csv")
    write_delimited(read_deposits(spark, root).select("dep_id", "country", "commodity"), path, header=True)
    return register_external_csv(spark, fresh_table_name("deposits_csv"), path, CSV_SCHEMA)


def commodity_part_counts(deposits: DataFrame) -> DataFrame:
    """Deposits per country and single commodity: compound strings are split
    on commas, trimmed and lower-cased, empty parts dropped, and each deposit (dep_id)
    counts once per commodity however often it is repeated or listed."""
    parts = deposits.filter(F.col("commodity").isNotNull()).select(
        "country", "dep_id", F.explode(F.split("commodity", ",")).alias("part"))
    named = parts.select("country", "dep_id", F.lower(trim_ws("part")).alias("commodity")).filter(F.length("commodity") > 0)
    return named.distinct().groupBy("country", "commodity").agg(F.count(F.lit(1)).alias("deposits"))


def commodity_part_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Deposits per country and single commodity."""
    return commodity_part_counts(read_deposits(spark, root))


def commodity_by_status(deposits: DataFrame) -> DataFrame:
    """Deposits (distinct dep_id) per single commodity and development
    status as delivered, compound commodity strings split on commas, trimmed
    and lower-cased, to see which commodities are mined and which are prospects."""
    parts = deposits.filter(F.col("commodity").isNotNull()).select(
        "dep_id", "dev_status", F.explode(F.split("commodity", ",")).alias("part"))
    named = parts.select("dep_id", "dev_status", F.lower(trim_ws("part")).alias("commodity")).filter(F.length("commodity") > 0)
    return named.distinct().groupBy("commodity", "dev_status").agg(F.count(F.lit(1)).alias("deposits"))


def commodity_by_status_job(spark: SparkSession, root: str) -> DataFrame:
    """Deposits per single commodity and development status."""
    return commodity_by_status(read_deposits(spark, root))


def deposits_near_duplicates(deposits: DataFrame) -> DataFrame:
    """Sites with equal name and country (both non-null, exact) recorded
    under more than one dep_id: the number of ids and the lowest and
    highest, to find sites entered twice."""
    ids = deposits.filter(F.col("site_name").isNotNull() & F.col("country").isNotNull()) \
        .select("site_name", "country", "dep_id").distinct()
    return ids.groupBy("site_name", "country").agg(
        F.count(F.lit(1)).alias("ids"), F.min("dep_id").alias("min_dep_id"), F.max("dep_id").alias("max_dep_id")
    ).filter(F.col("ids") > 1)


def deposits_near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Sites entered under more than one deposit id."""
    return deposits_near_duplicates(read_deposits(spark, root))


def deposits_by_province(deposits: DataFrame) -> DataFrame:
    """Deposits (distinct dep_id) per country, province and development
    status as delivered; null provinces and statuses are groups of their own."""
    ids = deposits.select("country", "province", "dev_status", "dep_id").distinct()
    return ids.groupBy("country", "province", "dev_status").agg(F.count(F.lit(1)).alias("deposits"))


def deposits_by_province_job(spark: SparkSession, root: str) -> DataFrame:
    """Deposits per country, province and development status."""
    return deposits_by_province(read_deposits(spark, root))


def ore_type_mix(deposits: DataFrame) -> DataFrame:
    """Deposits (distinct dep_id) per ore type and single commodity, in lower
    case, to see which ore types carry which commodities. A null ore type is a
    group of its own."""
    parts = deposits.select("ore_type", "dep_id", F.explode(F.split("commodity", ",")).alias("part"))
    named = parts.select("ore_type", "dep_id", F.lower(trim_ws("part")).alias("commodity")).filter(F.length("commodity") > 0)
    return named.distinct().groupBy("ore_type", "commodity").agg(F.count(F.lit(1)).alias("deposit_count"))


def ore_type_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Deposits per ore type and single commodity."""
    return ore_type_mix(read_deposits(spark, root))


def commodity_associations(deposits: DataFrame) -> DataFrame:
    """(commodity_a, commodity_b, deposits_both, deposits_a, deposits_b, lift):
    pairs of commodities that deposits carry together, a before b. Compound
    strings are split on commas, trimmed and lower-cased; a deposit counts once
    per pair, however often it is repeated. A lift above 1 means more often
    together than by chance.

    Rows are reduced to one sorted list per deposit before pairs are made, so
    pairs only arise within what one deposit carries."""
    parts = F.transform(F.split(F.concat_ws(",", F.collect_set("commodity")), ","), lambda part: F.lower(trim_ws(part)))
    carried = deposits.groupBy("dep_id").agg(F.array_sort(F.array_distinct(F.filter(parts, lambda p: F.length(p) > 0))).alias("carried")) \
        .filter(F.size("carried") > 0)
    single = carried.select(F.explode("carried").alias("commodity")).groupBy("commodity").agg(F.count(F.lit(1)).alias("n"))
    later = F.slice("carried", F.col("i") + 2, F.size("carried"))
    both = carried.select("carried", F.posexplode("carried").alias("i", "commodity_a")) \
        .select("commodity_a", F.explode(later).alias("commodity_b")) \
        .groupBy("commodity_a", "commodity_b").agg(F.count(F.lit(1)).alias("deposits_both"))
    known = both.join(single.toDF("commodity_a", "deposits_a"), "commodity_a").join(single.toDF("commodity_b", "deposits_b"), "commodity_b")
    n = carried.agg(F.count(F.lit(1)).cast("double")).scalar()
    return known.select("commodity_a", "commodity_b", "deposits_both", "deposits_a", "deposits_b",
                        (F.col("deposits_both") * n / (F.col("deposits_a").cast("double") * F.col("deposits_b"))).alias("lift"))


def commodity_associations_job(spark: SparkSession, root: str) -> DataFrame:
    """Commodities that occur together in one deposit, with their lift."""
    return commodity_associations(read_deposits(spark, root))
