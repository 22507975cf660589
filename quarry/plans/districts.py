"""Mining districts: deposits that a chain of close neighbours links.

Places are points on a sphere in a grid of cubes, so the 180th meridian and
the poles are no borders. A cube is so small that all its places are
neighbours.

Scale notes: of each cube one row is compared with those around it, and the
groups are found among cubes, whose number the sphere limits. Cubes meet in
blocks, so a cube is sent to at most eight blocks instead of to every cube
around it. Most cubes are then in one group with all their neighbours. Where
they aren't, one point of each small part of a cube is compared, and only
pairs of parts that may hold the one missing link are compared point by point.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.components import connected_components
from quarry.plans.deposits import read_deposits
from quarry.session import fresh_dir
from quarry.sources.tables import write_new_parquet

EARTH_KM = 6371.0
#: A cube has this many parts along each side, a block this many cubes.
PARTS, BLOCK = 8, 6
#: Places of cubes further apart than this, counted in cubes, are no neighbours.
AROUND = 2
AXES = ("x", "y", "z")


def _distance(a: str, b: str) -> Column:
    """Straight distance between two points."""
    return F.sqrt(sum(((F.col(f"{a}.{c}") - F.col(f"{b}.{c}")) ** 2 for c in AXES), F.lit(0.0)))


def _gap(a: str, b: str, side: float) -> Column:
    """The least distance between points of two boxes of a grid."""
    return F.sqrt(sum((F.pow(F.greatest(F.abs(F.col(f"{a}.{c}") - F.col(f"{b}.{c}")) - 1, F.lit(0)) * side, F.lit(2.0)) for c in AXES), F.lit(0.0)))


def _points(deposits: DataFrame, side: float) -> DataFrame:
    """(dep_id, at, part, cube) of every deposit with a place; ``at`` is a
    point in kilometres."""
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    spots = deposits.filter(valid & F.col("dep_id").isNotNull()).groupBy("dep_id").agg(F.min(F.struct("latitude", "longitude")).alias("spot"))
    lat, lon = F.radians("spot.latitude"), F.radians("spot.longitude")
    at = F.struct((EARTH_KM * F.cos(lat) * F.cos(lon)).alias("x"), (EARTH_KM * F.cos(lat) * F.sin(lon)).alias("y"), (EARTH_KM * F.sin(lat)).alias("z"))
    part = F.struct(*[F.floor(F.col(f"at.{c}") / (side / PARTS)).alias(c) for c in AXES])
    cube = F.struct(*[F.floor(F.col(f"part.{c}") / PARTS).alias(c) for c in AXES])
    return spots.select("dep_id", at.alias("at")).withColumn("part", part).withColumn("cube", cube)


def _cubes_around(cubes: DataFrame) -> DataFrame:
    """Each two cubes of ``cubes`` (name, cube and more) that are near each
    other once, as ``a`` and ``b``."""
    def block(*steps: int) -> Column:
        return F.struct(*[F.floor((F.col(f"cube.{c}") + step) / BLOCK).alias(c) for c, step in zip(AXES, steps)])

    row, ends = F.struct(*cubes.columns), (-AROUND, AROUND)
    blocks = F.array_distinct(F.array(*[block(x, y, z) for x in ends for y in ends for z in ends]))
    near = [F.abs(F.col(f"a.cube.{c}") - F.col(f"b.cube.{c}")) <= AROUND for c in AXES]
    return cubes.select(row.alias("a"), F.explode(blocks).alias("block")).join(cubes.select(row.alias("b"), block(0, 0, 0).alias("block")), "block") \
        .filter((F.col("a.name") < F.col("b.name")) & near[0] & near[1] & near[2]).select("a", "b")


def _missing_links(points: DataFrame, cubes: DataFrame, side: float, chord: float) -> DataFrame:
    """(a, b) of groups of cubes that a pair of points links, other than the
    points by which ``cubes`` were compared."""
    spark = points.sparkSession
    apart = (F.col("a.district") != F.col("b.district")) & (F.col("a.more") | F.col("b.more"))
    pairs = write_new_parquet(
        _cubes_around(cubes.select("name", "cube", "district", "more")).filter(apart & (_gap("a.cube", "b.cube", side) <= chord))
        .select(F.col("a.cube").alias("cube_a"), F.col("b.cube").alias("cube_b"), F.col("a.district").alias("a"), F.col("b.district").alias("b")),
        fresh_dir(spark, "cubes_apart"))
    parts = points.groupBy("cube", "part").agg(F.min("at").alias("at"))
    close = write_new_parquet(
        pairs.join(parts.toDF("cube_a", "part_a", "one"), "cube_a").join(parts.toDF("cube_b", "part_b", "other"), "cube_b")
        .filter(_gap("part_a", "part_b", side / PARTS) <= chord)
        .select("a", "b", "part_a", "part_b", (_distance("one", "other") <= chord).alias("linked")), fresh_dir(spark, "close_parts"))
    linked = close.filter("linked").select("a", "b").distinct()
    spots = points.select("part", "at").distinct()
    last = close.join(linked, ["a", "b"], "left_anti").join(spots.toDF("part_a", "one"), "part_a").join(spots.toDF("part_b", "other"), "part_b") \
        .filter(_distance("one", "other") <= chord).select("a", "b").distinct()
    return linked.union(last)


def mining_districts(deposits: DataFrame, reach_km: float = 25.0) -> DataFrame:
    """(dep_id, district_id, deposit_count) of every deposit with a valid
    place. Deposits at most ``reach_km`` apart, along the surface, are
    neighbours; a district is all that chains of neighbours link, named by its
    smallest dep_id."""
    chord = 2 * EARTH_KM * math.sin(min(reach_km / (2 * EARTH_KM), math.pi / 2))
    side = chord / math.sqrt(3)
    spark = deposits.sparkSession
    points = write_new_parquet(_points(deposits, side), fresh_dir(spark, "places"))
    cubes = write_new_parquet(
        points.groupBy("cube").agg(F.min("dep_id").alias("name"), F.min("at").alias("at"), (F.min("at") != F.max("at")).alias("more"),
                                   F.count(F.lit(1)).alias("n")),
        fresh_dir(spark, "cubes"))
    links = write_new_parquet(
        _cubes_around(cubes.select("name", "cube", "at")).filter(_distance("a.at", "b.at") <= chord)
        .select(F.col("a.name").alias("a"), F.col("b.name").alias("b")), fresh_dir(spark, "cube_links"))
    cubes = write_new_parquet(
        cubes.join(connected_components(links).toDF("name", "component"), "name", "left").withColumn("district", F.coalesce("component", "name")).drop("component"),
        fresh_dir(spark, "grouped_cubes"))
    merged = connected_components(_missing_links(points, cubes, side, chord)).toDF("district", "component")
    named = cubes.join(merged, "district", "left").select("cube", "n", F.coalesce("component", "district").alias("district_id"))
    sizes = named.groupBy("district_id").agg(F.sum("n").alias("deposit_count"))
    return points.select("dep_id", "cube").join(named.join(sizes, "district_id"), "cube").select("dep_id", "district_id", "deposit_count")


def mining_districts_job(spark: SparkSession, root: str) -> DataFrame:
    """Districts of deposits at most 25 km from the next."""
    return mining_districts(read_deposits(spark, root))
