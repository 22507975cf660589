"""Groups of linked rows: connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import fresh_dir
from quarry.sources.tables import write_new_parquet


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id of its group) for every id in
    ``links`` (a, b: bigint).

    Alternates two steps that hang neighbours onto the smallest id around
    them, until nothing changes; links never grow in number. Every turn is
    written to the shared folder, which cuts the lineage."""
    spark = links.sparkSession
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = write_new_parquet(_to_smallest(_hang_larger(edges)), fresh_dir(spark, "components"))
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a row to the smallest row around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link a row and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    others = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.union(least).distinct()
