"""Movies that share their fans, to recommend what to watch next.

Scale notes: ratings are first folded into one row per fan and movie. Two
movies meet at each fan of both, and nearly all that meet do so at one very
active fan only. Such a pair can only be among the best if the other movie is
one of those with the fewest fans among that fan's movies; so few are kept of
each fan. Movies with more fans in common still meet if the most active fan
of each is left out, so only the other fans' movies are paired. Thus a fan of
very many movies, who is the most active one of nearly all, pairs few of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.dealing import deal_out
from quarry.plans.ratings import read_ratings

LEAST_STARS = 4


def _with_most_active(fans: DataFrame) -> DataFrame:
    """``fans`` (movie_id, reviewer_id) with the number of the movie's
    ``fans`` and the most active of them, ``top``: movies and reviewer_id."""
    active = fans.join(fans.groupBy("reviewer_id").agg(F.count(F.lit(1)).alias("movies")), "reviewer_id", "left")
    movies = active.groupBy("movie_id").agg(F.count(F.lit(1)).alias("fans"), F.max(F.struct("movies", "reviewer_id")).alias("top"))
    return fans.join(movies, "movie_id")


def _pairs_to_compare(fans: DataFrame, k: int) -> DataFrame:
    """(movie_id, similar_id, shared_fans, all_fans), each two movies once:
    every pair with several fans in common, and of those with one in common
    all that can be among the ``k`` most similar of either movie. ``all_fans``
    is the sum of both movies' fans."""
    each = _with_most_active(fans)
    # one more than k, as the movie itself can be among them
    fewest = Window.partitionBy("reviewer_id").orderBy("fans", "movie_id")
    small = each.withColumn("n", F.row_number().over(fewest)).filter(F.col("n") <= k + 1)
    # a fan with so many small movies has k for each other movie; larger ones with one fan in common are less similar
    enough = fans.join(small.filter(F.col("n") == k + 1).select("reviewer_id", F.col("fans").alias("enough")), "reviewer_id") \
        .groupBy("movie_id").agg(F.min("enough").alias("enough"))
    others = each.filter("reviewer_id <> top.reviewer_id")

    def meetings(one: DataFrame, other: DataFrame, which: str, met: int) -> DataFrame:
        """Pairs at a fan of both; first the movie whose most active fan is less active."""
        sides = [F.struct(f"{side}.top", f"{side}.movie_id") for side in ("one", "other")]
        first, second = F.least(*sides), F.greatest(*sides)
        return one.alias("one").join(other.alias("other"), "reviewer_id").filter(which) \
            .select(first["movie_id"].alias("movie_id"), second["movie_id"].alias("similar_id"), first["top"]["reviewer_id"].alias("top_fan"),
                    (F.col("one.fans") + F.col("other.fans")).alias("all_fans"), F.lit(met).alias("met"))

    several = meetings(others, others, "one.movie_id < other.movie_id", 1)
    single = meetings(each.join(enough, "movie_id", "left"), small, "one.movie_id <> other.movie_id AND (enough IS NULL OR other.fans <= enough)", 0)
    # dealt out once, for the sums and for the join; few pairs meet twice where they arise
    pairs = deal_out(several.union(single), "similar_id", "top_fan").groupBy("similar_id", "top_fan", "movie_id") \
        .agg(F.sum("met").alias("met"), F.max("all_fans").alias("all_fans"), (F.min("met") == 0).alias("single"))
    # of the fans left out, only the first movie's can be one of both
    left_out = fans.select(F.col("movie_id").alias("similar_id"), F.col("reviewer_id").alias("top_fan"), F.lit(1).alias("left_out"))
    shared = F.when(F.col("met") == 0, 1).otherwise(F.col("met") + F.coalesce("left_out", F.lit(0)))
    return pairs.join(left_out, ["similar_id", "top_fan"], "left").withColumn("shared_fans", shared).filter("shared_fans > 1 OR single") \
        .select("movie_id", "similar_id", "shared_fans", "all_fans")


def similar_movies(ratings: DataFrame, k: int = 10) -> DataFrame:
    """(movie_id, position, similar_id, shared_fans, similarity): for every
    movie the ``k`` others with the largest share of fans in common: fans of
    both among the fans of either. A fan gave four stars or more at least once.
    Equal similarities are ordered by similar_id; movies without a fan in
    common with any other have no rows."""
    fans = ratings.filter((F.col("stars") >= LEAST_STARS) & F.col("movie_id").isNotNull()).select("movie_id", "reviewer_id").distinct()
    # each two movies once; their similarity is the same both ways
    pairs = _pairs_to_compare(fans, k).withColumn("similarity", F.col("shared_fans") / (F.col("all_fans") - F.col("shared_fans")))
    both = pairs.select(F.inline(F.array(*[
        F.struct(F.col(a).alias("movie_id"), F.col(b).alias("similar_id"), "shared_fans", "similarity")
        for a, b in (("movie_id", "similar_id"), ("similar_id", "movie_id"))])))
    best = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), "similar_id")
    return both.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= k) \
        .select("movie_id", "position", "similar_id", "shared_fans", "similarity")


def similar_movies_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten movies that share most of each movie's fans."""
    return similar_movies(read_ratings(spark, root))
