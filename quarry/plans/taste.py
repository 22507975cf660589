"""Reviewers' taste, learned from their ratings, and the stars it predicts.

The model says that the stars of a pair are the overall mean, plus how generous
the reviewer is, plus how well the movie is liked. Both are fitted in turn and
drawn towards zero where there are few ratings. How strongly is learned too:
the less reviewers or movies differ beyond what chance explains, the more.

Scale notes: repeated ratings are folded into one row per reviewer and movie
first. Each turn is a join with a table of one row per movie or reviewer and an
aggregate that combines map-side, so the most rated movie costs no more than
its share; adaptive execution splits it where the join has to sort.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.ratings import read_ratings
from quarry.session import ensure_checkpoint_dir, fresh_dir
from quarry.sources.tables import write_new_parquet

TURNS = 3
LOWEST, HIGHEST = 1.0, 5.0


@dataclass
class Taste:
    """A learned model: ``mean`` (one row), ``movies`` (movie_id, liking) and
    ``reviewers`` (reviewer_id, generosity), all as stored tables."""

    mean: DataFrame
    movies: DataFrame
    reviewers: DataFrame


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """(reviewer_id, movie_id, actual): the mean of a pair's distinct stars, null if it has none."""
    return ratings.groupBy("reviewer_id", "movie_id").agg(F.expr("avg(DISTINCT stars)").alias("actual"))


def is_held_out() -> Column:
    """Pairs kept from learning: both ids end in the same digit, or there are no stars."""
    return (F.abs(F.col("reviewer_id") % 10) == F.abs(F.col("movie_id") % 10)) | F.col("actual").isNull()


def learn_taste(pairs: DataFrame, path: str) -> Taste:
    """Fit the model to pairs with stars and store it in the new folder ``path``."""
    spark = pairs.sparkSession
    mean = write_new_parquet(pairs.agg(F.avg("actual").alias("mean")), path + "/mean")
    rest = pairs.select("reviewer_id", "movie_id", (F.col("actual") - mean.scalar()).alias("rest")).checkpoint()
    generosity = None
    for _ in range(TURNS):
        liking = damped_offsets(rest, "movie_id", "liking", "reviewer_id", generosity)
        generosity = damped_offsets(rest, "reviewer_id", "generosity", "movie_id", liking)
    return Taste(mean, write_new_parquet(liking, path + "/movies"), write_new_parquet(generosity, path + "/reviewers"))


def damped_offsets(rest: DataFrame, key: str, name: str, other: str | None = None, known: DataFrame | None = None) -> DataFrame:
    """Per ``key``, the damped mean of what the offsets in ``known`` leave
    unexplained. The damping is the variance within keys over that between
    them, both estimated from the sums per key; without any variance between
    keys all offsets are 0."""
    left = F.col("rest")
    if known is not None:
        rest, left = rest.join(known, other), left - F.col(known.columns[1])
    sums = rest.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum(left).alias("total"), F.sum(left * left).alias("squares")).checkpoint()
    keys, n, squares, explained = sums.agg(
        F.count(F.lit(1)), F.sum("n"), F.sum("squares"), F.sum(F.col("total") * F.col("total") / F.col("n"))).first()
    within = (squares - explained) / (n - keys) if n and n > keys else None
    between = (explained - keys * within) / n if within is not None else 0.0
    offset = F.col("total") / (F.col("n") + within / between) if between > 0 else F.lit(0.0)
    return sums.select(key, offset.alias(name))


def stored_taste(spark: SparkSession, path: str) -> Taste:
    """A model learned earlier."""
    return Taste(*[spark.read.parquet(f"{path}/{part}") for part in ("mean", "movies", "reviewers")])


def predict_stars(pairs: DataFrame, taste: Taste) -> DataFrame:
    """``pairs`` with ``predicted``, the expected stars from 1 to 5. A movie or
    reviewer the model doesn't know counts as an average one. Without anything
    learned there are no rows."""
    offset = F.coalesce("liking", F.lit(0.0)) + F.coalesce("generosity", F.lit(0.0))
    known = pairs.join(taste.movies, "movie_id", "left").join(taste.reviewers, "reviewer_id", "left")
    expected = F.col("mean") + offset
    return known.withColumn("mean", taste.mean.scalar()).filter(F.col("mean").isNotNull()) \
        .select(*pairs.columns, F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), expected)).alias("predicted"))


def prediction_errors(predictions: DataFrame, taste: Taste) -> DataFrame:
    """(pairs, error, error_of_mean): root mean squared differences from the
    actual stars, of the predictions and of always predicting the learned mean."""
    def error(of: Column) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("actual") - of, F.lit(2.0))))
    return predictions.agg(F.count("actual").alias("pairs"), error(F.col("predicted")).alias("error"),
                           error(taste.mean.scalar()).alias("error_of_mean"))


def predict_stars_job(spark: SparkSession, root: str) -> DataFrame:
    """Learn from the pairs that aren't held out and predict the others. The
    model, the predictions and both errors are stored under one new folder."""
    ensure_checkpoint_dir(spark)
    out = fresh_dir(spark, "taste")
    pairs = rated_pairs(read_ratings(spark, root)).checkpoint()
    taste = learn_taste(pairs.filter(~is_held_out()), out + "/model")
    predictions = write_new_parquet(predict_stars(pairs.filter(is_held_out()), taste), out + "/predictions")
    write_new_parquet(prediction_errors(predictions, taste), out + "/errors")
    return predictions
