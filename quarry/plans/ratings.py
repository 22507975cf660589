"""Film ratings: joined details, per-title statistics, favourites, table
changes (delete, update, insert) and key checks.

Inputs: movies(movie_id, title, release_year, director),
reviewers(reviewer_id, name), ratings(reviewer_id, movie_id, stars,
rating_date). Titles and names may repeat; ratings may point at missing
movies or reviewers.

Scale notes: one movie is rated far more than any other, so joins on
movie_id are left to adaptive execution, which broadcasts a side only when
its measured size is under the broadcast limit and splits skewed partitions
of a sort-merge join. Where a join would only multiply rows that an
aggregate then folds, the rows are reduced first (distinct (name, title)
before the title join). The whole-table maximum used by the "at least all"
test is a scalar subquery, not a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.constraints import constraint_violations
from quarry.session import fresh_dir, fresh_table_name
from quarry.sources.tables import append_to_table, read_table, replace_table, store_table, table_path


def read_ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ratings")


def read_movies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movies")


def read_reviewers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reviewers")


def rating_details(ratings: DataFrame, movies: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Each rating with its movie's title and its reviewer's name (inner
    joins; repeated ratings stay repeated, null stars kept)."""
    return (
        ratings.join(movies.select("movie_id", "title"), "movie_id")
        .join(reviewers.select("reviewer_id", "name"), "reviewer_id")
        .select("reviewer_id", "movie_id", "title", "name", "stars", "rating_date")
    )


def latest_reviewed_year(details: DataFrame, movies: DataFrame) -> DataFrame:
    """Per reviewer name, the latest release year among all movies sharing a
    title the reviewer rated (null when none has a year)."""
    rated = details.select("name", "title").distinct()
    years = movies.groupBy("title").agg(F.max("release_year").alias("year"))
    return rated.join(years, "title").groupBy("name").agg(F.max("year").alias("latest_year"))


def rating_stats(ratings: DataFrame, movies: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Per exact title: number of non-null stars and their mean, over the rows
    of ``rating_details``. Ratings are summed per movie before they meet the
    titles, so the most rated movie crosses no join on movie_id."""
    known = reviewers.groupBy("reviewer_id").agg(F.count(F.lit(1)).alias("rows"))
    per_movie = ratings.join(known, "reviewer_id").groupBy("movie_id").agg(
        F.sum(F.when(F.col("stars").isNotNull(), F.col("rows")).otherwise(0)).alias("n"),
        F.sum(F.col("stars") * F.col("rows")).alias("total"))
    return movies.select("movie_id", "title").join(per_movie, "movie_id").groupBy("title").agg(
        F.sum("n").alias("rating_count"), F.try_divide(F.sum("total"), F.sum("n")).cast("double").alias("avg_stars"))


def top_rated(stats: DataFrame, min_count: int = 3, best_only: bool = False) -> DataFrame:
    """Titles with at least ``min_count`` star ratings and their mean; with
    ``best_only`` just those at the highest mean (ties kept)."""
    qualified = stats.filter(F.col("rating_count") >= min_count).select("title", "avg_stars")
    if not best_only:
        return qualified
    best = qualified.agg(F.max("avg_stars").alias("avg_stars"))
    return qualified.join(F.broadcast(best), "avg_stars").select("title", "avg_stars")


def best_stars_per_pair(ratings: DataFrame) -> DataFrame:
    """Highest stars per (reviewer, movie); null when all are null."""
    return ratings.groupBy("reviewer_id", "movie_id").agg(F.max("stars").alias("max_stars"))


def reviewer_favorites(ratings: DataFrame) -> DataFrame:
    """Distinct (reviewer, movie, stars) rated with the reviewer's own
    highest non-null stars."""
    best = ratings.groupBy("reviewer_id").agg(F.max("stars").alias("stars")).filter(F.col("stars").isNotNull())
    return ratings.select("reviewer_id", "movie_id", "stars").join(best, ["reviewer_id", "stars"]) \
        .select("reviewer_id", "movie_id", "stars").distinct()


def rows_at_least_all(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is >= every non-null value of the column (SQL
    ``>= ALL``): true for every row when there is no non-null value."""
    top = df.agg(F.max(col)).scalar()
    return df.filter((F.col(col) == top) | top.isNull())


def low_ratings_outside_years(ratings: DataFrame, movies: DataFrame, lo: int = 1970, hi: int = 2000,
                              stars: int = 4) -> DataFrame:
    """Ratings under ``stars`` of movies released before ``lo`` or after ``hi``."""
    old_or_new = movies.filter((F.col("release_year") < lo) | (F.col("release_year") > hi)) \
        .select("movie_id", "release_year")
    return ratings.filter(F.col("stars") < stars).join(old_or_new, "movie_id") \
        .select("reviewer_id", "movie_id", "stars", "rating_date", "release_year")


def delete_matching_ratings(ratings: DataFrame, movies: DataFrame, lo: int = 1970, hi: int = 2000,
                            stars: int = 4) -> DataFrame:
    """Ratings left after deleting those under ``stars`` of movies released
    before ``lo`` or after ``hi``; a row whose condition is null stays."""
    old_or_new = movies.filter((F.col("release_year") < lo) | (F.col("release_year") > hi)).select("movie_id")
    doomed = ratings["stars"] < stars
    return ratings.join(old_or_new, (ratings["movie_id"] == old_or_new["movie_id"]) & doomed, "left_anti")


def groups_having_mean(df: DataFrame, key: str, value: str, minimum: float) -> DataFrame:
    """(key, avg_<value>) for keys whose mean of non-null values is at least ``minimum``."""
    return df.groupBy(key).agg(F.avg(value).alias(f"avg_{value}")).filter(F.col(f"avg_{value}") >= minimum)


def raise_year_of_top_movies(movies: DataFrame, ratings: DataFrame, minimum: float = 4.0,
                             years: int = 25) -> DataFrame:
    """Every movie, with ``years`` added to the release year of those whose
    mean stars are at least ``minimum``."""
    hits = groups_having_mean(ratings, "movie_id", "stars", minimum).select("movie_id", F.lit(True).alias("_hit"))
    joined = movies.join(hits, "movie_id", "left")
    return joined.select(
        "movie_id", "title",
        F.when(F.col("_hit"), F.try_add(F.col("release_year"), F.lit(years))).otherwise(F.col("release_year"))
        .alias("release_year"),
        "director",
    )


def insert_ratings(ratings: DataFrame, reviewers: DataFrame, movies: DataFrame, name: str | None = None,
                   stars: int = 5) -> DataFrame:
    """New undated ratings with ``stars`` for every existing rating by the
    reviewers named ``name`` of a known movie (repeats repeated). Without a
    name, the name of the reviewer with the smallest id is used."""
    if name is None:
        named = reviewers.orderBy(F.asc_nulls_last("reviewer_id")).limit(1).select("name")
    else:
        named = reviewers.sparkSession.createDataFrame([(name,)], "name string")
    who = reviewers.join(named, "name", "left_semi").select("reviewer_id")
    base = ratings.join(who, "reviewer_id", "left_semi").join(movies.select("movie_id"), "movie_id", "left_semi")
    return base.select("reviewer_id", "movie_id", F.lit(stars).alias("stars"),
                       F.lit(None).cast("date").alias("rating_date"))


def movies_without_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movies rows whose movie_id occurs in no rating (repeats kept). The
    rated ids are made distinct first, so the most rated movie reaches the
    anti join as one row per map task rather than as all its ratings."""
    rated = ratings.select("movie_id").distinct()
    return movies.join(rated, "movie_id", "left_anti").select("movie_id", "title")


def reviewers_with_orphan_ratings(reviewers: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per rating by a known reviewer of an unknown movie."""
    joined = reviewers.select("reviewer_id", "name").join(ratings.select("reviewer_id", "movie_id"), "reviewer_id")
    return joined.join(movies.select("movie_id"), "movie_id", "left_anti").select("reviewer_id", "name", "movie_id")


# ---------------------------------------------------------------- jobs

def _details(spark: SparkSession, root: str) -> DataFrame:
    return rating_details(read_ratings(spark, root), read_movies(spark, root), read_reviewers(spark, root))


def _stats(spark: SparkSession, root: str) -> DataFrame:
    return rating_stats(read_ratings(spark, root), read_movies(spark, root), read_reviewers(spark, root))


def rating_details_job(spark: SparkSession, root: str) -> DataFrame:
    """Each rating with its movie title and reviewer name."""
    return _details(spark, root)


def latest_reviewed_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest release year among the titles each reviewer name rated. Repeated
    ratings of a movie by a reviewer are folded before any join."""
    pairs = read_ratings(spark, root).select("reviewer_id", "movie_id", F.lit(None).alias("stars"), F.lit(None).alias("rating_date"))
    movies = read_movies(spark, root)
    return latest_reviewed_year(rating_details(pairs.distinct(), movies, read_reviewers(spark, root)), movies)


def rating_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Star ratings and mean stars per title."""
    return _stats(spark, root)


def top_rated_job(spark: SparkSession, root: str) -> DataFrame:
    """Titles with at least three star ratings and their mean."""
    return top_rated(_stats(spark, root), 3)


def best_rated_titles_job(spark: SparkSession, root: str) -> DataFrame:
    """Among titles with at least three star ratings, those with the best mean."""
    return top_rated(_stats(spark, root), 3, best_only=True)


def reviewer_favorites_job(spark: SparkSession, root: str) -> DataFrame:
    """Movies each reviewer rated with their own highest stars."""
    return reviewer_favorites(read_ratings(spark, root))


def ratings_beating_all_job(spark: SparkSession, root: str) -> DataFrame:
    """Ratings whose stars are at least every non-null star value."""
    return rows_at_least_all(read_ratings(spark, root), "stars")


def low_ratings_outside_years_job(spark: SparkSession, root: str) -> DataFrame:
    """Ratings under four stars of movies from before 1970 or after 2000."""
    return low_ratings_outside_years(read_ratings(spark, root), read_movies(spark, root))


def _named(spark: SparkSession, root: str, name: str) -> str:
    """Name a table of ``root`` where it lies, without a copy; returns the
    name. For changes that write new contents to a new folder."""
    table = fresh_table_name(name)
    spark.catalog.createTable(table, path=table_path(root, name), source="parquet")
    return table


def _stored(spark: SparkSession, root: str, name: str) -> str:
    """Copy a table of ``root`` to a named table of this run, which rows can
    be appended to; returns its name."""
    table = fresh_table_name(name)
    store_table(read_table(spark, root, name), table, fresh_dir(spark, table))
    return table


def delete_low_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace a stored ratings table with the ratings left after the delete."""
    table = _named(spark, root, "ratings")
    movies = read_movies(spark, root)
    return replace_table(spark, table, lambda current: delete_matching_ratings(current, movies),
                         fresh_dir(spark, table))


def raise_year_of_top_movies_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace a stored movies table with the updated movies."""
    table = _named(spark, root, "movies")
    ratings = read_ratings(spark, root)
    return replace_table(spark, table, lambda current: raise_year_of_top_movies(current, ratings),
                         fresh_dir(spark, table))


def insert_ratings_for_reviewer_job(spark: SparkSession, root: str) -> DataFrame:
    """Append the new ratings to a stored ratings table; returns the new rows."""
    table = _stored(spark, root, "ratings")
    new = insert_ratings(spark.table(table), read_reviewers(spark, root), read_movies(spark, root))
    # The new rows are read from the table they are appended to, so they are
    # staged first; evaluated after the append they would include themselves.
    staging = fresh_dir(spark, table + "_new")
    new.write.mode("errorifexists").parquet(staging)
    new_rows = spark.read.parquet(staging)
    append_to_table(new_rows, table)
    return new_rows


def movies_averaging_at_least_job(spark: SparkSession, root: str) -> DataFrame:
    """Movies whose mean stars are at least four."""
    return groups_having_mean(read_ratings(spark, root), "movie_id", "stars", 4)


def best_stars_per_pair_job(spark: SparkSession, root: str) -> DataFrame:
    """Highest stars per reviewer and movie."""
    return best_stars_per_pair(read_ratings(spark, root))


def movies_without_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    """Movies that nobody rated."""
    return movies_without_ratings(read_movies(spark, root), read_ratings(spark, root))


def reviewers_with_orphan_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    """Known reviewers' ratings of unknown movies."""
    return reviewers_with_orphan_ratings(read_reviewers(spark, root), read_ratings(spark, root),
                                         read_movies(spark, root))


def rating_key_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """Ratings breaking the (reviewer, movie) key or lacking stars."""
    return constraint_violations(read_ratings(spark, root), ["reviewer_id", "movie_id"], ["stars"],
                                 null_problem="null_stars")


def rating_trend(ratings: DataFrame) -> DataFrame:
    """Per year of rating_date (null for undated ratings): number of ratings,
    number with stars and mean stars, to see whether reviewers grew harsher."""
    return ratings.groupBy(F.year("rating_date").alias("rating_year")).agg(
        F.count(F.lit(1)).alias("ratings"), F.count("stars").alias("starred"), F.avg("stars").alias("avg_stars"))


def rating_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Ratings and mean stars per year of rating."""
    return rating_trend(read_ratings(spark, root))


def reviewer_consistency(ratings: DataFrame) -> DataFrame:
    """Per reviewer who rated some movie more than once with stars, exact
    copies of a rating aside: the
    number of such movies, how many of them got differing stars, and the
    widest spread of stars given to one movie."""
    distinct = ratings.filter(F.col("stars").isNotNull()).distinct()
    per_pair = distinct.groupBy("reviewer_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"), (F.max("stars") - F.min("stars")).alias("spread"))
    again = per_pair.filter(F.col("n") > 1)
    return again.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("rerated_movies"),
        F.count(F.when(F.col("spread") > 0, 1)).alias("changed_movies"),
        F.max("spread").alias("max_spread"))


def reviewer_consistency_job(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewer, movies rated again and how far the stars moved."""
    return reviewer_consistency(read_ratings(spark, root))


def title_collisions(movies: DataFrame) -> DataFrame:
    """Movies rows whose title is shared with another movie id, with the
    number of distinct ids sharing it; per-title statistics merge them."""
    shared = movies.groupBy("title").agg(F.countDistinct("movie_id").alias("movies_with_title")) \
        .filter(F.col("movies_with_title") > 1)
    return movies.join(shared, "title").select("title", "movie_id", "release_year", "director", "movies_with_title")


def title_collisions_job(spark: SparkSession, root: str) -> DataFrame:
    """Movies sharing a title with another movie id."""
    return title_collisions(read_movies(spark, root))


def rating_gaps(ratings: DataFrame) -> DataFrame:
    """Per reviewer with dated ratings: the number of distinct rating days
    and the longest stretch in days between two successive ones (null with
    a single day), to tell occasional from steady reviewers. Distinct days
    are bounded by the calendar, so the per-reviewer window stays small
    whatever share of the ratings one reviewer holds."""
    days = ratings.filter(F.col("rating_date").isNotNull()).select("reviewer_id", "rating_date").distinct()
    w = Window.partitionBy("reviewer_id").orderBy("rating_date")
    gaps = days.withColumn("_gap", F.datediff("rating_date", F.lag("rating_date").over(w)))
    return gaps.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("rating_days"), F.max("_gap").alias("longest_gap_days"))


def rating_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewer, rating days and the longest gap between them."""
    return rating_gaps(read_ratings(spark, root))
