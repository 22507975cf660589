"""Film ratings, catalog lists and table profiles on small tables whose answers
were worked out by hand. Names and titles are made up for the tests."""

from __future__ import annotations

import pytest

from quarry.plans import catalog, deposits, ratings, readings


@pytest.fixture(scope="module")
def films(spark):
    """Two movies share a title, one reviewer id is listed twice, and some
    ratings are repeated, without stars or of unknown movies."""
    movies = [(1, "Dune", 1984, "L"), (2, "Dune", 2021, "V"), (3, "Up", None, "D"), (4, "Alone", 1960, None)]
    reviewers = [(1, "Ann"), (2, "Bo"), (2, "Bo B."), (3, None)]
    rows = [(1, 1, 5), (1, 1, 5), (1, 2, 2), (2, 2, 4), (3, 3, None), (9, 1, 1), (1, 8, 3), (None, 1, 1)]
    return (spark.createDataFrame(rows, "reviewer_id int, movie_id int, stars int").selectExpr("*", "date'2020-01-01' rating_date"),
            spark.createDataFrame(movies, "movie_id int, title string, release_year int, director string"),
            spark.createDataFrame(reviewers, "reviewer_id int, name string"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stars_per_title(films):
    stats = ratings.rating_stats(*films)
    # Dune: 5, 5 and 2 by Ann, 4 once for each listing of reviewer 2
    assert rows(stats) == [("Dune", 5, 4.0), ("Up", 0, None)]
    assert rows(ratings.top_rated(stats, 3)) == rows(ratings.top_rated(stats, 3, best_only=True)) == [("Dune", 4.0)]
    assert ratings.rating_stats(films[0].limit(0), *films[1:]).count() == 0


def test_favourites_and_best_stars(films):
    assert rows(ratings.reviewer_favorites(films[0])) == [(1, 1, 5), (2, 2, 4), (9, 1, 1)]
    assert (3, 3, None) in rows(ratings.best_stars_per_pair(films[0]))
    assert rows(ratings.rows_at_least_all(films[0].select("movie_id", "stars"), "stars")) == [(1, 5), (1, 5)]


def test_latest_year_and_movies_without_ratings(films):
    details = ratings.rating_details(*films)
    assert rows(ratings.latest_reviewed_year(details, films[1])) == [("Ann", 2021), ("Bo B.", 2021), ("Bo", 2021), (None, None)]
    assert rows(ratings.movies_without_ratings(films[1], films[0])) == [(4, "Alone")]
    assert rows(ratings.reviewers_with_orphan_ratings(films[2], films[0], films[1])) == [(1, "Ann", 8)]


def test_deletes_and_updates(films):
    left = ratings.delete_matching_ratings(films[0], films[1]).select("reviewer_id", "movie_id", "stars")
    assert (1, 2, 2) not in rows(left) and left.count() == 7
    years = {r.movie_id: r.release_year for r in ratings.raise_year_of_top_movies(films[1], films[0], minimum=3.0).collect()}
    assert years == {1: 2009, 2: 2046, 3: None, 4: 1960}


def test_scope_of_table_lists(spark):
    tables = spark.createDataFrame(
        [("x", "Dev", "c1", "s1", "A", "BASE TABLE"), ("X", "dev", "c1", "s1", "A", "BASE TABLE"), ("x", "dev", "c2", "s1", "B", "BASE TABLE"),
         ("x", "dev", "c1", "s2", "C", "BASE TABLE"), ("x", "dev", "c1", "s1", "V", "VIEW")],
        "site string, env string, table_catalog string, table_schema string, table_name string, table_type string")
    names = lambda **scope: [r.table_name for r in catalog.list_tables(tables, **scope).collect()]
    assert names() == ["A", "B", "C"] and names(catalog="c1") == ["A", "C"]
    assert names(catalog="c1", schema="s1") == ["A"] and names(names=["B", "V"]) == ["B"] and names(names=[]) == []


def test_commodity_sets(spark):
    df = spark.createDataFrame([("A", "Tin"), ("A", "Gold"), ("A", "Tin"), ("B", None), (None, "tin")], "country string, commodity string")
    assert {r.country: r.min_list for r in deposits.commodity_sets(df).collect()} == {"A": ["Gold", "Tin"], "B": [], None: ["tin"]}


def test_largest_hourly_change(spark):
    df = spark.createDataFrame([("S", "A", 1, 1, 0, 5.0), ("S", "A", 1, 1, 1, 7.0), ("S", "A", 1, 1, 5, 30.0)],
                               "station string, state string, month int, day int, hour int, celsius double")
    assert rows(readings.largest_step_change(df)) == [("A", "S", -23.0, 1, 1, 5)]
    assert rows(readings.largest_step_change(df, consecutive_only=True)) == [("A", "S", -2.0, 1, 1, 1)]
