"""Hourly series, changes within an hour and the player table on small tables
whose answers were worked out by hand. Stations and players are made up."""

from __future__ import annotations

import pytest

from quarry.plans import players, series

RAW = "station string, state string, month string, day string, hour string, temp string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def hours(spark, data):
    return series.parsed_hours(spark.createDataFrame(data, RAW))


def test_gaps_lie_on_a_straight_line(spark):
    # 320 tenths of a degree Fahrenheit are 0 Celsius, 500 are 10
    got = series.hourly_station_series(hours(spark, [
        ("S", "A", "02", "28", "23", "320"), ("S", "A", "3", "1", "3", " 680"), ("S", "A", "3", "1", "3", "680"), ("S", "B", "3", "1", "3", "320"),
        ("S", "A", "2", "29", "0", "320"), ("S", "A", "3", "1", "1", "M"), ("T", "A", "12", "31", "23", "500")]))
    values = {(r.station, r.month, r.day, r.hour): (round(r.celsius, 9), r.measured) for r in got.collect()}
    assert values == {("S", 2, 28, 23): (0.0, True), ("S", 3, 1, 0): (2.5, False), ("S", 3, 1, 1): (5.0, False),
                      ("S", 3, 1, 2): (7.5, False), ("S", 3, 1, 3): (10.0, True), ("T", 12, 31, 23): (10.0, True)}


def test_reasons_of_unusable_rows(spark):
    got = hours(spark, [("STATION", "STATE", "MONTH", "DAY", "HOUR", "TEMP"), ("S", None, "13", "1", "0", "1"), ("S", None, "1", "1", "24", "x"),
                        ("S", None, "1", "1", "0", "-"), ("S", None, "1", "1", "0", None), ("S", None, "1", "1", "0", "5.5")])
    assert [r._reason for r in got.collect()] == ["time", "time", "time", "temperature", "temperature", None]


def test_sharpest_changes_within_an_hour(spark):
    data = [("S", "A", "1", "1", "0", "500"), ("S", "A", "1", "1", "1", "320"), ("S", "B", "1", "1", "1", "410"), ("S", "A", "1", "1", "2", "140"),
            ("S", "A", "1", "1", "4", "900"), ("S", "A", "12", "31", "23", "0"), ("S", "A", "1", "1", "0", "500")]
    got = [(r.state, r.direction, round(r.delta, 9), r.month, r.day, r.hour) for r in series.largest_hourly_changes(hours(spark, data)).collect()]
    # hour 2 follows 410 of state B; December 31 doesn't lead to January 1; nothing is one hour from hour 4
    assert sorted(got) == [("A", "drop", 15.0, 1, 1, 2), ("B", "drop", 5.0, 1, 1, 1)]
    rising = [("S", None, "1", "1", str(h), t) for h, t in enumerate(["71.3", "71.4", "71.5"])]
    assert [(r.direction, r.hour) for r in series.largest_hourly_changes(hours(spark, rising)).collect()] == [("rise", 1)]


@pytest.mark.parametrize("line,want", [
    ("12 Ann  Lee\tabc F WGM 2400 1990", (12, "Ann Lee", "ABC", "F", "WGM", 2400, 1990)),
    ("  7 Bo XYZ M 900  ", (7, "Bo", "XYZ", "M", None, 900, None)),
    ("1 Fay M M FIN M 2100", (1, "Fay M M", "FIN", "M", None, 2100, None)),
    ("9 Zoë Ö NOR F 1500 2001", (9, "Zoë Ö", "NOR", "F", None, 1500, 2001)),
    ("ID Name Fed Sex Title Rating", None), ("5 Cy ABC X 1200", None), ("5 ABC M 1200", None), ("5 Cy ABC M 12000", None),
    ("5 Cy ABC M 1200 1990 x", None), ("1234567890123456789 Cy ABC M 1200", None), ("", None), (" \t ", None)])
def test_lines_of_players(spark, line, want):
    roster = spark.createDataFrame([(1, line)], "line_no long, line string")
    got = players.parse_players(roster).collect()
    assert [tuple(r)[1:] for r in got] == ([want] if want else [])
    assert players.other_lines(roster).count() == (0 if want or not line.strip() else 1)


def test_federations_share_positions(spark):
    def listed(federation, ratings, first=0):
        return [(first + i, federation, r) for i, r in enumerate(ratings)]
    data = listed("AAA", [100] * 3 + [1] * 4) + listed("BBB", [100, 100, 100]) + listed("CCC", [300, 200, 10]) + listed("DDD", [900, 900]) \
        + [(0, "CCC", 5), (0, "DDD", 3)]
    got = players.federation_ranking(spark.createDataFrame(data, "player_id long, federation string, rating int"), best=3)
    assert rows(got) == [(1, "CCC", 3, 170.0), (2, "AAA", 7, 100.0), (2, "BBB", 3, 100.0)]


def test_a_hot_federation_is_counted_by_rating(spark):
    hot = spark.range(50_000).selectExpr("id player_id", "'HOT' federation", "int(id % 2000) rating")
    assert rows(players.federation_ranking(hot)) == [(1, "HOT", 50_000, 1999.0)]
