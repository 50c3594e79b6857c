"""Rates of players and pitches over rows made up for the test."""

from __future__ import annotations

import datetime as dt
from statistics import stdev

import pytest
from pyspark.sql import functions as F

from dugout.plans import gamelogs, prospects


def test_streak_on_base_rate_counts_sacrifice_bunts(spark):
    hits, bunts = [1, 0, 2, 1, 3, 0], [1, 0, 0, 2, 0, 1]
    rows = [(7, k, dt.date(2024, 4, k + 1), 2024, "batter", 4, h, 0, 0, 0, b, h, None, None) for k, (h, b) in enumerate(zip(hits, bunts))]
    games = spark.createDataFrame(rows * 1, "player_id long, game_pk long, game_date date, season int, role string, ab int, hits int, "
                                  "walks int, hbp int, sf int, sac_bunts int, total_bases int, innings_pitched double, earned_runs int")
    # twelve games: the first two leave the recent window of ten
    more = games.unionByName(games.withColumn("game_pk", games["game_pk"] + 6).withColumn("game_date", games["game_date"] + 10))
    last = gamelogs.streak_indicator(more).orderBy("game_pk").collect()[-1]
    h, pa = hits * 2, [4 + b for b in bunts * 2]
    want = (sum(h[2:]) / sum(pa[2:]) - sum(h) / sum(pa)) / stdev(x / y for x, y in zip(h, pa))
    assert last["z_obp"] == pytest.approx(want)


def test_organisation_depth_has_the_future_value_of_each_level(spark):
    schema = ("player_id long, parent_org_id int, season int, game_date date, level string, role string, game_pk long, ab int, walks int, hbp int, sf int, "
              "hits int, strikeouts int, home_runs int, stolen_bases int, earned_runs int, innings_pitched double")
    games = spark.createDataFrame([(p, 110, 2024, dt.date(2024, 5, 3), level, "batter", p, 4, 0, 0, 0, 1, 1, 0, 0, None, None)
                                   for p, level in ((1, "AAA"), (2, "AA"), (3, "AA"), (4, "A"))], schema)
    ranked = spark.createDataFrame([(1, 2024, 60), (2, 2024, 40), (3, 2024, 50)], "player_id long, season int, future_value int")
    found = {r.level: (r.ranked_at_level, r.ranked_in_org, r.avg_future_value) for r in prospects.org_depth(games, ranked).collect()}
    assert found == {"AAA": (1, 3, 60.0), "AA": (2, 3, 45.0), "A": (0, 3, None)}


def test_a_player_ranked_twice_weighs_twice(spark):
    games = spark.createDataFrame([(p, 110, 2024, dt.date(2024, 5, 3), "AAA", "batter", p) for p in (1, 2)],
                                  "player_id long, parent_org_id int, season int, game_date date, level string, role string, game_pk long")
    for c in ("ab", "walks", "hbp", "sf", "hits", "strikeouts", "home_runs", "stolen_bases", "earned_runs", "innings_pitched"):
        games = games.withColumn(c, F.lit(1))
    ranked = spark.createDataFrame([(1, 2024, 60), (1, 2024, 60), (2, 2024, 30)], "player_id long, season int, future_value int")
    row = prospects.org_depth(games, ranked).first()
    assert (row.ranked_at_level, row.ranked_in_org, row.avg_future_value) == (2, 2, 50.0)


def test_streaks_count_missing_parts_as_none(spark):
    rows = [(7, k, dt.date(2024, 4, k + 1), 2024, "batter", 4, h, w, None, None, None, h, None, None) for k, (h, w) in enumerate([(1, None), (0, 1), (2, 0), (1, None), (3, 2), (0, None)])]
    games = spark.createDataFrame(rows, "player_id long, game_pk long, game_date date, season int, role string, ab int, hits int, "
                                  "walks int, hbp int, sf int, sac_bunts int, total_bases int, innings_pitched double, earned_runs int")
    more = games.unionByName(games.withColumn("game_pk", games["game_pk"] + 6).withColumn("game_date", games["game_date"] + 10))
    last = gamelogs.streak_indicator(more).orderBy("game_pk").collect()[-1]
    on, pa = [1, 1, 2, 1, 5, 0] * 2, [4, 5, 4, 4, 6, 4] * 2
    want = (sum(on[2:]) / sum(pa[2:]) - sum(on) / sum(pa)) / stdev(x / y for x, y in zip(on, pa))
    assert last["z_obp"] == pytest.approx(want)
