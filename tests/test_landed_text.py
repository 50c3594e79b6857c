"""Texts of landed documents: injuries in transaction descriptions, statistics that are not numbers, biographies."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dugout.plans import boxscores, players, quality, transactions


# descriptions made up for the test
@pytest.mark.parametrize("text,injury", [
    ("Badgers placed RHP Ann Oak on the 15-day injured list. Sore left knee.", "Sore left knee"),
    ("Badgers placed RHP Ann Oak on the 15-day injured list. Sore left knee", "Sore left knee"),
    ("Badgers placed RHP Ann Oak on the 15-day injured list. Back. Right hamstring strain.", "Right hamstring strain"),
    ("Badgers placed RHP Ann Oak on the 15-day injured list.", None),
    ("Badgers placed RHP Ann Oak on the 15-day injured list. sore knee.", None),
    ("Badgers placed RHP A.Oak on the 15-day injured list", None), ("", None), (None, None)])
def test_injury_is_the_last_sentence(spark, text, injury):
    assert spark.createDataFrame([(text,)], "d string").select(transactions.last_sentence(F.col("d"))).first()[0] == injury


def test_violations_are_named_by_the_key_in_the_payload(spark):
    batting = spark.createDataFrame([(1, 10, 5, "A")], "game_pk long, team_id int, player_id long, full_name string")
    pitching = batting
    for c in (*boxscores.BATTING_KEYS, *boxscores.BATTING_RATE_KEYS, "errors"):
        batting = batting.withColumn(f"{c}_text", F.lit({"at_bats": "four", "avg": ".---"}.get(c, "1")))
    for c in (*boxscores.PITCHING_INT_KEYS, *boxscores.PITCHING_FLAG_KEYS, *boxscores.PITCHING_RATE_KEYS):
        pitching = pitching.withColumn(f"{c}_text", F.lit("-3" if c == "innings_pitched" else "1"))
    found = {(r.column, r.value, r.total) for r in quality.numeric_text_violations(batting, pitching).collect()}
    assert found == {("batting.atBats", "four", 1), ("pitching.inningsPitched", "-3", 1)}
    report = {(r.check, r.column): r.violations for r in quality.boxscore_quality_report(batting, pitching).collect()}
    assert report["non_numeric", "batting.atBats"] == report["placeholders", "batting.avg"] == 1


def test_players_without_a_record_have_no_biography(spark):
    feed = spark.createDataFrame([(1, 2), (3, None)], "pitcher long, batter long")
    people = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), '{"people": [{"id": 1, "fullName": "Ann Oak"}]}')], "request_id long, ingested_at timestamp, payload string")
    found = {r.player_id: (r.full_name, r.draft_year) for r in players.player_dim(feed, people, dt.date(2025, 9, 28)).collect()}
    assert found == {1: ("Ann Oak", 0), 2: (None, None), 3: (None, None)}
