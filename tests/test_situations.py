"""Pairs of successive pitches and pitcher workload over rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from dugout.plans import situations


def test_only_successive_typed_pitches_of_one_pitcher_pair_up(spark):
    schema = ("game_pk long, game_counter long, pitch_number int, pitcher long, season int, pitch_type string, release_pos_x double, "
              "release_pos_z double, plate_x double, plate_z double, release_speed double, is_swing boolean, is_whiff boolean")
    rows = [(1, 1, 1, 7, 2024, "FF", 0.0, 6.0, 0.0, 2.0, 95.0, False, False),
            (1, 1, 2, 7, 2024, "SL", 3.0, 2.0, None, 2.0, 85.0, True, True),
            (1, 1, 4, 7, 2024, "FF", 0.0, 6.0, 0.0, 2.0, 95.0, True, False),     # number 3 is missing
            (1, 1, 5, 8, 2024, "SL", 0.0, 6.0, 0.0, 2.0, 85.0, True, False),     # another pitcher
            (1, 1, 6, 8, 2024, None, 0.0, 6.0, 0.0, 2.0, 85.0, True, False),
            (1, 2, 7, 8, 2024, "SL", 0.0, 6.0, 0.0, 2.0, 85.0, True, False)]     # another plate appearance
    found = situations.pitch_tunnels(spark.createDataFrame(rows, schema)).collect()
    assert [tuple(r) for r in found] == [(7, 2024, "FF", "SL", 1, 5.0, None, 10.0, 1.0)]


def test_games_of_one_date_do_not_count_for_each_other(spark):
    day = dt.date(2024, 5, 10)
    rows = [(7, g, date, 2024, "FF", speed) for g, date, speed in (
        (1, day, 94.0), (2, day + dt.timedelta(7), 95.0), (3, day + dt.timedelta(7), 90.0), (4, day + dt.timedelta(8), None), (5, None, 99.0))]
    pitches = spark.createDataFrame(rows, "pitcher long, game_pk long, game_date date, season int, pitch_type string, release_speed double")
    moves = spark.createDataFrame([(7, day + dt.timedelta(31), True), (8, day, True)], "player_id long, effective_date date, is_il_placement boolean")
    found = {r.game_pk: (r.days_rest, r.pitches_7d, r.pitches_30d, r.speed_change, r.il_within_30d)
             for r in situations.pitcher_workload(pitches, moves).collect()}
    assert found == {1: (None, 0, 0, None, False), 2: (7, 1, 1, pytest.approx(1.0), True), 3: (7, 1, 1, pytest.approx(-4.0), True),
                     4: (1, 2, 3, None, True), 5: (None, 0, 0, None, False)}
