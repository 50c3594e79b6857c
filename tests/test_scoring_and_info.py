"""Fantasy scoring and boxscore info parsing on hand-built rows."""

from __future__ import annotations

import datetime as dt
import json

from dugout.plans import boxscores, gamelogs

GAMES = [(1, dt.date(2025, 5, 1))]


def _games(spark):
    return spark.createDataFrame(GAMES, "game_pk long, game_date date")


def test_daily_fantasy_batter_points(spark):
    # Made-up boxscore lines: one player listed for two teams in one game, NULL stats count 0.
    lines = spark.createDataFrame(
        [(1, 10, 7, 4, 3, 1, 0, 1, 2, 1, 1, 0, None, 1, 0),
         (1, 11, 7, 1, 1, 0, 1, 0, 0, 0, 0, 1, 0, None, 1)],
        "game_pk long, team_id int, player_id long, at_bats int, hits int, doubles int, triples int, "
        "home_runs int, rbi int, runs int, walks int, strikeouts int, hit_by_pitch int, stolen_bases int, "
        "errors int")
    dk = gamelogs.dk_batter_scores(lines, _games(spark)).collect()[0]
    # 4 hits: 1 single, 1 double, 1 triple, 1 HR; rbi 2, runs 1, bb 1, hbp 0, sb 1
    assert (dk.singles, dk.doubles, dk.triples, dk.home_runs) == (1, 1, 1, 1)
    assert dk.points == 3 + 5 + 8 + 10 + 2 * (2 + 1 + 1 + 0) + 5
    espn = gamelogs.espn_batter_scores(lines, _games(spark)).collect()[0]
    assert espn.cycle is True and espn.total_bases == 1 + 2 + 3 + 4
    assert espn.points == 4 + 1 + 10 + 2 + 1 - 1 + 1 - 1 + 10


def test_pitcher_points_and_null_statistics(spark):
    # Made-up pitching lines: a complete-game shutout and a line with a missing statistic.
    lines = spark.createDataFrame(
        [(1, 10, 5, 9.0, 3, 0, 0, 0, 1, 10, 0, 0, 0, 0, None, 1, True, True, True),
         (1, 10, 6, 1.2, 1, 1, 1, None, 0, 2, 0, 0, 0, 0, 0, 0, False, False, False)],
        "game_pk long, team_id int, player_id long, innings_pitched double, hits int, runs int, "
        "earned_runs int, walks int, wins int, strikeouts int, losses int, saves int, blown_saves int, "
        "holds int, hit_batsmen int, pickoffs int, started boolean, complete_game boolean, shutout boolean")
    dk = {r.player_id: r for r in gamelogs.dk_pitcher_scores(lines, _games(spark)).collect()}
    assert dk[5].points == 2.25 * 9 + 2 * 10 + 4 - 0.6 * 3 + 2.5 + 2.5
    assert dk[5].no_hitter is False and dk[5].shutout is True
    assert dk[6].points is None
    espn = {r.player_id: r for r in gamelogs.espn_pitcher_scores(lines, _games(spark)).collect()}
    assert espn[5].points == 10 + 1 - 3 + 2 * 1 + 3 * 9 + 3 + 3
    assert espn[6].points is None


def test_weather_wind_and_umpire_from_info(spark):
    # Made-up boxscore payload with info entries only.
    payload = json.dumps({"teams": {}, "info": [
        {"label": "Weather", "value": "73 degrees, Roof Closed."},
        {"label": "Wind", "value": "0 mph, Out To CF."},
        {"label": "Umpires", "value": "HP: J. R. Tester. 1B: Some One. 2B: Two Man."}]})
    docs = spark.createDataFrame([(1, 1, dt.datetime(2025, 5, 1), "feed", payload)],
                                 "load_id long, game_pk long, ingested_at timestamp, source string, "
                                 "payload string")
    first = boxscores.first_boxscores(docs)
    w = boxscores.weather(first).collect()[0]
    assert (w.temperature, w.condition, w.is_dome) == (73, "Roof Closed", True)
    assert (w.wind_speed, w.wind_direction, w.wind_category) == (0, "Out To CF", "out")
    assert boxscores.umpires(first).collect()[0].hp_umpire == "J"


def test_boxscores_are_sorted_as_text_to_find_the_first(spark):
    # Made-up documents: the earliest can't be parsed, so the next one counts.
    docs = spark.createDataFrame([(k, 1, dt.datetime(2025, 5, k), "feed", text) for k, text in ((1, "{broken"), (2, '{"info": []}'), (3, "{}"))],
                                 "load_id long, game_pk long, ingested_at timestamp, source string, payload string")
    first = boxscores.first_boxscores(docs)
    assert [(r.load_id, r.doc.info, r.is_malformed) for r in first.collect()] == [(2, [], False)]
    plan = first._jdf.queryExecution().optimizedPlan().toString()
    assert "doc#" in plan and "doc#" not in plan[plan.index("Window ["):]
