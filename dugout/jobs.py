"""Runnable jobs: each takes a Spark session and a landed root folder and returns
the job's result DataFrame with its documented columns.

These are the entry points a scheduler or notebook calls; they assemble the
needed warehouse tables lazily through :class:`dugout.plans.warehouse.Warehouse`.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators.stored import aside
from dugout.plans import analytics, boxscores, context, facts, gamelogs, pitches, projections, schedule, situations
from dugout.plans.update import update_tables
from dugout.plans.warehouse import Warehouse
from dugout.session import scratch_path
from dugout.sources.landed import landed_path


def _wh(spark: SparkSession, root: str, materialize_shared: bool = False) -> Warehouse:
    return Warehouse(spark, root, materialize_shared=materialize_shared)


def _cast(df: DataFrame, spec: str) -> DataFrame:
    """Select and cast to a column spec ``"name type, name type, ..."``."""
    cols = []
    for part in spec.split(","):
        name, typ = part.strip().split(" ", 1)
        cols.append(F.col(name).cast(typ).alias(name))
    return df.select(*cols)


# ------------------------------------------------------------------ pitches

def statcast_staging_load(spark: SparkSession, root: str) -> DataFrame:
    """Staged pitches: one row per game, PA and pitch."""
    return _cast(_wh(spark, root).staged_pitches,
                 "game_pk bigint, game_counter bigint, pitch_number int, game_date date, pitcher bigint, "
                 "batter bigint, stand string, p_throws string, description string, events string, "
                 "pitch_result string, pitch_type string, release_speed double, effective_speed double, "
                 "release_spin_rate double, plate_x double, plate_z double, sz_top double, sz_bot double, "
                 "zone int, balls int, strikes int, delta_run_exp double")


def staged_batted_balls(spark: SparkSession, root: str) -> DataFrame:
    return _cast(_wh(spark, root).staged_batted_balls,
                 "game_pk bigint, game_counter bigint, pitch_number int, batter bigint, launch_speed double, "
                 "launch_angle double, hit_distance_sc double, hc_x double, hc_y double, bb_type string, "
                 "xba double, xwoba double, xslg double, events string, is_homerun boolean")


def plate_appearances(spark: SparkSession, root: str) -> DataFrame:
    return _cast(_wh(spark, root).at_bats,
                 "game_pk bigint, game_counter bigint, pitcher bigint, batter bigint, events string, "
                 "last_pitch_number int, pitch_count int, whiffs int, called_strikes int, swings int, "
                 "fouls int, pitcher_pa_number int, rbi int, outs int, is_bip boolean, is_walk boolean, "
                 "is_strikeout boolean")


def pitch_classes(spark: SparkSession, root: str) -> DataFrame:
    return pitches.classify_pitches(_wh(spark, root).pitch_feed)


def observed_players(spark: SparkSession, root: str) -> DataFrame:
    return _cast(pitches.observed_players(_wh(spark, root).pitch_feed), "player_id bigint")


def fact_pa(spark: SparkSession, root: str) -> DataFrame:
    return _cast(_wh(spark, root).fact_pa,
                 "pa_id bigint, game_pk bigint, game_counter bigint, season int, game_date date, "
                 "game_type string, batter bigint, pitcher bigint, events string, last_description string, "
                 "rbi int, outs int")


def fact_pitch(spark: SparkSession, root: str) -> DataFrame:
    return _cast(_wh(spark, root).fact_pitch,
                 "pitch_id bigint, pa_id bigint, pitch_number int, pitcher bigint, batter bigint, "
                 "batter_stand string, pitch_type string, release_speed double, zone int, is_whiff boolean, "
                 "is_swing boolean, is_called_strike boolean, is_bip boolean, is_foul boolean, "
                 "delta_run_exp double")


def sat_pitch_shape(spark: SparkSession, root: str) -> DataFrame:
    return facts.sat_pitch_shape(_wh(spark, root).fact_pitch)


def sat_batted_balls(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return facts.sat_batted_balls(wh.fact_batted_balls, wh.players)


def pitch_shape_features(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).pitch_shape_features.select(*facts.PITCH_SHAPE_FEATURE_COLUMNS)


def player_dim(spark: SparkSession, root: str) -> DataFrame:
    return _cast(_wh(spark, root).players,
                 "player_id bigint, full_name string, first_name string, last_name string, bats string, "
                 "throws string, birth_date date, age int, height string, weight int, position_code int, "
                 "draft_year int, mlb_debut_date date")


def warehouse_update(spark: SparkSession, root: str, folder: str | None = None,
                     first_load: dt.datetime = dt.datetime(2025, 7, 1)) -> DataFrame:
    """Load what landed before ``first_load``, then bring the tables up to date with the rest.

    Returns what the update changed, per table.  The tables stay under ``folder``, by default a new one under
    the checkpoint folder; later runs of :func:`dugout.plans.update.update_tables` go on from there."""
    folder = folder or scratch_path(spark, f"tables-{uuid.uuid4().hex}")
    update_tables(spark, root, folder, until=first_load)
    return update_tables(spark, root, folder)


# ---------------------------------------------------------------- analytics

def run_environment(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return _cast(analytics.run_environment(wh.fact_pa, wh.game_totals, wh.dim_game),
                 "season int, venue_id int, league_woba double, runs_per_pa double, team_games bigint, "
                 "venue_factor double")


def batting_advanced(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    env = analytics.run_environment(wh.fact_pa, wh.game_totals, wh.dim_game)
    return _cast(analytics.batting_advanced(wh.fact_pa, wh.fact_batted_balls, env),
                 "batter bigint, season int, pa bigint, ab bigint, hits bigint, home_runs bigint, "
                 "walks bigint, strikeouts bigint, avg double, obp double, slg double, ops double, "
                 "ops_standard double, k_rate double, bb_rate double, woba double, wrc_plus double, "
                 "xwoba double, barrel_rate double, hard_hit_rate double, bip bigint")


def pitching_advanced(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return _cast(analytics.pitching_advanced(wh.fact_pa, wh.fact_pitch, wh.fact_batted_balls),
                 "pitcher bigint, season int, pa bigint, pitches bigint, k_rate double, bb_rate double, "
                 "whiff_rate double, csw_rate double, zone_rate double, chase_rate double, "
                 "contact_rate double, woba_against double, xwoba_against double, barrel_rate double, "
                 "hard_hit_rate double")


def pitch_type_run_value(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return _cast(analytics.pitch_type_run_value(wh.fact_pitch, wh.fact_batted_balls),
                 "pitcher bigint, season int, pitch_type string, pitch_name string, pitches bigint, "
                 "usage double, run_value double, rv_per_100 double, whiff_rate double, csw_rate double, "
                 "zone_rate double, chase_rate double, putaway_rate double, avg_xwoba double, "
                 "avg_launch_speed double, avg_speed double, avg_spin double")


def platoon_splits(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return _cast(analytics.platoon_splits(wh.fact_pa, wh.fact_pitch, wh.fact_batted_balls, wh.players),
                 "player_id bigint, season int, role string, platoon_side string, pa bigint, ab bigint, "
                 "hits bigint, home_runs bigint, walks bigint, strikeouts bigint, avg double, obp double, "
                 "slg double, k_rate double, bb_rate double, whiff_rate double, chase_rate double, "
                 "hard_hit_rate double, woba double")


def matchup_history(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return _cast(analytics.matchup_history(wh.fact_pa, wh.fact_pitch, wh.fact_batted_balls),
                 "batter bigint, pitcher bigint, pa bigint, ab bigint, hits bigint, home_runs bigint, "
                 "walks bigint, strikeouts bigint, avg double, obp double, slg double, ops double, "
                 "whiff_rate double, chase_rate double, zone_contact_rate double, avg_launch_speed double, "
                 "avg_launch_angle double, avg_xwoba double, hard_hit_rate double, first_date date, "
                 "last_date date")


def catcher_framing(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return _cast(analytics.catcher_framing(wh.fact_pitch, wh.lineups, wh.dim_game),
                 "player_id bigint, season int, team_id int, called_pitches bigint, strike_rate double, "
                 "expected_strike_rate double, framing_runs double, shadow_pitches bigint, "
                 "shadow_strike_rate double")


def park_factors(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return _cast(analytics.park_factors(wh.fact_pa, wh.fact_pitch, wh.venue_names),
                 "venue_id int, season int, batter_stand string, venue_name string, pa bigint, "
                 "home_runs bigint, factor_1yr double, factor_3yr double")


def pitch_type_profile(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return _cast(analytics.pitch_type_profile(wh.pitch_shape_features, wh.fact_batted_balls),
                 "pitcher bigint, pitch_type string, pitch_name string, platoon string, pitches bigint, "
                 "avg_speed double, avg_spin double, avg_break_x double, avg_break_z double, "
                 "whiff_rate double, csw_rate double, zone_rate double, chase_rate double, "
                 "zone_whiff_rate double, chase_whiff_rate double, usage double")


def game_pitch_profile(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return _cast(analytics.game_pitch_profile(wh.pitch_shape_features, wh.fact_batted_balls),
                 "game_pk bigint, pitcher bigint, pitch_type string, batter_stand string, pitch_name string, "
                 "pitches bigint, avg_break_x double, avg_break_z double, avg_speed double, "
                 "whiff_rate double, csw_rate double, avg_launch_speed double, avg_xwoba double, "
                 "usage double, total_pitches bigint")


# ------------------------------------------------------------------ context

def k_rate_leaders(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return _cast(context.k_rate_leaders(wh.fact_pa, wh.players),
                 "season int, rank int, pitcher bigint, name string, pa bigint, strikeouts bigint, "
                 "k_rate double")


def barrel_rate_leaders(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return _cast(context.barrel_rate_leaders(wh.fact_batted_balls, wh.players),
                 "season int, rank int, batter bigint, name string, batted_balls bigint, barrels bigint, "
                 "barrel_rate double")


def ev_percentile(spark: SparkSession, root: str) -> DataFrame:
    return _cast(context.ev_percentile(_wh(spark, root).fact_batted_balls),
                 "pitch_id bigint, batter bigint, launch_speed double, percentile double, "
                 "history_count bigint, history_max double, history_mean double")


def batter_contact_season(spark: SparkSession, root: str) -> DataFrame:
    return _cast(context.batter_contact_season(_wh(spark, root).fact_batted_balls),
                 "batter bigint, season int, batted_balls bigint, avg_launch_speed double, "
                 "hard_hit_rate double, barrel_rate double, avg_xwoba double")


def pitcher_season(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return _cast(context.pitcher_season(wh.fact_pa, wh.fact_pitch),
                 "pitcher bigint, season int, pa bigint, strikeouts bigint, walks bigint, k_rate double, "
                 "bb_rate double, pitches bigint, avg_speed double, whiff_rate double, csw_rate double")


def velocity_by_pitch_type(spark: SparkSession, root: str) -> DataFrame:
    return _cast(context.velocity_by_pitch_type(_wh(spark, root).fact_pitch),
                 "pitcher bigint, season int, pitch_type string, pitches bigint, avg_speed double, "
                 "whiff_rate double, usage_rank int")


def league_xwoba_by_type(spark: SparkSession, root: str) -> DataFrame:
    return _cast(context.league_xwoba_by_type(_wh(spark, root).fact_batted_balls),
                 "pitch_type string, season int, batted_balls bigint, avg_xwoba double")


def batter_vs_pitch_type(spark: SparkSession, root: str) -> DataFrame:
    return _cast(context.batter_vs_pitch_type(_wh(spark, root).fact_pitch),
                 "batter bigint, pitch_type string, season int, pitches bigint, whiff_rate double, "
                 "swing_rate double, called_strike_rate double")


def pitcher_pitch_type(spark: SparkSession, root: str) -> DataFrame:
    return _cast(context.pitcher_pitch_type(_wh(spark, root).fact_pitch),
                 "pitcher bigint, pitch_type string, season int, pitches bigint, avg_speed double, "
                 "whiff_rate double, csw_rate double")


def pitch_movement(spark: SparkSession, root: str) -> DataFrame:
    return _cast(context.pitch_movement(_wh(spark, root).fact_pitch),
                 "pitch_id bigint, pitcher bigint, season int, pitch_type string, break_x_in double, "
                 "break_z_in double, release_speed double, release_spin_rate double")


def pitch_movement_averages(spark: SparkSession, root: str) -> DataFrame:
    m = context.pitch_movement(_wh(spark, root).fact_pitch)
    return _cast(context.pitch_movement_averages(m),
                 "pitcher bigint, season int, pitch_type string, pitches bigint, avg_break_x_in double, "
                 "avg_break_z_in double, avg_speed double, avg_spin double, usage_rank int")


def annotate_batted_balls(spark: SparkSession, root: str) -> DataFrame:
    p = context.ev_percentile(_wh(spark, root).fact_batted_balls)
    return _cast(context.annotate_batted_balls(p),
                 "pitch_id bigint, batter bigint, launch_speed double, percentile double, caption string")


def annotate_at_bats(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    out = context.annotate_at_bats(wh.fact_pa, context.batter_vs_pitch_type(wh.fact_pitch),
                                   context.pitcher_pitch_type(wh.fact_pitch))
    return _cast(out, "pa_id bigint, pitch_type string, batter_whiff_rate double, "
                      "pitcher_csw_rate double, caption string")


def annotate_pitchers(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    out = context.annotate_pitchers(wh.fact_pa, context.pitcher_season(wh.fact_pa, wh.fact_pitch))
    return _cast(out, "pitcher bigint, game_pk bigint, season int, k_rate double, whiff_rate double, "
                      "avg_speed double, caption string")


# ---------------------------------------------------------------- boxscores

def boxscore_batting(spark: SparkSession, root: str) -> DataFrame:
    return _cast(_wh(spark, root).batting_lines,
                 "game_pk bigint, team_id int, player_id bigint, player_name string, position string, "
                 "side string, at_bats int, runs int, hits int, doubles int, triples int, home_runs int, "
                 "rbi int, walks int, strikeouts int, hit_by_pitch int, stolen_bases int, errors int, "
                 "avg double")


def staged_pitching_lines(spark: SparkSession, root: str) -> DataFrame:
    return _cast(_wh(spark, root).mlb_pitching,
                 "game_pk bigint, team_id int, player_id bigint, player_name string, "
                 "innings_pitched double, hits int, runs int, earned_runs int, walks int, strikeouts int, "
                 "home_runs int, pitches int, batters_faced int, outs int, wins int, losses int, saves int, "
                 "blown_saves int, holds int, hit_batsmen int, pickoffs int, started boolean, "
                 "complete_game boolean, shutout boolean, era double, whip double, strike_pct double")


def game_totals(spark: SparkSession, root: str) -> DataFrame:
    return _cast(_wh(spark, root).game_totals,
                 "game_pk bigint, team_id int, side string, at_bats bigint, runs bigint, hits bigint, "
                 "doubles bigint, triples bigint, home_runs bigint, rbi bigint, walks bigint, "
                 "strikeouts bigint, hit_by_pitch bigint, stolen_bases bigint, caught_stealing bigint, "
                 "sac_flies bigint, left_on_base bigint, errors bigint")


def player_game_mlb(spark: SparkSession, root: str) -> DataFrame:
    return _cast(_wh(spark, root).player_game_mlb,
                 "player_id bigint, game_pk bigint, role string, game_date date, season int, team_id int, "
                 "ab bigint, hits bigint, doubles bigint, triples bigint, home_runs bigint, walks bigint, "
                 "strikeouts bigint, avg double, obp double, slg double, innings_pitched double, "
                 "earned_runs bigint, era double, whip double, started boolean")


def rolling_form(spark: SparkSession, root: str) -> DataFrame:
    return _cast(gamelogs.rolling_form(_wh(spark, root).player_game_mlb),
                 "player_id bigint, game_pk bigint, role string, window int, game_date date, "
                 "games_in_window int, ab bigint, hits bigint, home_runs bigint, walks bigint, "
                 "strikeouts bigint, avg double, obp double, slg double, ops double, ip double, "
                 "earned_runs bigint, era double, whip double, k9 double, bb9 double")


def streak_indicator(spark: SparkSession, root: str) -> DataFrame:
    return _cast(gamelogs.streak_indicator(_wh(spark, root).player_game_mlb),
                 "player_id bigint, game_pk bigint, role string, season int, games_to_date int, "
                 "z_avg double, z_obp double, z_slg double, z_era double, z_whip double, streak string")


def dk_batter_scores(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return _cast(gamelogs.dk_batter_scores(wh.mlb_batting, wh.dim_game),
                 "player_id bigint, game_pk bigint, game_date date, singles bigint, doubles bigint, "
                 "triples bigint, home_runs bigint, rbi bigint, runs bigint, walks bigint, "
                 "hit_by_pitch bigint, stolen_bases bigint, points double")


def dk_pitcher_scores(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return _cast(gamelogs.dk_pitcher_scores(wh.mlb_pitching, wh.dim_game),
                 "player_id bigint, game_pk bigint, game_date date, ip_points double, strikeouts int, "
                 "wins int, earned_runs int, hits int, walks int, hit_batsmen int, complete_game boolean, "
                 "shutout boolean, no_hitter boolean, points double")


def projection_backtest(spark: SparkSession, root: str, folder: str | None = None, start: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Project fantasy points for every day from ``start`` on and set them against what happened.

    Writes ``projections`` and ``model_runs`` under ``folder``, by default a new one under the checkpoint folder."""
    wh = _wh(spark, root)
    points = projections.daily_points(gamelogs.dk_batter_scores(wh.mlb_batting, wh.dim_game), "dk_batter").unionByName(
        projections.daily_points(gamelogs.dk_pitcher_scores(wh.mlb_pitching, wh.dim_game), "dk_pitcher"))
    folder = folder or scratch_path(spark, f"projections-{uuid.uuid4().hex}")
    found, run = projections.backtest(aside(points), start)
    found.write.parquet(f"{folder}/projections")
    run.write.mode("append").parquet(f"{folder}/model_runs")
    return _cast(spark.read.parquet(f"{folder}/projections"),
                 "player_id bigint, target_date date, metric string, predicted_value double, p10 double, p90 double, "
                 "actual_value double, error double, within_p10_p90 boolean")


def espn_batter_scores(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return _cast(gamelogs.espn_batter_scores(wh.mlb_batting, wh.dim_game),
                 "player_id bigint, game_pk bigint, game_date date, total_bases bigint, cycle boolean, "
                 "gwrbi int, grand_slam int, points double")


def espn_pitcher_scores(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return _cast(gamelogs.espn_pitcher_scores(wh.mlb_pitching, wh.dim_game),
                 "player_id bigint, game_pk bigint, game_date date, perfect_game boolean, "
                 "no_hitter boolean, points double")


def lineups(spark: SparkSession, root: str) -> DataFrame:
    return _cast(_wh(spark, root).lineups,
                 "game_pk bigint, player_id bigint, team_id int, batting_order int, slot int, "
                 "is_starter boolean, position string")


def weather(spark: SparkSession, root: str) -> DataFrame:
    return _cast(boxscores.weather(_wh(spark, root).first_boxscores),
                 "game_pk bigint, temperature int, condition string, is_dome boolean, wind_speed int, "
                 "wind_direction string, wind_category string")


def umpires(spark: SparkSession, root: str) -> DataFrame:
    return _cast(boxscores.umpires(_wh(spark, root).first_boxscores), "game_pk bigint, hp_umpire string")


def venue_names(spark: SparkSession, root: str) -> DataFrame:
    return _cast(_wh(spark, root).venue_names, "venue_id int, venue_name string")


# ----------------------------------------------------------------- schedule

def dim_game(spark: SparkSession, root: str) -> DataFrame:
    return _cast(_wh(spark, root).dim_game,
                 "game_pk bigint, game_date date, game_type string, season int, home_team_id int, "
                 "away_team_id int, home_wins int, home_losses int, away_wins int, away_losses int, "
                 "venue_id int, doubleheader string, day_night string, games_in_series int, "
                 "series_game_number int")


def schedule_dim(spark: SparkSession, root: str) -> DataFrame:
    return _cast(schedule.schedule_dim(_wh(spark, root).landed("schedule_docs")),
                 "game_pk bigint, game_date date, game_type string, season int, status string, "
                 "home_team_id int, away_team_id int, venue_id int, home_probable_pitcher_id bigint, "
                 "away_probable_pitcher_id bigint")


def probable_pitchers(spark: SparkSession, root: str) -> DataFrame:
    return _cast(schedule.probable_pitchers(_wh(spark, root).landed("schedule_docs")),
                 "game_pk bigint, game_date date, game_time timestamp, status string, home_team_id int, "
                 "away_team_id int, home_pitcher_id bigint, home_pitcher_name string, "
                 "away_pitcher_id bigint, away_pitcher_name string, both_announced boolean")


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    return _cast(schedule.coverage_gaps(_wh(spark, root).dim_game),
                 "season int, month int, league_level string")


def schedule_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Schedule dimension: major-league games of types R, F, D, L and W."""
    return schedule_dim(spark, root)


# ------------------------------------------------------------ teams, minors

def team_ingest(spark: SparkSession, root: str) -> DataFrame:
    from dugout.plans.minors import team_dim
    return _cast(team_dim(_wh(spark, root).landed("team_docs")),
                 "team_id int, team_name string, abbreviation string, league string, division_id int, "
                 "venue_id int, venue_name string, location_name string")


def milb_team_orgs(spark: SparkSession, root: str) -> DataFrame:
    return _cast(_wh(spark, root).affiliates,
                 "season int, team_id int, team_name string, sport_id int, level string, "
                 "parent_org_id int, parent_org_name string")


def milb_batting_logs(spark: SparkSession, root: str) -> DataFrame:
    """Typed minor-league batting logs of final games with level and parent org."""
    return _cast(_wh(spark, root).milb_batting,
                 "game_pk bigint, player_id bigint, team_id int, game_date date, season int, sport_id int, "
                 "level string, parent_org_id int, at_bats int, hits int, doubles int, triples int, "
                 "home_runs int, walks int, strikeouts int, stolen_bases int")


def milb_pitching_logs(spark: SparkSession, root: str) -> DataFrame:
    return _cast(_wh(spark, root).milb_pitching,
                 "game_pk bigint, player_id bigint, team_id int, game_date date, season int, level string, "
                 "parent_org_id int, innings_pitched double, hits int, runs int, earned_runs int, walks int, "
                 "strikeouts int, home_runs int, batters_faced int, pitches int, started boolean, "
                 "complete_game boolean, shutout boolean, finished boolean")


def player_game_milb(spark: SparkSession, root: str) -> DataFrame:
    from dugout.plans.minors import PLAYER_GAME_MILB_COLUMNS
    return _cast(_wh(spark, root).player_game_milb, PLAYER_GAME_MILB_COLUMNS)


# ---------------------------------------------------------------- prospects

def prospect_ingest(spark: SparkSession, root: str) -> DataFrame:
    from dugout.plans.prospects import PROSPECT_COLUMNS
    return _cast(_wh(spark, root).prospects, PROSPECT_COLUMNS)


def prospect_snapshot(spark: SparkSession, root: str) -> DataFrame:
    from dugout.plans.prospects import prospect_snapshot as snapshot
    wh = _wh(spark, root)
    return _cast(snapshot(wh.prospects, wh.milb_batting, wh.milb_pitching),
                 "player_id bigint, season int, full_name string, level string, parent_org_id int, "
                 "age int, games int")


def prospect_transitions(spark: SparkSession, root: str) -> DataFrame:
    from dugout.plans.prospects import prospect_transitions as transitions
    return _cast(transitions(_wh(spark, root).prospects),
                 "player_id bigint, event_date date, from_level string, to_level string, "
                 "from_sport_id int, to_sport_id int, transition_type string")


def id_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    return _cast(_wh(spark, root).crosswalk, "external_id string, player_id bigint")


def rankings_ingest(spark: SparkSession, root: str) -> DataFrame:
    return _cast(_wh(spark, root).rankings,
                 "player_id bigint, season int, source string, overall_rank int, org_rank int, "
                 "future_value int, eta int, risk string, position string, current_level string")


def org_depth(spark: SparkSession, root: str) -> DataFrame:
    from dugout.plans.prospects import org_depth as depth
    wh = _wh(spark, root)
    return _cast(depth(wh.player_game_milb, wh.rankings),
                 "parent_org_id int, season int, month_start date, level string, players bigint, "
                 "batters bigint, pitchers bigint, games bigint, avg double, bb_rate double, k_rate double, "
                 "home_runs bigint, stolen_bases bigint, era double, ranked_at_level bigint, "
                 "ranked_in_org bigint, avg_future_value double")


def active_rosters(spark: SparkSession, root: str) -> DataFrame:
    return _cast(_wh(spark, root).active_rosters,
                 "player_id bigint, roster_type string, season int, full_name string, org_id int, "
                 "team_id int, position string, status_code string, jersey_number string")


# -------------------------------------------------------------- CSV loads

def fielding_ingest(spark: SparkSession, root: str) -> DataFrame:
    from dugout.plans.csvfiles import fielding_oaa
    return _cast(fielding_oaa(_wh(spark, root).landed("landed_csv_lines")),
                 "player_id bigint, season int, position string, team_name string, "
                 "outs_above_average int, fielding_runs_prevented int, oaa_infront int, "
                 "oaa_lateral_3b int, oaa_lateral_1b int, oaa_behind int, oaa_vs_rhh int, oaa_vs_lhh int, "
                 "actual_success_rate double, expected_success_rate double, success_rate_diff double")


def sprint_speed_load(spark: SparkSession, root: str) -> DataFrame:
    from dugout.plans.csvfiles import sprint_speed
    return _cast(sprint_speed(_wh(spark, root).landed("landed_csv_lines")),
                 "season int, player_id bigint, team_id int, position string, age int, "
                 "competitive_runs int, bolts int, hp_to_1b double, sprint_speed double")


# --------------------------------------------------------------- situations

def times_through_order(spark: SparkSession, root: str) -> DataFrame:
    """How pitchers fare the first, second and later times through the batting order, per season."""
    return _cast(situations.times_through_order(_wh(spark, root).fact_pa),
                 "pitcher bigint, season int, time_through int, pa bigint, k_rate double, bb_rate double, "
                 "woba_against double, pitches bigint, whiff_rate double, avg_speed double, "
                 "woba_change double, speed_change double")


def umpire_zone(spark: SparkSession, root: str) -> DataFrame:
    """Called strike zone per home-plate umpire and season."""
    wh = _wh(spark, root)
    return _cast(situations.umpire_zone(wh.fact_pitch, boxscores.umpires(wh.first_boxscores)),
                 "hp_umpire string, season int, games bigint, called_pitches bigint, called_strikes bigint, "
                 "strikes_outside bigint, balls_inside bigint, accuracy double, strike_rate_diff double")


def pitcher_workload(spark: SparkSession, root: str) -> DataFrame:
    """Rest, recent pitches, fastball speed and later injuries per pitcher outing."""
    wh = _wh(spark, root)
    return _cast(situations.pitcher_workload(wh.fact_pitch, wh.transactions),
                 "pitcher bigint, game_pk bigint, game_date date, season int, pitches bigint, days_rest int, "
                 "pitches_7d bigint, pitches_30d bigint, fastball_speed double, speed_change double, "
                 "il_within_30d boolean")


def pitch_tunnels(spark: SparkSession, root: str) -> DataFrame:
    """How alike successive pitches of two types look, how far apart they arrive, and the whiffs that follow."""
    return _cast(situations.pitch_tunnels(_wh(spark, root).fact_pitch),
                 "pitcher bigint, season int, first_type string, second_type string, pairs bigint, "
                 "release_distance double, plate_distance double, speed_gap double, whiff_rate double")


def weather_effects(spark: SparkSession, root: str) -> DataFrame:
    """Home runs by wind, temperature and roof against what the same venues yield overall."""
    wh = _wh(spark, root)
    return _cast(situations.weather_effects(wh.fact_pa, wh.fact_batted_balls, boxscores.weather(wh.first_boxscores)),
                 "is_dome boolean, wind_category string, temperature_from int, games bigint, pa bigint, "
                 "home_runs bigint, expected_home_runs double, hr_factor double, avg_distance double")


# ------------------------------------------------------------- transactions

def transactions_ingest(spark: SparkSession, root: str) -> DataFrame:
    from dugout.plans.transactions import TRANSACTION_COLUMNS
    return _cast(_wh(spark, root).transactions, TRANSACTION_COLUMNS)


def status_timeline(spark: SparkSession, root: str) -> DataFrame:
    return _cast(_wh(spark, root).status_timeline,
                 "player_id bigint, status_start_date date, status_type string, team_id int, "
                 "transaction_id bigint, status_end_date date, duration_days int, season int")


# ------------------------------------------------------------------ rosters
#
# The roster is built for the season of the warehouse's as-of date; its
# off-season moves and the next season's active-roster snapshot are overlaid.

def _roster_season(wh: Warehouse) -> int:
    return wh.as_of.year


def _universe(wh: Warehouse) -> DataFrame:
    from dugout.plans.roster import roster_universe as universe
    return universe(wh.player_game_mlb, wh.player_game_milb, wh.players, wh.milb_batting,
                    wh.milb_pitching, _roster_season(wh))


def roster_universe(spark: SparkSession, root: str) -> DataFrame:
    return _cast(_universe(_wh(spark, root, True)),
                 "player_id bigint, name string, last_game_pk bigint, last_game_date date, team_id int, "
                 "level string")


def roster_positions(spark: SparkSession, root: str) -> DataFrame:
    from dugout.plans.roster import roster_positions as positions
    wh = _wh(spark, root, True)
    return _cast(positions(wh.lineups, wh.milb_batting),
                 "player_id bigint, primary_position string, secondary_positions array<string>")


def pitcher_roles(spark: SparkSession, root: str) -> DataFrame:
    from dugout.plans.roster import pitcher_roles as roles
    wh = _wh(spark, root, True)
    return _cast(roles(wh.player_game_mlb, wh.player_game_milb, _roster_season(wh)),
                 "player_id bigint, appearances bigint, starts bigint, role string")


def current_status(spark: SparkSession, root: str) -> DataFrame:
    from dugout.plans.roster import current_status as status
    wh = _wh(spark, root, True)
    return _cast(status(_universe(wh), wh.status_timeline, _roster_season(wh)),
                 "player_id bigint, status string, status_date date")


def _base_roster(wh: Warehouse) -> DataFrame:
    from dugout.plans import roster
    season = _roster_season(wh)
    universe = _universe(wh)
    return roster.base_roster(
        universe, roster.roster_positions(wh.lineups, wh.milb_batting),
        roster.pitcher_roles(wh.player_game_mlb, wh.player_game_milb, season),
        roster.current_status(universe, wh.status_timeline, season), wh.players)


def replay_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The base-season roster after its off-season moves."""
    from dugout.plans import roster
    wh = _wh(spark, root, True)
    out = roster.replay_transactions(_base_roster(wh), wh.transactions, wh.players, _roster_season(wh))
    return out.select(*roster.ROSTER_COLUMNS)


def overlay_roster_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The replayed roster with the next season's active-roster snapshot laid over it."""
    from dugout.plans import roster
    wh = _wh(spark, root, True)
    season = _roster_season(wh)
    r = roster.replay_transactions(_base_roster(wh), wh.transactions, wh.players, season)
    return roster.overlay_roster_snapshot(r, wh.active_rosters, season + 1, wh.as_of).select(
        *roster.ROSTER_COLUMNS)


def roster_build(spark: SparkSession, root: str) -> DataFrame:
    """Current roster: one row per player of orgs 108..158."""
    from dugout.plans import roster
    wh = _wh(spark, root, True)
    season = _roster_season(wh)
    return roster.dim_roster(_base_roster(wh), wh.transactions, wh.players, wh.player_game_mlb,
                             wh.active_rosters, season, wh.as_of)


# ----------------------------------------------------------------- quality

def statcast_quality_report(spark: SparkSession, root: str) -> DataFrame:
    from dugout.plans import quality
    return _cast(quality.statcast_quality_report(_wh(spark, root).pitch_feed),
                 "check string, violations bigint, share double")


def boxscore_quality_report(spark: SparkSession, root: str) -> DataFrame:
    from dugout.plans import quality
    wh = _wh(spark, root)
    return _cast(quality.boxscore_quality_report(wh.raw_batting, wh.raw_pitching),
                 "check string, column string, violations bigint")


def numeric_text_violations(spark: SparkSession, root: str) -> DataFrame:
    from dugout.plans import quality
    wh = _wh(spark, root)
    return _cast(quality.numeric_text_violations(wh.raw_batting, wh.raw_pitching),
                 "column string, value string, game_pk bigint, player_id bigint, total bigint")


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    from dugout.plans import quality
    wh = _wh(spark, root)
    return quality.orphan_keys(wh.fact_pa, wh.fact_pitch, wh.staged_pitches, wh.batting_lines,
                               wh.dim_game, wh.players)


# ---------------------------------------------------------------- backfill

def run_value_backfill(spark: SparkSession, root: str) -> DataFrame:
    from dugout.plans.backfill import run_value_backfill as backfill
    return _cast(backfill(_wh(spark, root).pitch_feed),
                 "game_pk bigint, at_bat_number int, pitch_number int, delta_run_exp double, "
                 "woba_value double, woba_denom int")


# -------------------------------------------------------------------- live

def _live(spark: SparkSession, root: str, events: str) -> DataFrame:
    """The merged table of one kind of live event, after all landed snapshots have been streamed into it."""
    from dugout.streaming import live
    return live.run_live_merge(spark, live.run_live_ingest(spark, landed_path(root, "live_snapshots")), events)


def live_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Staged live pitches from the streamed snapshot events."""
    return _cast(_live(spark, root, "pitch_events"),
                 "game_pk bigint, at_bat_index int, pitch_number int, game_date date, inning int, "
                 "half_inning string, batter_id bigint, pitcher_id bigint, call_code string, "
                 "pitch_type string, start_speed double, zone int, is_whiff boolean, is_foul boolean, "
                 "is_in_play boolean, is_swing boolean, is_called_strike boolean, launch_speed double, "
                 "launch_angle double, event_type string")


def live_batted_balls(spark: SparkSession, root: str) -> DataFrame:
    return _cast(_live(spark, root, "batted_events"),
                 "game_pk bigint, at_bat_index int, batter_id bigint, batting_team_id int, "
                 "launch_speed double, launch_angle double, total_distance double, event_type string")


def live_context(spark: SparkSession, root: str) -> DataFrame:
    """Live batted balls with their place in the batter's exit-velocity history."""
    from dugout.streaming import live
    return _cast(live.live_context(_live(spark, root, "batted_events"), _wh(spark, root).fact_batted_balls),
                 "game_pk bigint, at_bat_index int, batter_id bigint, launch_speed double, history_count bigint, "
                 "history_max double, percentile double, caption string")


def live_game_state(spark: SparkSession, root: str) -> DataFrame:
    return _cast(_live(spark, root, "headers"),
                 "game_pk bigint, home_team_id int, away_team_id int, status string, "
                 "last_ingested_at timestamp, is_active boolean")


# ------------------------------------------------------------------- build

def warehouse_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build every warehouse table into the new folder ``out``, by default one
    under the shared checkpoint folder; the result lists each table with its
    stored row count.  ``dugout.plans.build.stored_warehouse`` opens the folder."""
    import uuid

    from dugout.plans.build import build_warehouse, table_counts
    from dugout.session import scratch_path
    wh = _wh(spark, root)
    out = out or scratch_path(spark, f"warehouse-{uuid.uuid4().hex[:12]}")
    written = build_warehouse(wh, out)
    return _cast(table_counts(wh, written), "layer string, table string, rows bigint")


def extract_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of landed pitch extracts: date range, rows and layout hash."""
    return pitches.extract_manifest(_wh(spark, root).pitch_feed)


def staging_conformance_report(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Stage the landed pitches into ``path`` and report rows in and out and what staging changed.

    The counts are gathered while the staged table is written, by default to a new folder under the checkpoint folder."""
    return pitches.conformance_report(_wh(spark, root).pitch_feed, path or scratch_path(spark, f"staged-pitches-{uuid.uuid4().hex}"))


def pitch_null_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of NULL (or NaN) values per column of the landed pitch rows."""
    from dugout.operators.checks import null_rates
    return null_rates(_wh(spark, root).pitch_feed)


def warehouse_checks(spark: SparkSession, root: str) -> DataFrame:
    """Domain, identifier and key checks over the built warehouse tables."""
    from dugout.plans import quality
    wh = _wh(spark, root)
    return quality.warehouse_checks(wh.milb_batting, wh.prospects, wh.fact_pa, wh.fact_pitch, wh.transactions)
