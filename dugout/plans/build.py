"""Full warehouse build in dependency order.

Each stage writes its tables as Parquet under ``<out>/<layer>/<table>`` and
the next stages read them back, so every stage starts from stored files: the
plans stay short, a lost executor recomputes at most one stage, and the pitch
tables are clustered by ``game_pk`` when written.  Writes overwrite only the
table folders of the build's own output folder.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.plans import (analytics, backfill, boxscores, facts, gamelogs, minors, prospects,
                          roster, schedule, transactions)
from dugout.plans.csvfiles import fielding_oaa, sprint_speed
from dugout.plans.warehouse import Warehouse


def _save(wh: Warehouse, out: str, layer: str, name: str, df: DataFrame,
          written: list[tuple[str, str, str]]) -> DataFrame:
    path = os.path.join(out, layer, name)
    df.write.mode("overwrite").parquet(path)
    written.append((layer, name, path))
    return wh.spark.read.parquet(path)


#: Memory that rows take, as a multiple of their compressed files.
EXPANSION = 20


@contextmanager
def sized_in_memory(spark: SparkSession) -> Iterator[None]:
    """Let Spark judge stored tables by the memory that they take.

    By the size of their files, tables of millions of pitches seem small enough to be sent whole to every executor,
    and they pass through the driver on the way."""
    name = "spark.sql.sources.fileCompressionFactor"
    before = spark.conf.get(name)
    spark.conf.set(name, str(float(EXPANSION)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def build_warehouse(wh: Warehouse, out: str) -> list[tuple[str, str, str]]:
    """Write every staged, production and analytic table; return (layer, table, path)."""
    with sized_in_memory(wh.spark):
        return _build(wh, out)


def _build(wh: Warehouse, out: str) -> list[tuple[str, str, str]]:
    w: list[tuple[str, str, str]] = []

    def save(layer, name, df):
        return _save(wh, out, layer, name, df, w)

    # staging
    staged = backfill.with_run_values(wh.staged_pitches, wh.pitch_feed)
    wh.use(staged_pitches=save("staging", "statcast_pitches", staged.repartition("game_pk")))
    wh.use(staged_batted_balls=save("staging", "statcast_batted_balls", wh.staged_batted_balls))
    wh.use(at_bats=save("staging", "statcast_at_bats", wh.at_bats))
    wh.use(batting_lines=save("staging", "batting_boxscores", wh.batting_lines))
    wh.use(pitching_lines=save("staging", "pitching_boxscores", wh.pitching_lines))
    wh.use(milb_batting=save("staging", "milb_batting_game_logs", wh.milb_batting))
    wh.use(milb_pitching=save("staging", "milb_pitching_game_logs", wh.milb_pitching))
    save("staging", "statcast_sprint_speed", sprint_speed(wh.landed("landed_csv_lines")))
    # dimensions
    wh.use(dim_game=save("production", "dim_game", wh.dim_game))
    wh.use(players=save("production", "dim_player", wh.players))
    save("production", "dim_team", minors.team_dim(wh.landed("team_docs")))
    save("production", "dim_schedule", schedule.schedule_dim(wh.landed("schedule_docs")))
    wh.use(affiliates=save("production", "milb_team_orgs", wh.affiliates))
    wh.use(transactions=save("production", "dim_transaction", wh.transactions))
    wh.use(status_timeline=save("production", "fact_player_status_timeline",
                                transactions.status_timeline(wh.transactions)))
    wh.use(prospects=save("production", "dim_prospects", wh.prospects))
    wh.use(crosswalk=save("production", "id_crosswalk", wh.crosswalk))
    wh.use(rankings=save("production", "dim_prospect_ranking", wh.rankings))
    wh.use(active_rosters=save("raw", "active_rosters", wh.active_rosters))
    save("production", "fact_fielding_oaa", fielding_oaa(wh.landed("landed_csv_lines")))
    # facts and satellites
    wh.use(fact_pa=save("production", "fact_pa", wh.fact_pa))
    wh.use(fact_pitch=save("production", "fact_pitch", wh.fact_pitch))
    wh.use(fact_batted_balls=save("production", "fact_batted_balls", wh.fact_batted_balls))
    save("production", "sat_pitch_shape", facts.sat_pitch_shape(wh.fact_pitch))
    save("production", "sat_batted_balls", facts.sat_batted_balls(wh.fact_batted_balls, wh.players))
    wh.use(lineups=save("production", "fact_lineup", wh.lineups))
    wh.use(game_totals=save("production", "fact_game_totals", wh.game_totals))
    wh.use(player_game_mlb=save("production", "fact_player_game_mlb", wh.player_game_mlb))
    wh.use(player_game_milb=save("production", "fact_milb_player_game", wh.player_game_milb))
    wh.use(venue_names=save("production", "venue_names", wh.venue_names))
    save("production", "dim_weather", boxscores.weather(wh.first_boxscores))
    save("production", "dim_umpire", boxscores.umpires(wh.first_boxscores))
    # analytics
    features = save("production", "pitch_shape_features", wh.pitch_shape_features)
    save("production", "pitch_type_profile", analytics.pitch_type_profile(features, wh.fact_batted_balls))
    save("production", "game_pitch_profile", analytics.game_pitch_profile(features, wh.fact_batted_balls))
    env = save("production", "run_environment",
               analytics.run_environment(wh.fact_pa, wh.game_totals, wh.dim_game))
    save("production", "fact_batting_advanced",
         analytics.batting_advanced(wh.fact_pa, wh.fact_batted_balls, env))
    save("production", "fact_pitching_advanced",
         analytics.pitching_advanced(wh.fact_pa, wh.fact_pitch, wh.fact_batted_balls))
    save("production", "fact_pitch_type_run_value",
         analytics.pitch_type_run_value(wh.fact_pitch, wh.fact_batted_balls))
    save("production", "fact_platoon_splits",
         analytics.platoon_splits(wh.fact_pa, wh.fact_pitch, wh.fact_batted_balls, wh.players))
    save("production", "fact_matchup_history",
         analytics.matchup_history(wh.fact_pa, wh.fact_pitch, wh.fact_batted_balls))
    save("production", "fact_catcher_framing",
         analytics.catcher_framing(wh.fact_pitch, wh.lineups, wh.dim_game))
    save("production", "dim_park_factor", analytics.park_factors(wh.fact_pa, wh.fact_pitch, wh.venue_names))
    save("production", "fact_player_form_rolling", gamelogs.rolling_form(wh.player_game_mlb))
    save("production", "fact_streak_indicator", gamelogs.streak_indicator(wh.player_game_mlb))
    save("production", "fact_prospect_snapshot",
         prospects.prospect_snapshot(wh.prospects, wh.milb_batting, wh.milb_pitching))
    save("production", "fact_prospect_transition", prospects.prospect_transitions(wh.prospects))
    save("production", "mv_org_depth", prospects.org_depth(wh.player_game_milb, wh.rankings))
    wh.use(mlb_batting=boxscores.major_only(wh.batting_lines, wh.dim_game),
           mlb_pitching=boxscores.major_only(wh.pitching_lines, wh.dim_game))
    save("fantasy", "dk_batter_game_scores", gamelogs.dk_batter_scores(wh.mlb_batting, wh.dim_game))
    save("fantasy", "dk_pitcher_game_scores", gamelogs.dk_pitcher_scores(wh.mlb_pitching, wh.dim_game))
    save("fantasy", "espn_batter_game_scores", gamelogs.espn_batter_scores(wh.mlb_batting, wh.dim_game))
    save("fantasy", "espn_pitcher_game_scores", gamelogs.espn_pitcher_scores(wh.mlb_pitching, wh.dim_game))
    # roster
    season = wh.as_of.year
    universe = roster.roster_universe(wh.player_game_mlb, wh.player_game_milb, wh.players,
                                      wh.milb_batting, wh.milb_pitching, season)
    base = roster.base_roster(
        universe, roster.roster_positions(wh.lineups, wh.milb_batting),
        roster.pitcher_roles(wh.player_game_mlb, wh.player_game_milb, season),
        roster.current_status(universe, wh.status_timeline, season), wh.players)
    base = save("production", "roster_base", base)
    save("production", "dim_roster", roster.dim_roster(base, wh.transactions, wh.players, wh.player_game_mlb,
                                                       wh.active_rosters, season, wh.as_of))
    return w


# Warehouse attributes stored by the build, with their layer and table name.
STORED_ATTRIBUTES = [
    ("staged_pitches", "staging", "statcast_pitches"),
    ("staged_batted_balls", "staging", "statcast_batted_balls"),
    ("at_bats", "staging", "statcast_at_bats"),
    ("batting_lines", "staging", "batting_boxscores"),
    ("pitching_lines", "staging", "pitching_boxscores"),
    ("milb_batting", "staging", "milb_batting_game_logs"),
    ("milb_pitching", "staging", "milb_pitching_game_logs"),
    ("dim_game", "production", "dim_game"),
    ("players", "production", "dim_player"),
    ("affiliates", "production", "milb_team_orgs"),
    ("transactions", "production", "dim_transaction"),
    ("status_timeline", "production", "fact_player_status_timeline"),
    ("prospects", "production", "dim_prospects"),
    ("crosswalk", "production", "id_crosswalk"),
    ("rankings", "production", "dim_prospect_ranking"),
    ("active_rosters", "raw", "active_rosters"),
    ("fact_pa", "production", "fact_pa"),
    ("fact_pitch", "production", "fact_pitch"),
    ("fact_batted_balls", "production", "fact_batted_balls"),
    ("lineups", "production", "fact_lineup"),
    ("game_totals", "production", "fact_game_totals"),
    ("player_game_mlb", "production", "fact_player_game_mlb"),
    ("player_game_milb", "production", "fact_milb_player_game"),
    ("venue_names", "production", "venue_names"),
]


def stored_warehouse(spark, root: str, out: str, **kwargs) -> Warehouse:
    """A warehouse whose derived tables are read from a finished build in
    ``out`` instead of being derived again from the landed tables, so
    analytic jobs scan only the stored columns they need."""
    wh = Warehouse(spark, root, **kwargs)
    return wh.use(**{attr: spark.read.parquet(os.path.join(out, layer, name))
                     for attr, layer, name in STORED_ATTRIBUTES})


def table_counts(wh: Warehouse, written: list[tuple[str, str, str]]) -> DataFrame:
    """Row count per written table, read back from storage."""
    parts = [wh.spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(layer).alias("layer"), F.lit(name).alias("table"), "rows")
             for layer, name, p in written]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
