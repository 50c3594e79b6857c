"""Assembly of warehouse tables from a landed root.

:class:`Warehouse` builds each table lazily, once per instance, from the
landed source tables under ``root``.  Every attribute is a lazy DataFrame, so a
job that needs only a few tables plans only those.

With ``materialize_shared`` the tables that later plans reuse many times (the
game and player dimensions, parsed boxscore players, game logs, transactions)
are written once as Parquet under a scratch folder of the shared checkpoint
folder and read back, so a job that joins a dozen derived tables (the roster
overlays) parses the landed JSON once instead of once per use, reads only the
columns each use needs, and a lost executor recomputes one stage rather than
the whole history.  Jobs with a few uses stay lazy: each use then reads only
its own columns of the landed pitch rows.  A full build
(:mod:`dugout.plans.build`) stores every table.
"""

from __future__ import annotations

import datetime as dt
import sys
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dugout.plans import boxscores, facts, gamelogs, pitches, players, schedule
from dugout.sources.landed import read_landed

# Date the landed data describes; ages and "current" states are taken on it.
DEFAULT_AS_OF = dt.date(2025, 9, 28)


class Warehouse:
    """Lazily built warehouse tables over one landed root."""

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                 materialize_shared: bool = False):
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.materialize_shared = materialize_shared
        self._scratch: str | None = None

    def _shared(self, df: DataFrame) -> DataFrame:
        """A table many later plans reuse: written once as Parquet under this
        warehouse's scratch folder and read back (when ``materialize_shared``),
        else left lazy."""
        if not self.materialize_shared:
            return df
        return self._shared_named(df, sys._getframe(1).f_code.co_name)

    def _shared_named(self, df: DataFrame, name: str) -> DataFrame:
        from dugout.session import scratch_path
        if self._scratch is None:
            self._scratch = scratch_path(self.spark, f"warehouse-{uuid.uuid4().hex[:12]}")
        path = f"{self._scratch}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def _dimension(self, df: DataFrame) -> DataFrame:
        """A small dimension (games, players, affiliates) that one plan joins
        many times: written once and read back, so it is parsed once instead
        of once per join.  Each warehouse writes its own, so files that land
        later are seen by the next one."""
        return self._shared_named(df, sys._getframe(1).f_code.co_name)

    def landed(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.root, name)

    def use(self, **tables: DataFrame) -> "Warehouse":
        """Replace built tables with given DataFrames (for example, tables read
        back from storage after a build)."""
        for name, df in tables.items():
            self.__dict__[name] = df
        return self

    # ------------------------------------------------------------- pitches
    @cached_property
    def pitch_feed(self) -> DataFrame:
        return self.landed("pitch_feed")

    @cached_property
    def staged_pitches(self) -> DataFrame:
        return pitches.staged_pitches(self.pitch_feed)

    @cached_property
    def staged_batted_balls(self) -> DataFrame:
        return pitches.staged_batted_balls(self.staged_pitches)

    @cached_property
    def at_bats(self) -> DataFrame:
        return pitches.at_bats(self.staged_pitches)

    # --------------------------------------------------------------- games
    @cached_property
    def dim_game(self) -> DataFrame:
        return self._dimension(schedule.dim_game(self.landed("schedule_docs")))

    @cached_property
    def fact_pa(self) -> DataFrame:
        return facts.fact_pa(self.at_bats, self.dim_game)

    @cached_property
    def fact_pitch(self) -> DataFrame:
        return facts.fact_pitch(self.staged_pitches, self.dim_game)

    @cached_property
    def fact_batted_balls(self) -> DataFrame:
        return facts.fact_batted_balls(self.fact_pitch)

    @cached_property
    def players(self) -> DataFrame:
        return self._dimension(players.player_dim(self.pitch_feed, self.landed("people_docs"), self.as_of))

    @cached_property
    def pitch_shape_features(self) -> DataFrame:
        return facts.pitch_shape_features(self.fact_pitch, self.players)

    # ----------------------------------------------------------- boxscores
    @cached_property
    def first_boxscores(self) -> DataFrame:
        return boxscores.first_boxscores(self.landed("boxscore_docs"))

    @cached_property
    def box_players(self) -> DataFrame:
        from dugout.sources.documents import boxscore_players
        return self._shared(boxscore_players(self.first_boxscores))

    @cached_property
    def raw_batting(self) -> DataFrame:
        return boxscores.raw_batting_lines(self.box_players)

    @cached_property
    def raw_pitching(self) -> DataFrame:
        return boxscores.raw_pitching_lines(self.box_players)

    @cached_property
    def batting_lines(self) -> DataFrame:
        """Staged batting lines of all games (major and minor)."""
        return self._shared(boxscores.stage_batting(self.raw_batting))

    @cached_property
    def pitching_lines(self) -> DataFrame:
        return self._shared(boxscores.stage_pitching(self.raw_pitching))

    @cached_property
    def mlb_batting(self) -> DataFrame:
        return boxscores.major_only(self.batting_lines, self.dim_game)

    @cached_property
    def mlb_pitching(self) -> DataFrame:
        return boxscores.major_only(self.pitching_lines, self.dim_game)

    @cached_property
    def game_totals(self) -> DataFrame:
        return gamelogs.game_totals(self.mlb_batting, self.dim_game)

    @cached_property
    def player_game_mlb(self) -> DataFrame:
        return self._shared(gamelogs.player_game_mlb(self.mlb_batting, self.mlb_pitching, self.dim_game))

    @cached_property
    def lineups(self) -> DataFrame:
        return self._shared(boxscores.lineups(self.first_boxscores))

    @cached_property
    def venue_names(self) -> DataFrame:
        return boxscores.venue_names(self.first_boxscores, self.dim_game)

    # -------------------------------------------------------------- minors
    @cached_property
    def affiliates(self) -> DataFrame:
        from dugout.plans.minors import milb_team_orgs
        return self._dimension(milb_team_orgs(self.landed("team_docs")))

    @cached_property
    def milb_batting(self) -> DataFrame:
        from dugout.plans.minors import milb_batting_logs
        return self._shared(milb_batting_logs(self.box_players, self.landed("schedule_docs"),
                                                   self.affiliates))

    @cached_property
    def milb_pitching(self) -> DataFrame:
        from dugout.plans.minors import milb_pitching_logs
        return self._shared(milb_pitching_logs(self.box_players, self.landed("schedule_docs"),
                                                    self.affiliates))

    @cached_property
    def player_game_milb(self) -> DataFrame:
        from dugout.plans.minors import player_game_milb
        return self._shared(player_game_milb(self.milb_batting, self.milb_pitching))

    # ------------------------------------------------------------ prospects
    @cached_property
    def prospects(self) -> DataFrame:
        from dugout.plans.prospects import prospect_dim
        return prospect_dim(self.landed("roster_docs"), self.affiliates, self.landed("people_docs"))

    @cached_property
    def crosswalk(self) -> DataFrame:
        from dugout.plans.csvfiles import id_crosswalk
        return id_crosswalk(self.landed("landed_csv_lines"))

    @cached_property
    def rankings(self) -> DataFrame:
        from dugout.plans.prospects import prospect_rankings
        return prospect_rankings(self.landed("landed_csv_lines"), self.crosswalk, self.prospects)

    @cached_property
    def active_rosters(self) -> DataFrame:
        from dugout.plans.prospects import active_rosters
        return active_rosters(self.landed("roster_docs"))

    # --------------------------------------------------------- transactions
    @cached_property
    def transactions(self) -> DataFrame:
        from dugout.plans.transactions import transactions
        return self._shared(transactions(self.landed("transaction_docs")))

    @cached_property
    def status_timeline(self) -> DataFrame:
        from dugout.plans.transactions import status_timeline
        return self._shared(status_timeline(self.transactions))
