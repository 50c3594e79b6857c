"""Flatten landed JSON responses into rows.

Each landed table holds one response per row in a ``payload`` string plus its
request context.  Payloads are parsed with ``from_json`` against narrow
declared schemas (only the fields the warehouse uses), scalars mostly as text so
that numbers sent as strings, decimal seasons and placeholders are cast
leniently afterwards.  A malformed payload is kept in ``_corrupt_record`` by
Spark's permissive parser with every other field NULL, so exploding its
arrays yields no rows: flatteners skip malformed responses without a separate
filter (a filter on the parse result would be pushed below the projection and
parse every payload twice).  For the same reason top-level arrays are
exploded with the ``_outer`` generators and their NULL rows dropped after the
generator: a plain ``explode`` makes the optimizer infer a ``size(array) > 0``
filter that it pushes into the scan as a second parse.  The counts are available from
:func:`malformed_counts`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.functions.numeric import try_cast

from dugout.functions.numeric import lenient_double, lenient_int

CORRUPT = "_corrupt_record"
_PARSE_OPTS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}

SCHEDULE_SIDE = ("struct<team: struct<id: string, name: string>, "
                 "leagueRecord: struct<wins: string, losses: string>, "
                 "probablePitcher: struct<id: string, fullName: string>>")
SCHEDULE_SCHEMA = (
    "dates array<struct<date: string, games: array<struct<"
    "gamePk: string, gameType: string, season: string, seasonDisplay: string, gameDate: string, "
    "status: struct<abstractGameState: string, detailedState: string>, "
    f"teams: struct<away: {SCHEDULE_SIDE}, home: {SCHEDULE_SIDE}>, "
    "venue: struct<id: string, name: string>, doubleheader: string, dayNight: string, "
    "gamesInSeries: string, seriesGameNumber: string, seriesDescription: string, sportId: string>>>>, "
    f"{CORRUPT} string")

BOX_PLAYER = ("struct<person: struct<id: string, fullName: string>, "
              "position: struct<abbreviation: string>, battingOrder: string, "
              "stats: struct<batting: map<string, string>, pitching: map<string, string>, "
              "fielding: map<string, string>>>")
BOX_SIDE = f"struct<team: struct<id: string, name: string>, players: map<string, {BOX_PLAYER}>>"
BOXSCORE_SCHEMA = (f"teams struct<away: {BOX_SIDE}, home: {BOX_SIDE}>, "
                   f"info array<struct<label: string, value: string>>, {CORRUPT} string")

TRANSACTION_SCHEMA = (
    "transactions array<struct<id: string, person: struct<id: string, fullName: string>, "
    "toTeam: struct<id: string, name: string>, fromTeam: struct<id: string, name: string>, "
    "date: string, effectiveDate: string, resolutionDate: string, typeCode: string, "
    f"typeDesc: string, description: string>>, {CORRUPT} string")

PERSON = ("struct<id: string, fullName: string, firstName: string, lastName: string, "
          "birthDate: string, batSide: struct<code: string>, pitchHand: struct<code: string>, "
          "height: string, weight: string, currentAge: string, "
          "primaryPosition: struct<code: string, abbreviation: string>, draftYear: string, "
          "mlbDebutDate: string, currentTeam: struct<id: string, name: string, parentOrgId: string>>")
ROSTER_SCHEMA = (f"roster array<struct<person: {PERSON}, position: struct<abbreviation: string>, "
                 "status: struct<code: string, description: string>, jerseyNumber: string>>, "
                 f"{CORRUPT} string")
PEOPLE_SCHEMA = f"people array<{PERSON}>, {CORRUPT} string"

TEAM_SCHEMA = (
    "teams array<struct<id: string, name: string, abbreviation: string, locationName: string, "
    "league: struct<id: string>, division: struct<id: string, name: string>, "
    "venue: struct<id: string, name: string>, sport: struct<id: string>, "
    "parentOrgId: string, parentOrgName: string, parentOrg: struct<id: string, name: string>>>, "
    f"{CORRUPT} string")

PLAY_EVENT = ("struct<isPitch: boolean, count: struct<balls: string, strikes: string, outs: string>, "
              "details: struct<type: struct<code: string, description: string>, "
              "call: struct<code: string, description: string>>, "
              "pitchData: struct<startSpeed: string, zone: string, strikeZoneTop: string, "
              "strikeZoneBottom: string, coordinates: struct<pfxX: string, pfxZ: string, pX: string, "
              "pZ: string>, breaks: struct<spinRate: string>>, "
              "hitData: struct<launchSpeed: string, launchAngle: string, totalDistance: string>>")
LIVE_SCHEMA = (
    "gameData struct<status: struct<abstractGameState: string>, "
    "teams: struct<home: struct<id: string>, away: struct<id: string>>>, "
    "liveData struct<plays: struct<allPlays: array<struct<"
    "about: struct<isComplete: boolean, atBatIndex: string, inning: string, halfInning: string>, "
    "matchup: struct<batter: struct<id: string, fullName: string>, "
    "pitcher: struct<id: string, fullName: string>, batSide: struct<code: string>, "
    "pitchHand: struct<code: string>>, result: struct<eventType: string, event: string>, "
    f"playEvents: array<{PLAY_EVENT}>>>>>, {CORRUPT} string")


def parse_payload(df: DataFrame, schema: str, column: str = "payload") -> DataFrame:
    """Add ``doc`` (the parsed payload) and ``is_malformed``."""
    parsed = df.withColumn("doc", F.from_json(F.col(column), schema, _PARSE_OPTS))
    return parsed.withColumn("is_malformed", F.col(f"doc.{CORRUPT}").isNotNull())


def malformed_counts(df: DataFrame, schema: str, column: str = "payload") -> DataFrame:
    """One row: total responses and malformed responses."""
    p = parse_payload(df, schema, column)
    return p.agg(F.count(F.lit(1)).alias("documents"),
                 F.count_if(F.col("is_malformed")).alias("malformed"))


def _int(c: Column | str, t: str = "int") -> Column:
    return lenient_int(c, t)


def _date(c: Column | str) -> Column:
    """``yyyy-mm-dd`` text (optionally followed by a time) to a date, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")


# --------------------------------------------------------------------- schedule

def schedule_games(schedule_docs: DataFrame) -> DataFrame:
    """One row per (response, game) with typed columns and the fetch order."""
    p = parse_payload(schedule_docs, SCHEDULE_SCHEMA)
    d = p.select("doc_id", "sport_group", "schedule_date", "ingested_at",
                 F.posexplode_outer("doc.dates").alias("date_pos", "d")).where(F.col("d").isNotNull())
    g = d.select("doc_id", "sport_group", "schedule_date", "ingested_at", "date_pos",
                 F.col("d.date").alias("date_text"),
                 F.posexplode("d.games").alias("game_pos", "g"))
    season_text = F.coalesce(F.col("g.seasonDisplay"), F.col("g.season"))
    return g.select(
        "doc_id", "sport_group", "schedule_date", "ingested_at", "date_pos", "game_pos",
        _int("g.gamePk", "bigint").alias("game_pk"),
        F.coalesce(_date("date_text"), _date("g.gameDate")).alias("game_date"),
        F.try_to_timestamp(F.col("g.gameDate")).alias("game_time"),
        F.col("g.gameType").alias("game_type"),
        _int("g.season").alias("season"),
        _int(season_text).alias("season_display"),
        F.col("g.status.abstractGameState").alias("abstract_state"),
        F.col("g.status.detailedState").alias("detailed_state"),
        _int("g.teams.home.team.id").alias("home_team_id"),
        _int("g.teams.away.team.id").alias("away_team_id"),
        F.col("g.teams.home.team.name").alias("home_team_name"),
        F.col("g.teams.away.team.name").alias("away_team_name"),
        _int("g.teams.home.leagueRecord.wins").alias("home_wins"),
        _int("g.teams.home.leagueRecord.losses").alias("home_losses"),
        _int("g.teams.away.leagueRecord.wins").alias("away_wins"),
        _int("g.teams.away.leagueRecord.losses").alias("away_losses"),
        _int("g.teams.home.probablePitcher.id", "bigint").alias("home_pitcher_id"),
        F.col("g.teams.home.probablePitcher.fullName").alias("home_pitcher_name"),
        _int("g.teams.away.probablePitcher.id", "bigint").alias("away_pitcher_id"),
        F.col("g.teams.away.probablePitcher.fullName").alias("away_pitcher_name"),
        _int("g.venue.id").alias("venue_id"),
        F.col("g.venue.name").alias("venue_name"),
        F.col("g.doubleheader").alias("doubleheader"),
        F.col("g.dayNight").alias("day_night"),
        _int("g.gamesInSeries").alias("games_in_series"),
        _int("g.seriesGameNumber").alias("series_game_number"),
        F.col("g.seriesDescription").alias("series_description"),
        _int("g.sportId").alias("sport_id"),
    )


# --------------------------------------------------------------------- boxscore

def parsed_boxscores(boxscore_docs: DataFrame) -> DataFrame:
    """Boxscore responses with their parsed ``doc`` and ``is_malformed``."""
    if "doc" in boxscore_docs.columns:
        return boxscore_docs
    return parse_payload(boxscore_docs, BOXSCORE_SCHEMA)


def boxscore_players(boxscore_docs: DataFrame) -> DataFrame:
    """One row per (load, side, player entry) of parseable boxscores.

    Accepts landed responses or the output of :func:`parsed_boxscores`."""
    p = parsed_boxscores(boxscore_docs)
    sides = p.select(
        "load_id", "game_pk", "ingested_at", "source",
        F.explode(F.array(
            F.struct(F.lit("away").alias("side"), F.col("doc.teams.away").alias("t")),
            F.struct(F.lit("home").alias("side"), F.col("doc.teams.home").alias("t")),
        )).alias("s"))
    players = sides.select(
        "load_id", "game_pk", "ingested_at", "source",
        F.col("s.side").alias("side"),
        _int("s.t.team.id").alias("team_id"),
        F.col("s.t.team.name").alias("team_name"),
        F.explode("s.t.players").alias("player_key", "pl"))
    return players.select(
        "load_id", "game_pk", "ingested_at", "source", "side", "team_id", "team_name", "player_key",
        _int("pl.person.id", "bigint").alias("player_id"),
        F.col("pl.person.fullName").alias("full_name"),
        F.col("pl.position.abbreviation").alias("position"),
        F.col("pl.battingOrder").alias("batting_order_text"),
        F.col("pl.stats.batting").alias("batting"),
        F.col("pl.stats.pitching").alias("pitching"),
        F.col("pl.stats.fielding").alias("fielding"),
    )


def boxscore_info(boxscore_docs: DataFrame) -> DataFrame:
    """Per parseable boxscore load: the ``info`` entries as an array of (label, value)."""
    p = parsed_boxscores(boxscore_docs)
    return p.select("load_id", "game_pk", "ingested_at", "source", F.col("doc.info").alias("info"))


def info_value(info: Column | str, label: str) -> Column:
    """Value of the first ``info`` entry with ``label``, else NULL."""
    info = F.col(info) if isinstance(info, str) else info
    return F.try_element_at(F.filter(info, lambda e: e["label"] == label), F.lit(1))["value"]


# ----------------------------------------------------------------- transactions

def transaction_rows(transaction_docs: DataFrame) -> DataFrame:
    p = parse_payload(transaction_docs, TRANSACTION_SCHEMA)
    t = p.select("request_id", "ingested_at", F.posexplode_outer("doc.transactions").alias("pos", "t"))
    t = t.where(F.col("t").isNotNull())
    return t.select(
        "request_id", "ingested_at", "pos",
        _int("t.id", "bigint").alias("transaction_id"),
        _int("t.person.id", "bigint").alias("player_id"),
        F.col("t.person.fullName").alias("player_name"),
        _int("t.fromTeam.id").alias("from_team_id"),
        _int("t.toTeam.id").alias("to_team_id"),
        _date("t.date").alias("txn_date"),
        _date("t.effectiveDate").alias("effective_date"),
        _date("t.resolutionDate").alias("resolution_date"),
        F.col("t.typeCode").alias("type_code"),
        F.col("t.typeDesc").alias("type_desc"),
        F.col("t.description").alias("description"),
    )


# ---------------------------------------------------------------------- people

def person_columns(p: str) -> list[Column]:
    """Typed biography columns from a person struct at path ``p``."""
    code = F.col(f"{p}.primaryPosition.code")
    return [
        _int(f"{p}.id", "bigint").alias("player_id"),
        F.col(f"{p}.fullName").alias("full_name"),
        F.col(f"{p}.firstName").alias("first_name"),
        F.col(f"{p}.lastName").alias("last_name"),
        F.col(f"{p}.batSide.code").alias("bats"),
        F.col(f"{p}.pitchHand.code").alias("throws"),
        _date(f"{p}.birthDate").alias("birth_date"),
        F.col(f"{p}.height").alias("height"),
        _int(f"{p}.weight").alias("weight"),
        _int(f"{p}.currentAge").alias("current_age"),
        try_cast(code, "int").alias("position_code"),
        F.col(f"{p}.primaryPosition.abbreviation").alias("primary_position"),
        _int(f"{p}.draftYear").alias("draft_year"),
        _date(f"{p}.mlbDebutDate").alias("mlb_debut_date"),
        _int(f"{p}.currentTeam.id").alias("current_team_id"),
        F.col(f"{p}.currentTeam.name").alias("current_team_name"),
        _int(f"{p}.currentTeam.parentOrgId").alias("current_parent_org_id"),
    ]


def people_rows(people_docs: DataFrame) -> DataFrame:
    p = parse_payload(people_docs, PEOPLE_SCHEMA)
    e = p.select("request_id", "ingested_at", F.posexplode_outer("doc.people").alias("pos", "pp"))
    e = e.where(F.col("pp").isNotNull())
    return e.select("request_id", "ingested_at", "pos", *person_columns("pp"))


def roster_entries(roster_docs: DataFrame) -> DataFrame:
    p = parse_payload(roster_docs, ROSTER_SCHEMA)
    e = p.select("request_id", "team_id", "season", "roster_type", "sport_id", "ingested_at",
                 F.posexplode_outer("doc.roster").alias("pos", "r")).where(F.col("r").isNotNull())
    return e.select(
        "request_id", F.col("team_id").alias("roster_team_id"), "season", "roster_type", "sport_id",
        "ingested_at", "pos", *person_columns("r.person"),
        F.col("r.position.abbreviation").alias("position"),
        F.col("r.status.code").alias("status_code"),
        F.col("r.status.description").alias("status_description"),
        F.col("r.jerseyNumber").alias("jersey_number"),
    )


# ----------------------------------------------------------------------- teams

def team_rows(team_docs: DataFrame) -> DataFrame:
    p = parse_payload(team_docs, TEAM_SCHEMA)
    e = p.select("season", F.col("sport_id").alias("request_sport_id"), "ingested_at",
                 F.posexplode_outer("doc.teams").alias("pos", "t")).where(F.col("t").isNotNull())
    return e.select(
        "season", "request_sport_id", "ingested_at", "pos",
        _int("t.id").alias("team_id"),
        F.col("t.name").alias("team_name"),
        F.col("t.abbreviation").alias("abbreviation"),
        F.col("t.locationName").alias("location_name"),
        _int("t.league.id").alias("league_id"),
        _int("t.division.id").alias("division_id"),
        _int("t.venue.id").alias("venue_id"),
        F.col("t.venue.name").alias("venue_name"),
        F.coalesce(_int("t.sport.id"), F.col("request_sport_id")).alias("sport_id"),
        F.coalesce(_int("t.parentOrgId"), _int("t.parentOrg.id")).alias("parent_org_id"),
        F.coalesce(F.col("t.parentOrgName"), F.col("t.parentOrg.name")).alias("parent_org_name"),
    )


# ------------------------------------------------------------------------ live
