"""Teams, minor-league affiliates, minor-league game logs and player-games."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.numeric import bool_flag, lenient_double, lenient_int, strip_placeholders
from dugout.operators.dedup import dedup_by_key
from dugout.plans.schedule import LEVEL_BY_SPORT_ID, level_of, milb_final_games
from dugout.sources.documents import team_rows

# League ids of the two major leagues and their short names.
LEAGUE_NAMES = {103: "AL", 104: "NL"}
MAJOR_SPORT_ID = 1


def milb_team_orgs(team_docs: DataFrame) -> DataFrame:
    """Minor-league team to parent org and level, per season."""
    t = team_rows(team_docs).where(F.col("sport_id").isin(*LEVEL_BY_SPORT_ID))
    t = dedup_by_key(t, ["season", "team_id"], ["ingested_at", "pos", "request_sport_id"], keep="first")
    return t.select("season", "team_id", "team_name", "sport_id", level_of("sport_id").alias("level"),
                    "parent_org_id", "parent_org_name")


def team_dim(team_docs: DataFrame) -> DataFrame:
    """Major-league clubs (leagues 103 and 104) of the latest season present."""
    t = team_rows(team_docs).where(F.col("request_sport_id") == MAJOR_SPORT_ID)
    latest = t.agg(F.max("season").alias("season"))
    t = t.join(latest, "season").where(F.col("league_id").isin(*LEAGUE_NAMES))
    t = dedup_by_key(t, ["team_id"], ["ingested_at", "pos"], keep="first")
    league = F.when(F.col("league_id") == 103, LEAGUE_NAMES[103]).when(F.col("league_id") == 104, LEAGUE_NAMES[104])
    return t.select("team_id", "team_name", "abbreviation", league.alias("league"), "division_id",
                    "venue_id", "venue_name", "location_name")


def _milb_players(box_players: DataFrame, schedule_docs: DataFrame, affiliates: DataFrame):
    """Boxscore player entries of final minor-league games with level and parent org."""
    games = milb_final_games(schedule_docs)
    players = box_players.where(F.col("player_id").isNotNull())
    orgs = affiliates.select("season", "team_id", "parent_org_id")
    p = players.join(games.select("game_pk", "game_date", "season", "sport_id", "level"), "game_pk")
    return p.join(orgs, ["season", "team_id"], "left")


def milb_batting_logs(box_players: DataFrame, schedule_docs: DataFrame, affiliates: DataFrame) -> DataFrame:
    """Typed minor-league batting logs of final games; first write per key wins.

    ``box_players`` are the player entries of the first boxscore per game
    (:func:`dugout.sources.documents.boxscore_players`); ``affiliates`` is
    :func:`milb_team_orgs`."""
    p = _milb_players(box_players, schedule_docs, affiliates).where(F.size("batting") > 0)
    stats = {"at_bats": "atBats", "hits": "hits", "doubles": "doubles", "triples": "triples",
             "home_runs": "homeRuns", "walks": "baseOnBalls", "strikeouts": "strikeOuts",
             "stolen_bases": "stolenBases", "hit_by_pitch": "hitByPitch", "sac_flies": "sacFlies",
             "runs": "runs", "rbi": "rbi"}
    rows = p.select("game_pk", "player_id", "team_id", "game_date", "season", "sport_id", "level",
                    "parent_org_id", "full_name", "position", "ingested_at", "side", "player_key",
                    *[lenient_int(F.col("batting").getItem(k)).alias(c) for c, k in stats.items()])
    return dedup_by_key(rows, ["game_pk", "player_id", "team_id"], ["ingested_at", "side", "player_key"],
                        keep="first")


def milb_pitching_logs(box_players: DataFrame, schedule_docs: DataFrame, affiliates: DataFrame) -> DataFrame:
    """Typed minor-league pitching logs with four 0/1 flags as booleans."""
    p = _milb_players(box_players, schedule_docs, affiliates).where(F.size("pitching") > 0)
    ints = {"hits": "hits", "runs": "runs", "earned_runs": "earnedRuns", "walks": "baseOnBalls",
            "strikeouts": "strikeOuts", "home_runs": "homeRuns", "batters_faced": "battersFaced",
            "pitches": "numberOfPitches"}
    flags = {"started": "gamesStarted", "complete_game": "completeGames", "shutout": "shutouts",
             "finished": "gamesFinished"}
    rows = p.select("game_pk", "player_id", "team_id", "game_date", "season", "sport_id", "level",
                    "parent_org_id", "full_name", "ingested_at", "side", "player_key",
                    lenient_double(F.col("pitching").getItem("inningsPitched")).alias("innings_pitched"),
                    *[lenient_int(F.col("pitching").getItem(k)).alias(c) for c, k in ints.items()],
                    *[bool_flag(strip_placeholders(F.col("pitching").getItem(k))).alias(c)
                      for c, k in flags.items()])
    return dedup_by_key(rows, ["game_pk", "player_id", "team_id"], ["ingested_at", "side", "player_key"],
                        keep="first")


def player_game_milb(bat_logs: DataFrame, pit_logs: DataFrame) -> DataFrame:
    """One minor-league log per player, game and role: statistics summed across
    teams, each team/level/org column its own maximum, started if any row is."""
    keys = ["player_id", "game_pk"]
    common = [F.max("game_date").alias("game_date"), F.max("season").alias("season"),
              F.max("team_id").alias("team_id"), F.max("sport_id").alias("sport_id"),
              F.max("level").alias("level"), F.max("parent_org_id").alias("parent_org_id")]
    b = bat_logs.groupBy(*keys).agg(
        *common,
        *[F.sum(c).cast("bigint").alias(a) for c, a in [
            ("at_bats", "ab"), ("hits", "hits"), ("home_runs", "home_runs"), ("walks", "walks"),
            ("strikeouts", "strikeouts"), ("stolen_bases", "stolen_bases"),
            ("hit_by_pitch", "hbp"), ("sac_flies", "sf"), ("doubles", "doubles"),
            ("triples", "triples")]]).withColumn("role", F.lit("batter"))
    p = pit_logs.groupBy(*keys).agg(
        *common,
        F.sum("innings_pitched").alias("innings_pitched"),
        F.sum("earned_runs").cast("bigint").alias("earned_runs"),
        F.sum("hits").cast("bigint").alias("hits"),
        F.sum("walks").cast("bigint").alias("walks"),
        F.sum("strikeouts").cast("bigint").alias("strikeouts"),
        F.sum("home_runs").cast("bigint").alias("home_runs"),
        F.bool_or("started").alias("started")).withColumn("role", F.lit("pitcher"))
    return b.unionByName(p, allowMissingColumns=True)


PLAYER_GAME_MILB_COLUMNS = (
    "player_id bigint, game_pk bigint, role string, game_date date, season int, team_id int, "
    "sport_id int, parent_org_id int, ab bigint, hits bigint, home_runs bigint, walks bigint, "
    "strikeouts bigint, stolen_bases bigint, innings_pitched double, earned_runs bigint, started boolean")


# ------------------------------------------------------- DuckDB statements

def _int_sql(text: str, type_name: str = "INTEGER") -> str:
    d = f"try_cast(trim({text}) AS DOUBLE)"
    return f"(CASE WHEN {d} = floor({d}) THEN try_cast({d} AS {type_name}) END)"


def _t(path: str) -> str:
    return f"json_extract_string(t, '{path}')"


_TEAM_ROWS_SQL = f"""
WITH rows AS (
    SELECT season, sport_id AS request_sport_id, ingested_at,
           unnest(json_extract(payload, '$.teams[*]')) AS t,
           generate_subscripts(json_extract(payload, '$.teams[*]'), 1) AS pos
    FROM team_docs WHERE json_valid(payload)
)
SELECT season, request_sport_id, ingested_at, pos, {_int_sql(_t('$.id'))} AS team_id,
       {_t('$.name')} AS team_name, {_t('$.abbreviation')} AS abbreviation,
       {_t('$.locationName')} AS location_name, {_int_sql(_t('$.league.id'))} AS league_id,
       {_int_sql(_t('$.division.id'))} AS division_id, {_int_sql(_t('$.venue.id'))} AS venue_id,
       {_t('$.venue.name')} AS venue_name,
       coalesce({_int_sql(_t('$.sport.id'))}, request_sport_id) AS sport_id,
       coalesce({_int_sql(_t('$.parentOrgId'))}, {_int_sql(_t('$.parentOrg.id'))}) AS parent_org_id,
       coalesce({_t('$.parentOrgName')}, {_t('$.parentOrg.name')}) AS parent_org_name
FROM rows
"""

# DuckDB statements of the affiliate map and the major-league team dimension
# over the landed ``team_docs`` table; tests compare them with the plans.
MILB_TEAM_ORGS_SQL = f"""
SELECT season, team_id, team_name, sport_id,
       CASE sport_id WHEN 11 THEN 'AAA' WHEN 12 THEN 'AA' WHEN 13 THEN 'A+' WHEN 14 THEN 'A'
                     WHEN 16 THEN 'ROK' END AS level,
       parent_org_id, parent_org_name
FROM (SELECT *, row_number() OVER (PARTITION BY season, team_id
                                   ORDER BY ingested_at, pos, request_sport_id) AS rn
      FROM ({_TEAM_ROWS_SQL}) WHERE sport_id IN (11, 12, 13, 14, 16))
WHERE rn = 1
"""

TEAM_DIM_SQL = f"""
WITH major AS (SELECT * FROM ({_TEAM_ROWS_SQL}) WHERE request_sport_id = 1)
SELECT team_id, team_name, abbreviation, CASE league_id WHEN 103 THEN 'AL' WHEN 104 THEN 'NL' END AS league,
       division_id, venue_id, venue_name, location_name
FROM (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY ingested_at, pos) AS rn
      FROM major WHERE season = (SELECT max(season) FROM major) AND league_id IN (103, 104))
WHERE rn = 1
"""


def _milb_logs_sql(kind: str, stats: str, out_columns: str) -> str:
    """Minor-league logs of final games from the players' ``stats.<kind>`` objects."""
    from dugout.plans.schedule import GAMES_SQL
    player_id = _int_sql("json_extract_string(p, '$.person.id')", "BIGINT")
    return f"""
WITH docs AS (
    SELECT game_pk, payload FROM (
        SELECT game_pk, payload, row_number() OVER (PARTITION BY game_pk ORDER BY ingested_at, load_id) AS rn
        FROM boxscore_docs WHERE json_valid(payload)) WHERE rn = 1
), sides AS (
    SELECT game_pk, 'away' AS side, json_extract(payload, '$.teams.away') AS t FROM docs
    UNION ALL
    SELECT game_pk, 'home', json_extract(payload, '$.teams.home') FROM docs
), players AS (
    SELECT game_pk, side, {_int_sql("json_extract_string(t, '$.team.id')")} AS team_id,
           unnest(json_keys(json_extract(t, '$.players'))) AS player_key, t
    FROM sides WHERE json_extract(t, '$.players') IS NOT NULL
), entries AS (
    SELECT game_pk, side, team_id, player_key, json_extract(t, '$.players."' || player_key || '"') AS p
    FROM players
), lines AS (
    SELECT game_pk, {player_id} AS player_id, team_id, side, player_key, {stats}
    FROM entries
    WHERE json_type(json_extract(p, '$.stats.{kind}')) = 'OBJECT'
      AND len(json_keys(json_extract(p, '$.stats.{kind}'))) > 0
), games AS (
    SELECT game_pk, game_date, season, sport_id,
           CASE sport_id WHEN 11 THEN 'AAA' WHEN 12 THEN 'AA' WHEN 13 THEN 'A+' WHEN 14 THEN 'A'
                         WHEN 16 THEN 'ROK' END AS level
    FROM ({GAMES_SQL}) WHERE sport_group = 21 AND abstract_state = 'Final'
), orgs AS ({MILB_TEAM_ORGS_SQL})
SELECT {out_columns}
FROM (SELECT *, row_number() OVER (PARTITION BY game_pk, player_id, team_id ORDER BY side, player_key) AS rn
      FROM lines WHERE player_id IS NOT NULL) l
JOIN games g ON g.game_pk = l.game_pk
LEFT JOIN orgs o ON o.season = g.season AND o.team_id = l.team_id
WHERE l.rn = 1
"""


def _stat_sql(kind: str, key: str) -> str:
    return f"json_extract_string(p, '$.stats.{kind}.{key}')"


def _flag_sql(text: str) -> str:
    t = f"trim({text})"
    return f"(CASE WHEN {t} IN ('1', '1.0') THEN true WHEN {t} IN ('0', '0.0') THEN false END)"


# DuckDB statements of the minor-league batting and pitching logs over the
# landed ``boxscore_docs``, ``schedule_docs`` and ``team_docs`` tables.
MILB_BATTING_SQL = _milb_logs_sql(
    "batting",
    ", ".join(f"{_int_sql(_stat_sql('batting', k))} AS {c}" for c, k in [
        ("at_bats", "atBats"), ("hits", "hits"), ("doubles", "doubles"), ("triples", "triples"),
        ("home_runs", "homeRuns"), ("walks", "baseOnBalls"), ("strikeouts", "strikeOuts"),
        ("stolen_bases", "stolenBases")]),
    "l.game_pk, l.player_id, l.team_id, g.game_date, g.season, g.sport_id, g.level, o.parent_org_id, "
    "l.at_bats, l.hits, l.doubles, l.triples, l.home_runs, l.walks, l.strikeouts, l.stolen_bases")

_IP = _stat_sql("pitching", "inningsPitched")
MILB_PITCHING_SQL = _milb_logs_sql(
    "pitching",
    f"(CASE WHEN isnan(try_cast(trim({_IP}) AS DOUBLE)) THEN NULL ELSE try_cast(trim({_IP}) AS DOUBLE) END)"
    " AS innings_pitched, "
    + ", ".join(f"{_int_sql(_stat_sql('pitching', k))} AS {c}" for c, k in [
        ("hits", "hits"), ("runs", "runs"), ("earned_runs", "earnedRuns"), ("walks", "baseOnBalls"),
        ("strikeouts", "strikeOuts"), ("home_runs", "homeRuns"), ("batters_faced", "battersFaced"),
        ("pitches", "numberOfPitches")])
    + ", "
    + ", ".join(f"{_flag_sql(_stat_sql('pitching', k))} AS {c}" for c, k in [
        ("started", "gamesStarted"), ("complete_game", "completeGames"), ("shutout", "shutouts"),
        ("finished", "gamesFinished")]),
    "l.game_pk, l.player_id, l.team_id, g.game_date, g.season, g.level, o.parent_org_id, l.innings_pitched, "
    "l.hits, l.runs, l.earned_runs, l.walks, l.strikeouts, l.home_runs, l.batters_faced, l.pitches, "
    "l.started, l.complete_game, l.shutout, l.finished")

def _player_game_milb_sql() -> str:
    from dugout.plans.schedule import GAMES_SQL
    return f"""
WITH b AS ({MILB_BATTING_SQL}), p AS ({MILB_PITCHING_SQL}),
g AS (SELECT game_pk, sport_id FROM ({GAMES_SQL}))
SELECT player_id, game_pk, 'batter' AS role, max(game_date) AS game_date, max(season) AS season,
       max(team_id) AS team_id, max(sport_id) AS sport_id, max(parent_org_id) AS parent_org_id,
       sum(at_bats)::BIGINT AS ab, sum(hits)::BIGINT AS hits, sum(home_runs)::BIGINT AS home_runs,
       sum(walks)::BIGINT AS walks, sum(strikeouts)::BIGINT AS strikeouts,
       sum(stolen_bases)::BIGINT AS stolen_bases, NULL::DOUBLE AS innings_pitched,
       NULL::BIGINT AS earned_runs, NULL::BOOLEAN AS started
FROM b GROUP BY player_id, game_pk
UNION ALL
SELECT p.player_id, p.game_pk, 'pitcher', max(p.game_date), max(p.season), max(p.team_id), max(g.sport_id),
       max(p.parent_org_id), NULL, sum(p.hits)::BIGINT, sum(p.home_runs)::BIGINT, sum(p.walks)::BIGINT,
       sum(p.strikeouts)::BIGINT, NULL, sum(p.innings_pitched), sum(p.earned_runs)::BIGINT, bool_or(p.started)
FROM p LEFT JOIN g ON g.game_pk = p.game_pk
GROUP BY p.player_id, p.game_pk
"""


# DuckDB statement of the minor-league player-games.
PLAYER_GAME_MILB_SQL = _player_game_milb_sql()
