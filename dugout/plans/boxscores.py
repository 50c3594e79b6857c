"""Boxscore landing, raw and staged batting and pitching lines, and info-entry jobs.

Landing keeps the first parseable response per game (earliest ``ingested_at``,
then ``load_id``); later refetches never replace it.  The choice is one
``row_number`` window partitioned by ``game_pk`` (a game has only a few loads),
after which players, info entries and statistics are exploded from the chosen
documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.numeric import try_cast

from dugout.functions.numeric import (bool_flag, lenient_double, lenient_int,
                                      strip_placeholders)
from dugout.operators.dedup import dedup_by_key
from dugout.sources.documents import (boxscore_info, boxscore_players, info_value,
                                      parsed_boxscores)

# Batting statistic keys of the feed, by staged column name.
BATTING_KEYS = {
    "at_bats": "atBats", "runs": "runs", "hits": "hits", "doubles": "doubles",
    "triples": "triples", "home_runs": "homeRuns", "rbi": "rbi", "walks": "baseOnBalls",
    "intentional_walks": "intentionalWalks", "strikeouts": "strikeOuts",
    "hit_by_pitch": "hitByPitch", "stolen_bases": "stolenBases",
    "caught_stealing": "caughtStealing", "sac_flies": "sacFlies", "sac_bunts": "sacBunts",
    "left_on_base": "leftOnBase",
}
BATTING_RATE_KEYS = {"avg": "avg", "stolen_base_pct": "stolenBasePercentage"}

# Pitching statistic keys of the feed, by staged column name.
PITCHING_INT_KEYS = {
    "hits": "hits", "runs": "runs", "earned_runs": "earnedRuns", "walks": "baseOnBalls",
    "strikeouts": "strikeOuts", "home_runs": "homeRuns", "pitches": "numberOfPitches",
    "batters_faced": "battersFaced", "outs": "outs", "wins": "wins", "losses": "losses",
    "saves": "saves", "blown_saves": "blownSaves", "holds": "holds",
    "hit_batsmen": "hitBatsmen", "pickoffs": "pickoffs", "save_opportunities": "saveOpportunities",
    "balks": "balks", "wild_pitches": "wildPitches", "strikes": "strikes", "balls": "balls",
    "inherited_runners": "inheritedRunners", "inherited_runners_scored": "inheritedRunnersScored",
}
PITCHING_FLAG_KEYS = {"started": "gamesStarted", "complete_game": "completeGames",
                      "shutout": "shutouts", "finished": "gamesFinished"}
PITCHING_RATE_KEYS = {"innings_pitched": "inningsPitched", "era": "era", "whip": "whip", "strike_pct": "strikePercentage"}

BOXSCORE_BATTING_COLUMNS = [
    "game_pk", "team_id", "player_id", "player_name", "position", "side", "at_bats", "runs",
    "hits", "doubles", "triples", "home_runs", "rbi", "walks", "strikeouts", "hit_by_pitch",
    "stolen_bases", "errors", "avg",
]
STAGED_PITCHING_COLUMNS = [
    "game_pk", "team_id", "player_id", "player_name", "innings_pitched", "hits", "runs",
    "earned_runs", "walks", "strikeouts", "home_runs", "pitches", "batters_faced", "outs", "wins",
    "losses", "saves", "blown_saves", "holds", "hit_batsmen", "pickoffs", "started",
    "complete_game", "shutout", "era", "whip", "strike_pct",
]


def first_boxscores(boxscore_docs: DataFrame) -> DataFrame:
    """The first parseable response per game, with its parsed document.

    Parseable responses sort first within the game.  Parsed documents take many times the memory of their text, so
    the responses are sorted as text, and those that are chosen are parsed again."""
    p = parsed_boxscores(boxscore_docs).select(*boxscore_docs.columns, F.col("is_malformed").alias("_malformed"))
    w = Window.partitionBy("game_pk").orderBy(F.col("_malformed").asc(), "ingested_at", "load_id")
    first = p.withColumn("_rn", F.row_number().over(w))
    return parsed_boxscores(first.where((F.col("_rn") == 1) & ~F.col("_malformed")).drop("_rn", "_malformed"))


def _stat(m: str, key: str) -> F.Column:
    return F.col(m).getItem(key)


def raw_batting_lines(players: DataFrame) -> DataFrame:
    """Raw batting lines: players whose batting object is non-empty; stats as text."""
    b = players.where(F.size("batting") > 0)
    return b.select(
        "load_id", "game_pk", "ingested_at", "source", "side", "team_id", "team_name",
        "player_key", "player_id", "full_name", "position", "batting_order_text",
        *[_stat("batting", k).alias(f"{c}_text") for c, k in {**BATTING_KEYS, **BATTING_RATE_KEYS}.items()],
        _stat("fielding", "errors").alias("errors_text"),
    )


def raw_pitching_lines(players: DataFrame) -> DataFrame:
    """Raw pitching lines: players whose pitching object is non-empty; stats as text."""
    p = players.where(F.size("pitching") > 0)
    keys = {**PITCHING_INT_KEYS, **PITCHING_FLAG_KEYS, **PITCHING_RATE_KEYS}
    return p.select(
        "load_id", "game_pk", "ingested_at", "source", "side", "team_id", "team_name",
        "player_key", "player_id", "full_name", "position",
        *[_stat("pitching", k).alias(f"{c}_text") for c, k in keys.items()],
    )


_LINE_KEY = ["game_pk", "team_id", "player_id"]


def _latest_lines(lines: DataFrame, values: list[Column]) -> DataFrame:
    """``values`` of the latest raw row per game, team and player.

    They are typed before the rows are sorted for this, as numbers take less memory than the feed's texts."""
    order = ["ingested_at", "load_id", "side", "player_key"]
    typed = lines.where(F.col("player_id").isNotNull()).select(
        *_LINE_KEY, F.struct(*order).alias("_order"), *values)
    latest = dedup_by_key(typed, _LINE_KEY, ["_order"], keep="last")
    return latest.drop("_order")


def stage_batting(raw_batting: DataFrame) -> DataFrame:
    """Typed batting lines, one per (game_pk, team_id, player_id); the latest raw row wins."""
    return _latest_lines(raw_batting, [
        F.lower(F.trim("full_name")).alias("player_name"),
        F.lower(F.trim("position")).alias("position"),
        F.col("side"), F.col("team_name"), F.col("batting_order_text"),
        *[lenient_int(f"{c}_text").alias(c) for c in BATTING_KEYS],
        lenient_int("errors_text").alias("errors"),
        lenient_double("avg_text").alias("avg"),
        lenient_double("stolen_base_pct_text").alias("stolen_base_pct"),
    ])


def stage_pitching(raw_pitching: DataFrame) -> DataFrame:
    """Typed pitching lines, one per (game_pk, team_id, player_id); the latest raw row wins.

    Innings keep the feed's notation read as a decimal (``5.2`` is 5.2); 0/1
    flags become booleans; era and whip are rounded to 2 places, strike
    percentage to 3; names are cut to 50 characters with case kept."""
    return _latest_lines(raw_pitching, [
        F.substring(F.col("full_name"), 1, 50).alias("player_name"),
        lenient_double("innings_pitched_text").alias("innings_pitched"),
        *[lenient_int(f"{c}_text").alias(c) for c in PITCHING_INT_KEYS],
        *[bool_flag(strip_placeholders(f"{c}_text")).alias(c) for c in PITCHING_FLAG_KEYS],
        F.round(lenient_double("era_text"), 2).alias("era"),
        F.round(lenient_double("whip_text"), 2).alias("whip"),
        F.round(lenient_double("strike_pct_text"), 3).alias("strike_pct"),
        F.col("side"), F.col("team_name"), F.col("position"),
    ])


def boxscore_batting(boxscore_docs: DataFrame) -> DataFrame:
    """Staged batting lines from the first response per game."""
    return stage_batting(raw_batting_lines(boxscore_players(first_boxscores(boxscore_docs))))


def boxscore_pitching(boxscore_docs: DataFrame) -> DataFrame:
    """Staged pitching lines from the first response per game."""
    return stage_pitching(raw_pitching_lines(boxscore_players(first_boxscores(boxscore_docs))))


def major_only(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Lines of major-league games (games of sport group 1 in the game dimension)."""
    return lines.join(games.where(F.col("sport_group") == 1).select("game_pk"), "game_pk", "left_semi")


# ----------------------------------------------------------------- info jobs

def weather(first_docs: DataFrame) -> DataFrame:
    """Temperature, condition, dome flag and wind for games with both entries."""
    info = boxscore_info(first_docs)
    w = info.select("game_pk", info_value("info", "Weather").alias("wx"),
                    info_value("info", "Wind").alias("wind"))
    w = w.where(F.col("wx").isNotNull() & F.col("wind").isNotNull())
    condition = F.regexp_replace(F.trim(F.regexp_extract("wx", r"^[^,]*,(.*)$", 1)), r"\.+$", "")
    direction = F.regexp_replace(F.trim(F.regexp_extract("wind", r"^[^,]*,(.*)$", 1)), r"\.+$", "")
    speed = try_cast(F.nullif(F.regexp_extract("wind", r"^\s*(-?\d+)", 1), F.lit("")), "int")
    return w.select(
        "game_pk",
        try_cast(F.nullif(F.regexp_extract("wx", r"^\s*(-?\d+)", 1), F.lit("")), "int").alias("temperature"),
        F.nullif(condition, F.lit("")).alias("condition"),
        condition.isin("Dome", "Roof Closed").alias("is_dome"),
        speed.alias("wind_speed"),
        F.nullif(direction, F.lit("")).alias("wind_direction"),
        F.when(direction.startswith("In"), "in")
        .when(direction.startswith("Out"), "out")
        .when(direction.isin("None", "Calm") | (speed == 0), "none")
        .otherwise("cross").alias("wind_category"),
    )


def umpires(first_docs: DataFrame) -> DataFrame:
    """Home-plate umpire: the text between ``HP: `` and the next period."""
    info = boxscore_info(first_docs)
    u = info.select("game_pk", info_value("info", "Umpires").alias("ump")).where(F.col("ump").isNotNull())
    return u.select("game_pk", F.nullif(F.regexp_extract("ump", r"HP: ([^.]*)", 1), F.lit(""))
                    .alias("hp_umpire"))


def venue_names(first_docs: DataFrame, games: DataFrame) -> DataFrame:
    """Venue name per venue from a game of the venue's latest season with type
    other than E (latest game date, then game), trailing periods removed."""
    info = boxscore_info(first_docs).select("game_pk", info_value("info", "Venue").alias("venue"))
    g = games.where(F.coalesce(F.col("game_type") != "E", F.lit(True)) & F.col("venue_id").isNotNull())
    j = g.join(info, "game_pk").where(F.col("venue").isNotNull())
    pick = j.groupBy("venue_id").agg(
        F.max_by("venue", F.struct("season", "game_date", "game_pk")).alias("venue"))
    return pick.select("venue_id", F.regexp_replace("venue", r"\.+$", "").alias("venue_name"))


def lineups(first_docs: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Lineup slots: players with a positive batting order and a batting key.

    Slot is order div 100; a starter has remainder 0.  Per (game, player) the
    lowest remainder, then the lowest order, wins.  Games already present in
    ``existing`` are skipped."""
    pl = boxscore_players(first_docs).where(F.col("batting").isNotNull())
    order = lenient_int("batting_order_text")
    pl = pl.withColumn("batting_order", order).where(F.col("batting_order") > 0)
    pl = pl.where(F.col("player_id").isNotNull())
    pl = pl.select("game_pk", "player_id", "team_id", "batting_order",
                   (F.col("batting_order") / 100).cast("int").alias("slot"),
                   (F.col("batting_order") % 100).alias("_rem"),
                   F.col("position"))
    best = dedup_by_key(pl, ["game_pk", "player_id"], ["_rem", "batting_order", "team_id"], keep="first")
    out = best.select("game_pk", "player_id", "team_id", "batting_order", "slot",
                      (F.col("_rem") == 0).alias("is_starter"), "position")
    if existing is not None:
        out = out.join(existing.select("game_pk").distinct(), "game_pk", "left_anti")
    return out


# ------------------------------------------------------- DuckDB statements

def _lenient_int_sql(text: str, type_name: str = "INTEGER") -> str:
    d = f"try_cast(trim({text}) AS DOUBLE)"
    return f"(CASE WHEN {d} = floor({d}) THEN try_cast({d} AS {type_name}) END)"


_BATTING_SQL_COLUMNS = ", ".join(
    f"{_lenient_int_sql(f'''json_extract_string(p, '$.stats.batting.{key}')''')} AS {col}"
    for col, key in [("at_bats", "atBats"), ("runs", "runs"), ("hits", "hits"), ("doubles", "doubles"),
                     ("triples", "triples"), ("home_runs", "homeRuns"), ("rbi", "rbi"),
                     ("walks", "baseOnBalls"), ("strikeouts", "strikeOuts"), ("hit_by_pitch", "hitByPitch"),
                     ("stolen_bases", "stolenBases"), ("caught_stealing", "caughtStealing"),
                     ("sac_flies", "sacFlies"), ("left_on_base", "leftOnBase")])

# DuckDB statement of the staged batting lines over the landed
# ``boxscore_docs`` table, written independently of the plan above; tests
# compare the two.
BATTING_LINES_SQL = f"""
WITH docs AS (
    SELECT load_id, game_pk, ingested_at, payload,
           row_number() OVER (PARTITION BY game_pk ORDER BY ingested_at, load_id) AS rn
    FROM boxscore_docs WHERE json_valid(payload)
), sides AS (
    SELECT game_pk, 'away' AS side, json_extract(payload, '$.teams.away') AS t FROM docs WHERE rn = 1
    UNION ALL
    SELECT game_pk, 'home', json_extract(payload, '$.teams.home') FROM docs WHERE rn = 1
), players AS (
    SELECT game_pk, side, {_lenient_int_sql("json_extract_string(t, '$.team.id')")} AS team_id,
           unnest(json_keys(json_extract(t, '$.players'))) AS player_key, t
    FROM sides WHERE json_extract(t, '$.players') IS NOT NULL
), entries AS (
    SELECT game_pk, side, team_id, player_key,
           json_extract(t, '$.players."' || player_key || '"') AS p
    FROM players
), lines AS (
    SELECT game_pk, team_id,
           {_lenient_int_sql("json_extract_string(p, '$.person.id')", "BIGINT")} AS player_id,
           lower(trim(json_extract_string(p, '$.person.fullName'))) AS player_name,
           lower(trim(json_extract_string(p, '$.position.abbreviation'))) AS position,
           side, player_key,
           {_BATTING_SQL_COLUMNS},
           {_lenient_int_sql("json_extract_string(p, '$.stats.fielding.errors')")} AS errors,
           CASE WHEN isnan(try_cast(trim(json_extract_string(p, '$.stats.batting.avg')) AS DOUBLE)) THEN NULL
                ELSE try_cast(trim(json_extract_string(p, '$.stats.batting.avg')) AS DOUBLE) END AS avg
    FROM entries
    WHERE json_type(json_extract(p, '$.stats.batting')) = 'OBJECT'
      AND len(json_keys(json_extract(p, '$.stats.batting'))) > 0
)
SELECT * EXCLUDE (rn, player_key)
FROM (SELECT *, row_number() OVER (PARTITION BY game_pk, team_id, player_id
                                   ORDER BY side DESC, player_key DESC) AS rn
      FROM lines WHERE player_id IS NOT NULL)
WHERE rn = 1
"""

BOXSCORE_BATTING_SQL = f"""
SELECT game_pk, team_id, player_id, player_name, position, side, at_bats, runs, hits, doubles, triples,
       home_runs, rbi, walks, strikeouts, hit_by_pitch, stolen_bases, errors, avg
FROM ({BATTING_LINES_SQL})
"""


def _lenient_double_sql(text: str) -> str:
    d = f"try_cast(trim({text}) AS DOUBLE)"
    return f"(CASE WHEN isnan({d}) THEN NULL ELSE {d} END)"


def _flag_sql(text: str) -> str:
    t = f"trim({text})"
    return f"(CASE WHEN {t} IN ('1', '1.0') THEN true WHEN {t} IN ('0', '0.0') THEN false END)"


_PITCHING_SQL_INTS = [("hits", "hits"), ("runs", "runs"), ("earned_runs", "earnedRuns"),
                      ("walks", "baseOnBalls"), ("strikeouts", "strikeOuts"), ("home_runs", "homeRuns"),
                      ("pitches", "numberOfPitches"), ("batters_faced", "battersFaced"), ("outs", "outs"),
                      ("wins", "wins"), ("losses", "losses"), ("saves", "saves"),
                      ("blown_saves", "blownSaves"), ("holds", "holds"), ("hit_batsmen", "hitBatsmen"),
                      ("pickoffs", "pickoffs")]

def _pitching_stat_sql(key: str) -> str:
    return f"json_extract_string(p, '$.stats.pitching.{key}')"


def _staged_pitching_sql() -> str:
    from dugout.plans.schedule import MAJOR_GAMES_SQL

    ints = ", ".join(f"{_lenient_int_sql(_pitching_stat_sql(k))} AS {c}" for c, k in _PITCHING_SQL_INTS)
    flags = ", ".join(f"{_flag_sql(_pitching_stat_sql(k))} AS {c}" for c, k in
                      [("started", "gamesStarted"), ("complete_game", "completeGames"), ("shutout", "shutouts")])
    return f"""
WITH docs AS (
    SELECT load_id, game_pk, ingested_at, payload,
           row_number() OVER (PARTITION BY game_pk ORDER BY ingested_at, load_id) AS rn
    FROM boxscore_docs WHERE json_valid(payload)
), sides AS (
    SELECT game_pk, 'away' AS side, json_extract(payload, '$.teams.away') AS t FROM docs WHERE rn = 1
    UNION ALL
    SELECT game_pk, 'home', json_extract(payload, '$.teams.home') FROM docs WHERE rn = 1
), players AS (
    SELECT game_pk, side, {_lenient_int_sql("json_extract_string(t, '$.team.id')")} AS team_id,
           unnest(json_keys(json_extract(t, '$.players'))) AS player_key, t
    FROM sides WHERE json_extract(t, '$.players') IS NOT NULL
), entries AS (
    SELECT game_pk, side, team_id, player_key, json_extract(t, '$.players."' || player_key || '"') AS p
    FROM players
), lines AS (
    SELECT game_pk, team_id,
           {_lenient_int_sql("json_extract_string(p, '$.person.id')", "BIGINT")} AS player_id,
           substr(json_extract_string(p, '$.person.fullName'), 1, 50) AS player_name,
           {_lenient_double_sql(_pitching_stat_sql('inningsPitched'))} AS innings_pitched,
           {ints}, {flags},
           round({_lenient_double_sql(_pitching_stat_sql('era'))}, 2) AS era,
           round({_lenient_double_sql(_pitching_stat_sql('whip'))}, 2) AS whip,
           round({_lenient_double_sql(_pitching_stat_sql('strikePercentage'))}, 3) AS strike_pct,
           side, player_key
    FROM entries
    WHERE json_type(json_extract(p, '$.stats.pitching')) = 'OBJECT'
      AND len(json_keys(json_extract(p, '$.stats.pitching'))) > 0
)
SELECT l.* EXCLUDE (side, player_key, rn)
FROM (SELECT *, row_number() OVER (PARTITION BY game_pk, team_id, player_id
                                   ORDER BY side DESC, player_key DESC) AS rn
      FROM lines WHERE player_id IS NOT NULL) l
WHERE rn = 1 AND game_pk IN (SELECT game_pk FROM ({MAJOR_GAMES_SQL}))
"""


# DuckDB statement of the staged major-league pitching lines over the landed
# ``boxscore_docs`` and ``schedule_docs`` tables; tests compare it with the plan.
STAGED_PITCHING_SQL = _staged_pitching_sql()


_FIRST_DOCS_SQL = """
SELECT game_pk, payload FROM (
    SELECT load_id, game_pk, ingested_at, payload,
           row_number() OVER (PARTITION BY game_pk ORDER BY ingested_at, load_id) AS rn
    FROM boxscore_docs WHERE json_valid(payload)) WHERE rn = 1
"""


def _info_sql(label: str) -> str:
    return (f"json_extract_string(list_filter(json_extract(payload, '$.info[*]'), "
            f"lambda e: json_extract_string(e, '$.label') = '{label}')[1], '$.value')")


# DuckDB statements of the info-entry jobs over the landed ``boxscore_docs``
# table; tests compare them with the plans above.
WEATHER_SQL = f"""
WITH info AS (SELECT game_pk, {_info_sql('Weather')} AS wx, {_info_sql('Wind')} AS wind FROM ({_FIRST_DOCS_SQL})),
parts AS (
    SELECT game_pk, wx, wind,
           regexp_replace(trim(regexp_extract(wx, '^[^,]*,(.*)$', 1)), '\\.+$', '') AS condition_text,
           regexp_replace(trim(regexp_extract(wind, '^[^,]*,(.*)$', 1)), '\\.+$', '') AS direction_text,
           try_cast(nullif(regexp_extract(wind, '^\\s*(-?\\d+)', 1), '') AS INTEGER) AS wind_speed
    FROM info WHERE wx IS NOT NULL AND wind IS NOT NULL
)
SELECT game_pk, try_cast(nullif(regexp_extract(wx, '^\\s*(-?\\d+)', 1), '') AS INTEGER) AS temperature,
       nullif(condition_text, '') AS condition, condition_text IN ('Dome', 'Roof Closed') AS is_dome,
       wind_speed, nullif(direction_text, '') AS wind_direction,
       CASE WHEN starts_with(direction_text, 'In') THEN 'in'
            WHEN starts_with(direction_text, 'Out') THEN 'out'
            WHEN direction_text IN ('None', 'Calm') OR wind_speed = 0 THEN 'none'
            ELSE 'cross' END AS wind_category
FROM parts
"""

UMPIRES_SQL = f"""
SELECT game_pk, nullif(regexp_extract(ump, 'HP: ([^.]*)', 1), '') AS hp_umpire
FROM (SELECT game_pk, {_info_sql('Umpires')} AS ump FROM ({_FIRST_DOCS_SQL})) WHERE ump IS NOT NULL
"""

LINEUPS_SQL = f"""
WITH sides AS (
    SELECT game_pk, json_extract(payload, '$.teams.away') AS t FROM ({_FIRST_DOCS_SQL})
    UNION ALL
    SELECT game_pk, json_extract(payload, '$.teams.home') FROM ({_FIRST_DOCS_SQL})
), players AS (
    SELECT game_pk, {_lenient_int_sql("json_extract_string(t, '$.team.id')")} AS team_id,
           unnest(json_keys(json_extract(t, '$.players'))) AS player_key, t
    FROM sides WHERE json_extract(t, '$.players') IS NOT NULL
), entries AS (
    SELECT game_pk, team_id, json_extract(t, '$.players."' || player_key || '"') AS p FROM players
), slots AS (
    SELECT game_pk, {_lenient_int_sql("json_extract_string(p, '$.person.id')", "BIGINT")} AS player_id, team_id,
           {_lenient_int_sql("json_extract_string(p, '$.battingOrder')")} AS batting_order,
           json_extract_string(p, '$.position.abbreviation') AS position
    FROM entries WHERE json_type(json_extract(p, '$.stats.batting')) = 'OBJECT'
)
SELECT game_pk, player_id, team_id, batting_order, (batting_order // 100)::INT AS slot,
       batting_order % 100 = 0 AS is_starter, position
FROM (SELECT *, row_number() OVER (PARTITION BY game_pk, player_id
                                   ORDER BY batting_order % 100, batting_order, team_id) AS rn
      FROM slots WHERE batting_order > 0 AND player_id IS NOT NULL)
WHERE rn = 1
"""
