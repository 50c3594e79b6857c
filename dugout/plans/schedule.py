"""Game and schedule dimensions from landed schedule responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.operators.dedup import dedup_by_key
from dugout.sources.documents import schedule_games

MAJOR_SPORT_GROUP = 1
MINOR_SPORT_GROUP = 21
# Game types kept in the schedule dimension: regular season and postseason rounds.
SCHEDULE_GAME_TYPES = ("R", "F", "D", "L", "W")
# Minor-league level by sport id.
LEVEL_BY_SPORT_ID = {11: "AAA", 12: "AA", 13: "A+", 14: "A", 16: "ROK"}
LATEST_FETCH = ("ingested_at", "doc_id", "date_pos", "game_pos")


def level_of(sport_id) -> F.Column:
    c = F.col(sport_id) if isinstance(sport_id, str) else sport_id
    expr = None
    for sid, name in LEVEL_BY_SPORT_ID.items():
        expr = F.when(c == sid, name) if expr is None else expr.when(c == sid, name)
    return expr


def _nan_text(c: str) -> F.Column:
    return F.when(F.col(c) != "NaN", F.col(c))


def latest_schedule_games(schedule_docs: DataFrame) -> DataFrame:
    """Every scheduled game once, from its latest fetch."""
    return dedup_by_key(schedule_games(schedule_docs), ["game_pk"], LATEST_FETCH, keep="last")


def dim_game(schedule_docs: DataFrame) -> DataFrame:
    """Game dimension over major and minor games, no game-type filter.

    Besides the typed public columns it carries the status, sport and venue
    name used by later joins."""
    g = latest_schedule_games(schedule_docs).where(F.col("game_pk").isNotNull())
    return g.select(
        "game_pk", "game_date", _nan_text("game_type").alias("game_type"), "season",
        "home_team_id", "away_team_id", "home_wins", "home_losses", "away_wins", "away_losses",
        "venue_id",
        F.lower(_nan_text("doubleheader")).alias("doubleheader"),
        F.lower(_nan_text("day_night")).alias("day_night"),
        "games_in_series", "series_game_number",
        "sport_group", "sport_id", "abstract_state", "detailed_state", "venue_name", "game_time",
    )


DIM_GAME_COLUMNS = [
    "game_pk", "game_date", "game_type", "season", "home_team_id", "away_team_id", "home_wins",
    "home_losses", "away_wins", "away_losses", "venue_id", "doubleheader", "day_night",
    "games_in_series", "series_game_number",
]


def schedule_dim(schedule_docs: DataFrame) -> DataFrame:
    """Played and future major-league games of types R, F, D, L, W."""
    g = schedule_games(schedule_docs).where(
        (F.col("sport_group") == MAJOR_SPORT_GROUP) & F.col("game_type").isin(*SCHEDULE_GAME_TYPES))
    g = dedup_by_key(g, ["game_pk"], LATEST_FETCH, keep="last")
    return g.select(
        "game_pk", "game_date", "game_type",
        F.col("season_display").alias("season"),
        F.coalesce("detailed_state", "abstract_state").alias("status"),
        "home_team_id", "away_team_id", "venue_id",
        F.col("home_pitcher_id").alias("home_probable_pitcher_id"),
        F.col("away_pitcher_id").alias("away_probable_pitcher_id"),
    )


def probable_pitchers(schedule_docs: DataFrame) -> DataFrame:
    """Each major-league game's announced starters from its latest fetch."""
    g = schedule_games(schedule_docs).where(F.col("sport_group") == MAJOR_SPORT_GROUP)
    g = dedup_by_key(g, ["game_pk"], LATEST_FETCH, keep="last")
    return g.select(
        "game_pk", "game_date", "game_time", F.col("detailed_state").alias("status"),
        "home_team_id", "away_team_id", "home_pitcher_id", "home_pitcher_name",
        "away_pitcher_id", "away_pitcher_name",
        (F.col("home_pitcher_id").isNotNull() & F.col("away_pitcher_id").isNotNull())
        .alias("both_announced"),
    )


def milb_final_games(schedule_docs: DataFrame) -> DataFrame:
    """Minor-league games in state Final with their level (latest fetch per game)."""
    g = latest_schedule_games(schedule_docs).where(
        (F.col("sport_group") == MINOR_SPORT_GROUP) & (F.col("abstract_state") == "Final"))
    return g.select("game_pk", "game_date", "season", "sport_id", level_of("sport_id").alias("level"),
                    "game_type", "home_team_id", "away_team_id")


def coverage_gaps(games: DataFrame, first_season: int = 2019, last_season: int = 2025,
                  months: tuple[int, int] = (4, 9)) -> DataFrame:
    """Expected (season, month, league level) cells that have no final game.

    ``games`` is the game dimension; the expected grid is generated by Spark
    from the parameters with ``sequence`` and anti-joined with the observed cells."""
    grid = (games.sparkSession.range(1)
            .select(F.explode(F.sequence(F.lit(first_season), F.lit(last_season))).alias("season"))
            .select("season", F.explode(F.sequence(F.lit(months[0]), F.lit(months[1]))).alias("month"))
            .select("season", "month",
                    F.explode(F.array(F.lit("MLB"), F.lit("MiLB"))).alias("league_level")))
    seen = (games.where(F.col("abstract_state") == "Final")
            .select(F.col("season"), F.month("game_date").alias("month"),
                    F.when(F.col("sport_group") == MINOR_SPORT_GROUP, "MiLB").otherwise("MLB")
                    .alias("league_level"))
            .distinct())
    return grid.join(seen, ["season", "month", "league_level"], "left_anti")


# ------------------------------------------------------- DuckDB statements

def _lenient_int_sql(text: str, type_name: str = "INTEGER") -> str:
    """Integral number text (``'3'``, ``'2024.0'``) to an integer, else NULL."""
    d = f"try_cast(trim({text}) AS DOUBLE)"
    return f"(CASE WHEN {d} = floor({d}) THEN try_cast({d} AS {type_name}) END)"


def _field(doc: str, path: str) -> str:
    return f"json_extract_string({doc}, '{path}')"


# DuckDB statement of the game dimension over the landed ``schedule_docs``
# table, written independently of the plan above; tests compare the two.
GAMES_SQL = f"""
WITH docs AS (
    SELECT doc_id, sport_group, ingested_at, payload FROM schedule_docs WHERE json_valid(payload)
), dates AS (
    SELECT doc_id, sport_group, ingested_at, unnest(json_extract(payload, '$.dates[*]')) AS d,
           generate_subscripts(json_extract(payload, '$.dates[*]'), 1) AS date_pos
    FROM docs
), games AS (
    SELECT doc_id, sport_group, ingested_at, date_pos, {_field('d', '$.date')} AS date_text,
           unnest(json_extract(d, '$.games[*]')) AS g,
           generate_subscripts(json_extract(d, '$.games[*]'), 1) AS game_pos
    FROM dates
), typed AS (
    SELECT {_lenient_int_sql(_field('g', '$.gamePk'), 'BIGINT')} AS game_pk, sport_group,
           coalesce(try_strptime(substr(date_text, 1, 10), '%Y-%m-%d'),
                    try_strptime(substr({_field('g', '$.gameDate')}, 1, 10), '%Y-%m-%d'))::DATE AS game_date,
           nullif({_field('g', '$.gameType')}, 'NaN') AS game_type,
           {_lenient_int_sql(_field('g', '$.season'))} AS season,
           {_lenient_int_sql(_field('g', '$.teams.home.team.id'))} AS home_team_id,
           {_lenient_int_sql(_field('g', '$.teams.away.team.id'))} AS away_team_id,
           {_lenient_int_sql(_field('g', '$.teams.home.leagueRecord.wins'))} AS home_wins,
           {_lenient_int_sql(_field('g', '$.teams.home.leagueRecord.losses'))} AS home_losses,
           {_lenient_int_sql(_field('g', '$.teams.away.leagueRecord.wins'))} AS away_wins,
           {_lenient_int_sql(_field('g', '$.teams.away.leagueRecord.losses'))} AS away_losses,
           {_lenient_int_sql(_field('g', '$.venue.id'))} AS venue_id,
           lower(nullif({_field('g', '$.doubleheader')}, 'NaN')) AS doubleheader,
           lower(nullif({_field('g', '$.dayNight')}, 'NaN')) AS day_night,
           {_lenient_int_sql(_field('g', '$.gamesInSeries'))} AS games_in_series,
           {_lenient_int_sql(_field('g', '$.seriesGameNumber'))} AS series_game_number,
           {_field('g', '$.status.abstractGameState')} AS abstract_state,
           {_field('g', '$.status.detailedState')} AS detailed_state,
           {_lenient_int_sql(f"coalesce({_field('g', '$.seasonDisplay')}, {_field('g', '$.season')})")}
               AS season_display,
           {_lenient_int_sql(_field('g', '$.teams.home.probablePitcher.id'), 'BIGINT')} AS home_pitcher_id,
           {_lenient_int_sql(_field('g', '$.teams.away.probablePitcher.id'), 'BIGINT')} AS away_pitcher_id,
           {_lenient_int_sql(_field('g', '$.sportId'))} AS sport_id,
           doc_id, ingested_at, date_pos, game_pos,
           row_number() OVER (PARTITION BY {_lenient_int_sql(_field('g', '$.gamePk'), 'BIGINT')}
                              ORDER BY ingested_at DESC, doc_id DESC, date_pos DESC, game_pos DESC) AS rn
    FROM games
)
SELECT * EXCLUDE (rn, doc_id, ingested_at, date_pos, game_pos) FROM typed WHERE rn = 1 AND game_pk IS NOT NULL
"""

# Every (fetch, game) row of the schedules before the latest fetch is chosen.
SCHEDULE_ROWS_SQL = GAMES_SQL.replace(
    "SELECT * EXCLUDE (rn, doc_id, ingested_at, date_pos, game_pos) FROM typed WHERE rn = 1 AND game_pk IS NOT NULL",
    "SELECT * EXCLUDE (rn) FROM typed WHERE game_pk IS NOT NULL")

DIM_GAME_SQL = f"""
SELECT game_pk, game_date, game_type, season, home_team_id, away_team_id, home_wins, home_losses,
       away_wins, away_losses, venue_id, doubleheader, day_night, games_in_series, series_game_number
FROM ({GAMES_SQL})
"""

# Games of the major-league schedule (sport group 1) with their dates.
MAJOR_GAMES_SQL = f"""
SELECT game_pk, game_date FROM ({GAMES_SQL}) WHERE sport_group = 1
"""

SCHEDULE_DIM_SQL = f"""
SELECT game_pk, game_date, game_type, season_display AS season,
       coalesce(detailed_state, abstract_state) AS status, home_team_id, away_team_id, venue_id,
       home_pitcher_id AS home_probable_pitcher_id, away_pitcher_id AS away_probable_pitcher_id
FROM (SELECT *, row_number() OVER (PARTITION BY game_pk
                                   ORDER BY ingested_at DESC, doc_id DESC, date_pos DESC, game_pos DESC) AS k
      FROM ({SCHEDULE_ROWS_SQL}) WHERE sport_group = 1 AND game_type IN ('R', 'F', 'D', 'L', 'W'))
WHERE k = 1
"""

COVERAGE_GAPS_SQL = f"""
WITH grid AS (
    SELECT s.season, m.month, l.league_level
    FROM range(2019, 2026) s(season), range(4, 10) m(month), (VALUES ('MLB'), ('MiLB')) l(league_level)
), seen AS (
    SELECT DISTINCT season, month(game_date) AS month,
           CASE WHEN sport_group = 21 THEN 'MiLB' ELSE 'MLB' END AS league_level
    FROM ({GAMES_SQL}) WHERE abstract_state = 'Final'
)
SELECT g.season::INT AS season, g.month::INT AS month, g.league_level FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.season = g.season AND s.month = g.month
                                        AND s.league_level = g.league_level)
"""
