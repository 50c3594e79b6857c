"""Player dimension from landed biography responses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.operators.dedup import dedup_by_key
from dugout.plans.pitches import observed_players
from dugout.sources.documents import people_rows

PLAYER_COLUMNS = [
    "player_id", "full_name", "first_name", "last_name", "bats", "throws", "birth_date", "age",
    "height", "weight", "position_code", "draft_year", "mlb_debut_date",
]


def completed_years(birth: Column, as_of: dt.date) -> Column:
    """Age in completed years on ``as_of``."""
    ref = F.lit(as_of)
    before_birthday = (F.month(ref) < F.month(birth)) | (
        (F.month(ref) == F.month(birth)) & (F.dayofmonth(ref) < F.dayofmonth(birth)))
    return (F.year(ref) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def latest_people(people_docs: DataFrame) -> DataFrame:
    """One biography per player: the latest response (ingested_at, request_id, position)."""
    rows = people_rows(people_docs).where(F.col("player_id").isNotNull())
    return dedup_by_key(rows, ["player_id"], ["ingested_at", "request_id", "pos"], keep="last")


def player_dim(pitch_feed: DataFrame, people_docs: DataFrame, as_of: dt.date) -> DataFrame:
    """Every player seen pitching or batting, with biography where one was fetched."""
    bio = latest_people(people_docs).withColumn("draft_year", F.coalesce("draft_year", F.lit(0)))
    p = observed_players(pitch_feed).join(bio, "player_id", "left")
    return p.select(
        "player_id", "full_name", "first_name", "last_name", "bats", "throws", "birth_date",
        completed_years(F.col("birth_date"), as_of).alias("age"),
        "height", "weight", "position_code",
        "draft_year", "mlb_debut_date", F.col("primary_position").alias("primary_position_abbr"),
    )


def _int_sql(text: str, type_name: str = "INTEGER") -> str:
    d = f"try_cast(trim({text}) AS DOUBLE)"
    return f"(CASE WHEN {d} = floor({d}) THEN try_cast({d} AS {type_name}) END)"


def _player_dim_sql(as_of: dt.date) -> str:
    from dugout.plans.pitches import OBSERVED_PLAYERS_SQL

    def f(path: str) -> str:
        return f"json_extract_string(pp, '$.{path}')"

    ref = f"DATE '{as_of.isoformat()}'"
    birth = "try_strptime(substr(" + f("birthDate") + ", 1, 10), '%Y-%m-%d')::DATE"
    return f"""
WITH people AS (
    SELECT * FROM (
        SELECT {_int_sql(f('id'), 'BIGINT')} AS player_id, {f('fullName')} AS full_name,
               {f('firstName')} AS first_name, {f('lastName')} AS last_name, {f('batSide.code')} AS bats,
               {f('pitchHand.code')} AS throws, {birth} AS birth_date, {f('height')} AS height,
               {_int_sql(f('weight'))} AS weight, try_cast({f('primaryPosition.code')} AS INTEGER) AS position_code,
               {_int_sql(f('draftYear'))} AS draft_year,
               try_strptime(substr({f('mlbDebutDate')}, 1, 10), '%Y-%m-%d')::DATE AS mlb_debut_date,
               row_number() OVER (PARTITION BY {_int_sql(f('id'), 'BIGINT')}
                                  ORDER BY ingested_at DESC, request_id DESC, pos DESC) AS rn
        FROM (SELECT request_id, ingested_at, unnest(json_extract(payload, '$.people[*]')) AS pp,
                     generate_subscripts(json_extract(payload, '$.people[*]'), 1) AS pos
              FROM people_docs WHERE json_valid(payload)))
    WHERE rn = 1 AND player_id IS NOT NULL
)
SELECT o.player_id, p.full_name, p.first_name, p.last_name, p.bats, p.throws, p.birth_date,
       (year({ref}) - year(p.birth_date)
        - CASE WHEN month({ref}) < month(p.birth_date)
                    OR (month({ref}) = month(p.birth_date) AND day({ref}) < day(p.birth_date))
               THEN 1 ELSE 0 END)::INT AS age,
       p.height, p.weight, p.position_code, CASE WHEN p.player_id IS NOT NULL THEN coalesce(p.draft_year, 0) END AS draft_year, p.mlb_debut_date
FROM ({OBSERVED_PLAYERS_SQL}) o LEFT JOIN people p ON p.player_id = o.player_id
"""


# DuckDB statement of the player dimension over the landed ``pitch_feed`` and
# ``people_docs`` tables at the default as-of date; tests compare it with the plan.
PLAYER_DIM_SQL = _player_dim_sql(dt.date(2025, 9, 28))
