"""Loads of landed CSV files (one landed row per file line).

Lines are parsed with ``from_csv`` against a positional schema of text fields;
file kind and season come from the file name.  Line 1 of each file is its
header.  Arrival order is (file name, line number).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.numeric import lenient_double, lenient_int, try_cast
from dugout.operators.dedup import dedup_by_key

REGISTER_FIELDS = ["key_fangraphs", "key_mlbam", "name_last", "name_first"]
RANKING_FIELDS = ["player_ext_id", "name", "org", "top_100", "org_rank", "fv", "eta", "risk", "pos",
                  "current_level"]
FIELDING_FIELDS = ["name", "player_id", "year", "position", "team_name", "outs_above_average",
                   "fielding_runs_prevented", "oaa_infront", "oaa_lateral_3b", "oaa_lateral_1b",
                   "oaa_behind", "oaa_vs_rhh", "oaa_vs_lhh", "actual_success_rate",
                   "expected_success_rate", "success_rate_diff"]
SPRINT_FIELDS = ["name", "player_id", "team_id", "position", "age", "competitive_runs", "bolts",
                 "hp_to_1b", "sprint_speed"]


def csv_lines(landed: DataFrame, folder: str, fields: list[str]) -> DataFrame:
    """Data lines of files under ``folder/`` parsed into text columns."""
    schema = ", ".join(f"`{f}` string" for f in fields)
    lines = landed.where(F.col("file_name").startswith(folder + "/") & (F.col("line_number") > 1))
    lines = lines.dropDuplicates(["file_name", "line_number"])
    parsed = lines.withColumn("r", F.from_csv(F.col("line"), schema))
    return parsed.select("file_name", "line_number", *[F.col(f"r.`{f}`").alias(f) for f in fields])


def _blank_trim(c: str):
    t = F.trim(F.col(c))
    return F.when(t != "", t)


def id_crosswalk(landed: DataFrame) -> DataFrame:
    """External ranking id to player id; the last register line per external id
    wins.  Lines with either id blank are dropped; an id that is not a number
    becomes NULL."""
    r = csv_lines(landed, "register", REGISTER_FIELDS)
    r = r.select("file_name", "line_number", _blank_trim("key_fangraphs").alias("external_id"),
                 _blank_trim("key_mlbam").alias("mlbam"))
    r = r.where(F.col("external_id").isNotNull() & F.col("mlbam").isNotNull())
    last = dedup_by_key(r, ["external_id"], ["file_name", "line_number"], keep="last")
    return last.select("external_id", lenient_int("mlbam", "bigint").alias("player_id"))


def _percent(c: str):
    """``73%`` to 0.73; plain numbers are taken as given."""
    t = F.trim(F.col(c))
    pct = lenient_double(F.regexp_replace(t, "%$", ""))
    return F.when(t.endswith("%"), pct / 100).otherwise(lenient_double(t))


def fielding_oaa(landed: DataFrame) -> DataFrame:
    """Outs-above-average rows per (player_id, season, position); first line wins."""
    r = csv_lines(landed, "fielding", FIELDING_FIELDS)
    ints = ["outs_above_average", "fielding_runs_prevented", "oaa_infront", "oaa_lateral_3b",
            "oaa_lateral_1b", "oaa_behind", "oaa_vs_rhh", "oaa_vs_lhh"]
    r = r.select(
        "file_name", "line_number",
        try_cast(F.trim("player_id"), "bigint").alias("player_id"),
        lenient_int("year").alias("season"),
        _blank_trim("position").alias("position"),
        _blank_trim("team_name").alias("team_name"),
        *[lenient_int(c).alias(c) for c in ints],
        *[_percent(c).alias(c) for c in ["actual_success_rate", "expected_success_rate", "success_rate_diff"]])
    r = r.where(F.col("player_id").isNotNull())
    return dedup_by_key(r, ["player_id", "season", "position"], ["file_name", "line_number"],
                        keep="first").drop("file_name", "line_number")


def sprint_speed(landed: DataFrame) -> DataFrame:
    """Yearly sprint-speed files stacked with the season from the file name."""
    r = csv_lines(landed, "sprint_speed", SPRINT_FIELDS)
    season = try_cast(F.nullif(F.regexp_extract("file_name", r"sprint_speed_(\d{4})\.csv$", 1), F.lit("")), "int")
    r = r.select("file_name", "line_number", season.alias("season"),
                 lenient_int("player_id", "bigint").alias("player_id"),
                 lenient_int("team_id").alias("team_id"), _blank_trim("position").alias("position"),
                 lenient_int("age").alias("age"), lenient_int("competitive_runs").alias("competitive_runs"),
                 lenient_int("bolts").alias("bolts"), lenient_double("hp_to_1b").alias("hp_to_1b"),
                 lenient_double("sprint_speed").alias("sprint_speed"))
    r = r.where(F.col("player_id").isNotNull() & F.col("season").isNotNull())
    return dedup_by_key(r, ["season", "player_id"], ["file_name", "line_number"], keep="last").drop(
        "file_name", "line_number")


def ranking_lines(landed: DataFrame) -> DataFrame:
    """Ranking file lines with season and source (``fg_<kind>``) from the file name."""
    r = csv_lines(landed, "rankings", RANKING_FIELDS)
    stem = F.regexp_extract("file_name", r"([^/]+)\.csv$", 1)
    season = try_cast(F.nullif(F.regexp_extract(stem, r"^(\d{4})_", 1), F.lit("")), "int")
    kind = F.nullif(F.lower(F.regexp_extract(stem, r"^\d{4}_(.+)$", 1)), F.lit(""))
    return r.withColumns({"season": season, "source": F.concat(F.lit("fg_"), kind)}).where(
        F.col("season").isNotNull() & F.col("source").isNotNull())


# ------------------------------------------------------- DuckDB statements

def _int_sql(text: str, type_name: str = "INTEGER") -> str:
    d = f"try_cast(trim({text}) AS DOUBLE)"
    return f"(CASE WHEN {d} = floor({d}) THEN try_cast({d} AS {type_name}) END)"


def _double_sql(text: str) -> str:
    d = f"try_cast(trim({text}) AS DOUBLE)"
    return f"(CASE WHEN isnan({d}) THEN NULL ELSE {d} END)"


def _lines_sql(folder: str) -> str:
    return f"""
SELECT DISTINCT file_name, line_number, line FROM landed_csv_lines
WHERE starts_with(file_name, '{folder}/') AND line_number > 1
"""


# DuckDB statements of the register crosswalk and the sprint-speed table over
# the landed ``landed_csv_lines`` table; tests compare them with the plans.
ID_CROSSWALK_SQL = f"""
WITH r AS (
    SELECT file_name, line_number, nullif(trim(split_part(line, ',', 1)), '') AS external_id,
           nullif(trim(split_part(line, ',', 2)), '') AS mlbam
    FROM ({_lines_sql('register')})
)
SELECT external_id, {_int_sql('mlbam', 'BIGINT')} AS player_id FROM (
    SELECT *, row_number() OVER (PARTITION BY external_id ORDER BY file_name DESC, line_number DESC) AS rn
    FROM r WHERE external_id IS NOT NULL AND mlbam IS NOT NULL) WHERE rn = 1
"""

SPRINT_SPEED_SQL = f"""
WITH l AS (
    SELECT file_name, line_number,
           try_cast(nullif(regexp_extract(file_name, 'sprint_speed_(\\d{{4}})\\.csv$', 1), '') AS INTEGER) AS season,
           regexp_replace(line, '^"[^"]*",', '') AS rest
    FROM ({_lines_sql('sprint_speed')})
), typed AS (
    SELECT file_name, line_number, season,
           {_int_sql("split_part(rest, ',', 1)", 'BIGINT')} AS player_id,
           {_int_sql("split_part(rest, ',', 2)")} AS team_id,
           nullif(trim(split_part(rest, ',', 3)), '') AS position,
           {_int_sql("split_part(rest, ',', 4)")} AS age,
           {_int_sql("split_part(rest, ',', 5)")} AS competitive_runs,
           {_int_sql("split_part(rest, ',', 6)")} AS bolts,
           {_double_sql("split_part(rest, ',', 7)")} AS hp_to_1b,
           {_double_sql("split_part(rest, ',', 8)")} AS sprint_speed
    FROM l
)
SELECT season, player_id, team_id, position, age, competitive_runs, bolts, hp_to_1b, sprint_speed FROM (
    SELECT *, row_number() OVER (PARTITION BY season, player_id ORDER BY file_name DESC, line_number DESC) AS rn
    FROM typed WHERE player_id IS NOT NULL AND season IS NOT NULL) WHERE rn = 1
"""


def _percent_sql(text: str) -> str:
    t = f"trim({text})"
    stripped = f"regexp_replace({t}, '%$', '')"
    return f"(CASE WHEN ends_with({t}, '%') THEN {_double_sql(stripped)} / 100 ELSE {_double_sql(t)} END)"


def _part(i: int) -> str:
    return f"split_part(rest, ',', {i})"


_FIELDING_INTS = ["outs_above_average", "fielding_runs_prevented", "oaa_infront", "oaa_lateral_3b",
                  "oaa_lateral_1b", "oaa_behind", "oaa_vs_rhh", "oaa_vs_lhh"]

FIELDING_OAA_SQL = f"""
WITH l AS (
    SELECT file_name, line_number, regexp_replace(line, '^"[^"]*",', '') AS rest
    FROM ({_lines_sql('fielding')})
), typed AS (
    SELECT file_name, line_number,
           try_cast(trim(split_part(rest, ',', 1)) AS BIGINT) AS player_id,
           {_int_sql("split_part(rest, ',', 2)")} AS season,
           nullif(trim(split_part(rest, ',', 3)), '') AS position,
           nullif(trim(split_part(rest, ',', 4)), '') AS team_name,
           {", ".join(f"{_int_sql(_part(i + 5))} AS {c}" for i, c in enumerate(_FIELDING_INTS))},
           {_percent_sql("split_part(rest, ',', 13)")} AS actual_success_rate,
           {_percent_sql("split_part(rest, ',', 14)")} AS expected_success_rate,
           {_percent_sql("split_part(rest, ',', 15)")} AS success_rate_diff
    FROM l
)
SELECT * EXCLUDE (file_name, line_number, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season, position ORDER BY file_name, line_number) AS rn
    FROM typed WHERE player_id IS NOT NULL) WHERE rn = 1
"""
