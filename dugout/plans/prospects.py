"""Prospect dimension, snapshots, level transitions, rankings and org depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.numeric import lenient_int, ratio, try_cast
from dugout.operators.dedup import dedup_by_key
from dugout.plans.csvfiles import ranking_lines
from dugout.plans.players import latest_people
from dugout.plans.schedule import level_of
from dugout.sources.documents import roster_entries

# Biography fields that a fetched people record overwrites on hydration.
HYDRATED_FIELDS = ("first_name", "last_name", "bats", "throws", "birth_date", "current_age", "height",
                   "weight", "mlb_debut_date", "draft_year")
# Roster types of the major-league roster snapshot.
ACTIVE_ROSTER_TYPES = ("40Man", "nonRosterInvitees")
MAJOR_SPORT_ID = 1
# Sport ids of minor-league rosters.
MINOR_SPORT_RANGE = (11, 16)

def prospect_dim(roster_docs: DataFrame, affiliates: DataFrame, people_docs: DataFrame) -> DataFrame:
    """One row per (player_id, season) from minor-league rosters.

    A player on several rosters keeps the entry with the highest sport id, then
    the latest response.  Players with a missing birth date in any season and a
    fetched people record get ten biography fields from that record in all
    their seasons."""
    r = roster_entries(roster_docs).where(F.col("sport_id").between(*MINOR_SPORT_RANGE)
                                          & F.col("player_id").isNotNull())
    r = dedup_by_key(r, ["player_id", "season"], ["sport_id", "ingested_at", "request_id", "pos"], keep="last")
    orgs = affiliates.select("season", F.col("team_id").alias("roster_team_id"), "parent_org_id",
                             "parent_org_name")
    r = r.join(orgs, ["season", "roster_team_id"], "left")
    base = r.select(
        "player_id", "season", "full_name", *HYDRATED_FIELDS,
        F.coalesce(F.col("position"), F.col("primary_position")).alias("position"),
        F.col("roster_team_id").alias("team_id"), "parent_org_id", "parent_org_name",
        F.col("sport_id").cast("int").alias("sport_id"), level_of("sport_id").alias("level"),
        "status_code")
    missing = base.where(F.col("birth_date").isNull()).select("player_id").distinct()
    bio = latest_people(people_docs).join(missing, "player_id", "left_semi").select(
        "player_id", *[F.col(c).alias(f"_p_{c}") for c in HYDRATED_FIELDS], F.lit(True).alias("_hydrate"))
    h = base.join(bio, "player_id", "left")
    return h.select(
        "player_id", "season", "full_name",
        *[F.when(F.col("_hydrate"), F.col(f"_p_{c}")).otherwise(F.col(c)).alias(c) for c in HYDRATED_FIELDS],
        "position", "team_id", "parent_org_id", "parent_org_name", "sport_id", "level", "status_code")


PROSPECT_COLUMNS = ("player_id bigint, season int, full_name string, birth_date date, bats string, "
                    "throws string, position string, team_id int, parent_org_id int, sport_id int, "
                    "level string, status_code string")


def prospect_snapshot(prospects: DataFrame, bat_logs: DataFrame, pit_logs: DataFrame) -> DataFrame:
    """Per prospect-season: age from birth year and distinct minor-league games."""
    bg = bat_logs.groupBy("player_id", "season").agg(F.count_distinct("game_pk").alias("bg"))
    pg = pit_logs.groupBy("player_id", "season").agg(F.count_distinct("game_pk").alias("pg"))
    j = prospects.join(bg, ["player_id", "season"], "left").join(pg, ["player_id", "season"], "left")
    return j.select("player_id", "season", "full_name", "level", "parent_org_id",
                    (F.col("season") - F.year("birth_date")).cast("int").alias("age"),
                    (F.coalesce("bg", F.lit(0)) + F.coalesce("pg", F.lit(0))).cast("int").alias("games"))


def prospect_transitions(prospects: DataFrame) -> DataFrame:
    """Level changes between a player's consecutive recorded seasons."""
    w = Window.partitionBy("player_id").orderBy("season")
    p = prospects.select("player_id", "season", "sport_id", "level",
                         F.lag("sport_id").over(w).alias("prev_sport"),
                         F.lag("level").over(w).alias("prev_level"),
                         F.lag("season").over(w).alias("prev_season"))
    t = p.where(F.col("prev_season").isNotNull() & ~F.col("sport_id").eqNullSafe(F.col("prev_sport")))
    kind = (F.when(F.col("sport_id") < F.col("prev_sport"),
                   F.when(F.col("sport_id") == 1, "callup").otherwise("promotion"))
            .when(F.col("sport_id") > F.col("prev_sport"),
                  F.when(F.col("prev_sport") == 1, "option").otherwise("demotion"))
            .otherwise("lateral"))
    return t.select("player_id", F.make_date(F.col("season"), F.lit(1), F.lit(1)).alias("event_date"),
                    F.col("prev_level").alias("from_level"), F.col("level").alias("to_level"),
                    F.col("prev_sport").alias("from_sport_id"), F.col("sport_id").alias("to_sport_id"),
                    kind.alias("transition_type"))


def resolve_player_ids(rows: DataFrame, crosswalk: DataFrame, prospects: DataFrame) -> DataFrame:
    """Attach ``player_id`` to ranking rows (entity resolution).

    Exact external id through the crosswalk; else the only prospect whose
    trimmed lower-cased name matches; else the first candidate (by player id)
    whose parent org name contains the row's org text (case-insensitive); else
    the first candidate;
    rows with no candidate get NULL."""
    r = rows.withColumn("_row", F.struct("file_name", "line_number"))
    r = r.withColumns({
        "_ext": F.trim("player_ext_id"),
        "_name_key": F.lower(F.trim(F.col("name"))),
        "_org_hint": F.coalesce(F.lower(F.trim(F.col("org"))), F.lit("")),
    })
    xw = crosswalk.where(F.col("player_id").isNotNull()).select(
        F.col("external_id").alias("_ext"), F.col("player_id").alias("_xw_id"))
    r = r.join(xw, "_ext", "left")
    cand = prospects.where(F.col("full_name").isNotNull()).select(
        F.lower(F.trim("full_name")).alias("_name_key"), F.col("player_id").alias("_cand_id"),
        F.lower(F.trim(F.coalesce("parent_org_name", F.lit("")))).alias("_cand_org")).distinct()
    need = r.where(F.col("_xw_id").isNull()).select("_row", "_name_key", "_org_hint")
    m = need.join(cand, "_name_key")
    hint_hit = (F.col("_org_hint") != "") & F.col("_cand_org").contains(F.col("_org_hint"))
    pick = m.groupBy("_row").agg(
        F.count_distinct("_cand_id").alias("_n"),
        F.min(F.when(hint_hit, F.col("_cand_id"))).alias("_org_id"),
        F.min("_cand_id").alias("_first_id"))
    pick = pick.select("_row", F.when(F.col("_n") == 1, F.col("_first_id"))
                       .otherwise(F.coalesce("_org_id", "_first_id")).alias("_name_id"))
    out = r.join(pick, "_row", "left")
    return out.withColumn("player_id", F.coalesce("_xw_id", "_name_id")).drop(
        "_row", "_ext", "_name_key", "_org_hint", "_xw_id", "_name_id")


def prospect_rankings(landed_csv: DataFrame, crosswalk: DataFrame, prospects: DataFrame) -> DataFrame:
    """Ranking rows keyed by (player_id, season, source); unresolved rows are dropped."""
    rows = resolve_player_ids(ranking_lines(landed_csv), crosswalk, prospects)
    rows = rows.where(F.col("player_id").isNotNull())

    def txt(c):
        t = F.trim(F.col(c))
        return F.when(t != "", t)

    fv = try_cast(F.nullif(F.regexp_extract(F.trim("fv"), r"^(\d+)", 1), F.lit("")), "int")
    out = rows.select("file_name", "line_number", "player_id", "season", "source",
                      lenient_int("top_100").alias("overall_rank"), lenient_int("org_rank").alias("org_rank"),
                      fv.alias("future_value"), lenient_int("eta").alias("eta"), txt("risk").alias("risk"),
                      txt("pos").alias("position"), txt("current_level").alias("current_level"))
    return dedup_by_key(out, ["player_id", "season", "source"], ["file_name", "line_number"],
                        keep="first").drop("file_name", "line_number")


def unresolved_rankings(landed_csv: DataFrame, crosswalk: DataFrame, prospects: DataFrame) -> DataFrame:
    """Count of ranking lines whose player could not be resolved, per file."""
    rows = resolve_player_ids(ranking_lines(landed_csv), crosswalk, prospects)
    return rows.groupBy("file_name").agg(F.count_if(F.col("player_id").isNull()).alias("unresolved"))


def org_depth(player_games: DataFrame, rankings: DataFrame) -> DataFrame:
    """Monthly minor-league depth per (parent org, season, month, level).

    Each ranking of a player counts in the mean future value, so one ranked by two sources weighs twice."""
    pg = player_games.where(F.col("parent_org_id").isNotNull()).withColumn(
        "month_start", F.trunc("game_date", "month"))
    keys = ["parent_org_id", "season", "month_start", "level"]
    is_b, is_p = F.col("role") == "batter", F.col("role") == "pitcher"
    pa = F.col("ab") + F.col("walks") + F.coalesce("hbp", F.lit(0)) + F.coalesce("sf", F.lit(0))
    agg = pg.groupBy(*keys).agg(
        F.count_distinct("player_id").alias("players"),
        F.count_distinct(F.when(is_b, F.col("player_id"))).alias("batters"),
        F.count_distinct(F.when(is_p, F.col("player_id"))).alias("pitchers"),
        F.count_distinct("game_pk").alias("games"),
        F.sum(F.when(is_b, F.col("hits"))).alias("_h"),
        F.sum(F.when(is_b, F.col("ab"))).alias("_ab"),
        F.sum(F.when(is_b, F.col("walks"))).alias("_bb"),
        F.sum(F.when(is_b, F.col("strikeouts"))).alias("_k"),
        F.sum(F.when(is_b, pa)).alias("_pa"),
        F.sum(F.when(is_b, F.col("home_runs"))).cast("bigint").alias("home_runs"),
        F.sum(F.when(is_b, F.col("stolen_bases"))).cast("bigint").alias("stolen_bases"),
        F.sum(F.when(is_p, F.col("earned_runs"))).alias("_er"),
        F.sum(F.when(is_p, F.col("innings_pitched"))).alias("_ip"))
    ranked = rankings.select("player_id", "season", "future_value")
    at_level = (pg.select("player_id", *keys).distinct().join(ranked, ["player_id", "season"])
                .groupBy(*keys).agg(F.count_distinct("player_id").alias("ranked_at_level"),
                                    F.avg("future_value").alias("avg_future_value")))
    org_players = pg.select("parent_org_id", "season", "player_id").distinct()
    in_org = org_players.join(ranked, ["player_id", "season"]).groupBy("parent_org_id", "season").agg(
        F.count_distinct("player_id").alias("ranked_in_org"))
    j = agg.join(at_level, keys, "left").join(in_org, ["parent_org_id", "season"], "left")
    return j.select(*keys, "players", "batters", "pitchers", "games",
                    ratio("_h", "_ab").alias("avg"), ratio("_bb", "_pa").alias("bb_rate"),
                    ratio("_k", "_pa").alias("k_rate"), "home_runs", "stolen_bases",
                    ratio(9 * F.col("_er"), "_ip").alias("era"),
                    F.coalesce("ranked_at_level", F.lit(0)).cast("bigint").alias("ranked_at_level"),
                    F.coalesce("ranked_in_org", F.lit(0)).cast("bigint").alias("ranked_in_org"),
                    "avg_future_value")


def active_rosters(roster_docs: DataFrame) -> DataFrame:
    """Major-league 40-man and non-roster-invitee entries per player, type and season."""
    r = roster_entries(roster_docs).where(F.col("roster_type").isin(*ACTIVE_ROSTER_TYPES)
                                          & F.col("player_id").isNotNull())
    r = dedup_by_key(r, ["player_id", "roster_type", "season"], ["ingested_at", "request_id", "pos"], keep="last")
    return r.select("player_id", "roster_type", "season", "full_name",
                    F.coalesce("current_parent_org_id", "roster_team_id").alias("org_id"),
                    F.col("roster_team_id").alias("team_id"), "position", "status_code", "jersey_number",
                    "ingested_at")


# ------------------------------------------------------- DuckDB statements

def _int_sql(text: str, type_name: str = "INTEGER") -> str:
    d = f"try_cast(trim({text}) AS DOUBLE)"
    return f"(CASE WHEN {d} = floor({d}) THEN try_cast({d} AS {type_name}) END)"


# DuckDB statement of the active-roster entries over the landed
# ``roster_docs`` table; tests compare it with the plan above.
ACTIVE_ROSTERS_SQL = f"""
WITH rows AS (
    SELECT request_id, team_id, season, roster_type, ingested_at,
           unnest(json_extract(payload, '$.roster[*]')) AS r,
           generate_subscripts(json_extract(payload, '$.roster[*]'), 1) AS pos
    FROM roster_docs WHERE json_valid(payload) AND roster_type IN ('40Man', 'nonRosterInvitees')
), typed AS (
    SELECT request_id, ingested_at, pos, roster_type, season, team_id,
           {_int_sql("json_extract_string(r, '$.person.id')", "BIGINT")} AS player_id,
           json_extract_string(r, '$.person.fullName') AS full_name,
           coalesce({_int_sql("json_extract_string(r, '$.person.currentTeam.parentOrgId')")}, team_id) AS org_id,
           json_extract_string(r, '$.position.abbreviation') AS position,
           json_extract_string(r, '$.status.code') AS status_code,
           json_extract_string(r, '$.jerseyNumber') AS jersey_number
    FROM rows
)
SELECT player_id, roster_type, season, full_name, org_id, team_id, position, status_code, jersey_number
FROM (SELECT *, row_number() OVER (PARTITION BY player_id, roster_type, season
                                   ORDER BY ingested_at DESC, request_id DESC, pos DESC) AS rn
      FROM typed WHERE player_id IS NOT NULL)
WHERE rn = 1
"""


def _date_sql(text: str) -> str:
    return f"try_strptime(substr({text}, 1, 10), '%Y-%m-%d')::DATE"


def _prospects_sql() -> str:
    from dugout.plans.minors import MILB_TEAM_ORGS_SQL

    def person(path: str) -> str:
        return f"json_extract_string(r, '$.person.{path}')"

    return f"""
WITH rows AS (
    SELECT request_id, team_id, season, sport_id, ingested_at,
           unnest(json_extract(payload, '$.roster[*]')) AS r,
           generate_subscripts(json_extract(payload, '$.roster[*]'), 1) AS pos
    FROM roster_docs WHERE json_valid(payload) AND sport_id BETWEEN 11 AND 16
), typed AS (
    SELECT request_id, team_id, season, sport_id, ingested_at, pos,
           {_int_sql(person('id'), 'BIGINT')} AS player_id, {person('fullName')} AS full_name,
           {_date_sql(person('birthDate'))} AS birth_date, {person('batSide.code')} AS bats,
           {person('pitchHand.code')} AS throws,
           coalesce(json_extract_string(r, '$.position.abbreviation'), {person('primaryPosition.abbreviation')})
               AS position,
           json_extract_string(r, '$.status.code') AS status_code
    FROM rows
), base AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY player_id, season
                                     ORDER BY sport_id DESC, ingested_at DESC, request_id DESC, pos DESC) AS rn
        FROM typed WHERE player_id IS NOT NULL) WHERE rn = 1
), people AS (
    SELECT * FROM (
        SELECT {_int_sql("json_extract_string(pp, '$.id')", 'BIGINT')} AS player_id,
               {_date_sql("json_extract_string(pp, '$.birthDate')")} AS birth_date,
               json_extract_string(pp, '$.batSide.code') AS bats,
               json_extract_string(pp, '$.pitchHand.code') AS throws,
               row_number() OVER (PARTITION BY {_int_sql("json_extract_string(pp, '$.id')", 'BIGINT')}
                                  ORDER BY ingested_at DESC, request_id DESC, pos DESC) AS rn
        FROM (SELECT request_id, ingested_at, unnest(json_extract(payload, '$.people[*]')) AS pp,
                     generate_subscripts(json_extract(payload, '$.people[*]'), 1) AS pos
              FROM people_docs WHERE json_valid(payload)))
    WHERE rn = 1 AND player_id IS NOT NULL
), hydrate AS (
    SELECT p.* FROM people p
    WHERE p.player_id IN (SELECT player_id FROM base WHERE birth_date IS NULL)
), orgs AS ({MILB_TEAM_ORGS_SQL})
SELECT b.player_id, b.season, b.full_name, o.parent_org_name,
       CASE WHEN h.player_id IS NOT NULL THEN h.birth_date ELSE b.birth_date END AS birth_date,
       CASE WHEN h.player_id IS NOT NULL THEN h.bats ELSE b.bats END AS bats,
       CASE WHEN h.player_id IS NOT NULL THEN h.throws ELSE b.throws END AS throws,
       b.position, b.team_id, o.parent_org_id, b.sport_id,
       CASE b.sport_id WHEN 11 THEN 'AAA' WHEN 12 THEN 'AA' WHEN 13 THEN 'A+' WHEN 14 THEN 'A'
                       WHEN 16 THEN 'ROK' END AS level,
       b.status_code
FROM base b
LEFT JOIN hydrate h ON h.player_id = b.player_id
LEFT JOIN orgs o ON o.season = b.season AND o.team_id = b.team_id
"""


# DuckDB statement of the prospect dimension over the landed roster, team and
# people tables; tests compare it with the plan.
PROSPECTS_WIDE_SQL = _prospects_sql()
PROSPECTS_SQL = f"SELECT * EXCLUDE (parent_org_name) FROM ({PROSPECTS_WIDE_SQL})"

PROSPECT_TRANSITIONS_SQL = f"""
WITH p AS (
    SELECT player_id, season, sport_id, level,
           lag(sport_id) OVER w AS prev_sport, lag(level) OVER w AS prev_level, lag(season) OVER w AS prev_season
    FROM ({PROSPECTS_SQL}) WINDOW w AS (PARTITION BY player_id ORDER BY season)
)
SELECT player_id, make_date(season, 1, 1) AS event_date, prev_level AS from_level, level AS to_level,
       prev_sport AS from_sport_id, sport_id AS to_sport_id,
       CASE WHEN sport_id < prev_sport THEN CASE WHEN sport_id = 1 THEN 'callup' ELSE 'promotion' END
            WHEN sport_id > prev_sport THEN CASE WHEN prev_sport = 1 THEN 'option' ELSE 'demotion' END
            ELSE 'lateral' END AS transition_type
FROM p WHERE prev_season IS NOT NULL AND sport_id IS DISTINCT FROM prev_sport
"""


def _prospect_snapshot_sql() -> str:
    from dugout.plans.minors import MILB_BATTING_SQL, MILB_PITCHING_SQL
    return f"""
WITH p AS ({PROSPECTS_SQL}),
bg AS (SELECT player_id, season, count(DISTINCT game_pk) AS n FROM ({MILB_BATTING_SQL}) GROUP BY ALL),
pg AS (SELECT player_id, season, count(DISTINCT game_pk) AS n FROM ({MILB_PITCHING_SQL}) GROUP BY ALL)
SELECT p.player_id, p.season, p.full_name, p.level, p.parent_org_id,
       (p.season - year(p.birth_date))::INT AS age, (coalesce(bg.n, 0) + coalesce(pg.n, 0))::INT AS games
FROM p LEFT JOIN bg ON bg.player_id = p.player_id AND bg.season = p.season
LEFT JOIN pg ON pg.player_id = p.player_id AND pg.season = p.season
"""


PROSPECT_SNAPSHOT_SQL = _prospect_snapshot_sql()


def _rankings_sql() -> str:
    from dugout.plans.csvfiles import ID_CROSSWALK_SQL
    fields = "['ext', 'qname', 'name', 'rest']"
    return f"""
WITH lines AS (
    SELECT DISTINCT file_name, line_number, line FROM landed_csv_lines
    WHERE starts_with(file_name, 'rankings/') AND line_number > 1
), parts AS (
    SELECT file_name, line_number,
           regexp_extract(line, '^([^,]*),(?:"([^"]*)"|([^,]*)),(.*)$', {fields}) AS f,
           regexp_extract(file_name, '([^/]+)\\.csv$', 1) AS stem
    FROM lines
), rows AS (
    SELECT file_name, line_number,
           try_cast(nullif(regexp_extract(stem, '^(\\d{{4}})_', 1), '') AS INTEGER) AS season,
           'fg_' || nullif(lower(regexp_extract(stem, '^\\d{{4}}_(.+)$', 1)), '') AS source,
           trim(f.ext) AS ext, CASE WHEN f.qname <> '' THEN f.qname ELSE f.name END AS name,
           split_part(f.rest, ',', 1) AS org, split_part(f.rest, ',', 2) AS top_100,
           split_part(f.rest, ',', 3) AS org_rank, split_part(f.rest, ',', 4) AS fv,
           split_part(f.rest, ',', 5) AS eta, split_part(f.rest, ',', 6) AS risk,
           split_part(f.rest, ',', 7) AS pos, split_part(f.rest, ',', 8) AS current_level
    FROM parts
), xw AS (SELECT external_id, player_id FROM ({ID_CROSSWALK_SQL}) WHERE player_id IS NOT NULL
), cand AS (
    SELECT DISTINCT lower(trim(full_name)) AS name_key, player_id,
           lower(trim(coalesce(parent_org_name, ''))) AS cand_org
    FROM ({PROSPECTS_WIDE_SQL}) WHERE full_name IS NOT NULL
), need AS (
    SELECT r.file_name, r.line_number, lower(trim(r.name)) AS name_key, coalesce(lower(trim(r.org)), '') AS hint
    FROM rows r LEFT JOIN xw ON xw.external_id = r.ext WHERE xw.player_id IS NULL
), pick AS (
    SELECT n.file_name, n.line_number,
           CASE WHEN count(DISTINCT c.player_id) = 1 THEN min(c.player_id)
                ELSE coalesce(min(c.player_id) FILTER (WHERE n.hint <> '' AND contains(c.cand_org, n.hint)),
                              min(c.player_id)) END AS name_id
    FROM need n JOIN cand c ON c.name_key = n.name_key
    GROUP BY n.file_name, n.line_number
), resolved AS (
    SELECT r.*, coalesce(xw.player_id, p.name_id) AS player_id
    FROM rows r LEFT JOIN xw ON xw.external_id = r.ext
    LEFT JOIN pick p ON p.file_name = r.file_name AND p.line_number = r.line_number
    WHERE r.season IS NOT NULL AND r.source IS NOT NULL
)
SELECT player_id, season, source, {_int_sql('top_100')} AS overall_rank, {_int_sql('org_rank')} AS org_rank,
       try_cast(nullif(regexp_extract(trim(fv), '^(\\d+)', 1), '') AS INTEGER) AS future_value,
       {_int_sql('eta')} AS eta, nullif(trim(risk), '') AS risk, nullif(trim(pos), '') AS position,
       nullif(trim(current_level), '') AS current_level
FROM (SELECT *, row_number() OVER (PARTITION BY player_id, season, source ORDER BY file_name, line_number) AS rn
      FROM resolved WHERE player_id IS NOT NULL)
WHERE rn = 1
"""


# DuckDB statement of the prospect rankings with id resolution.
RANKINGS_SQL = _rankings_sql()
