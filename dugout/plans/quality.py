"""Data-quality reports over landed pitch rows and boxscore lines, and
referential checks over the warehouse.

Every report is one pass of conditional counts (``count_if``) per input, so
Spark aggregates partially on each partition and shuffles one small row per
partition; checks that compare rows (repeated keys, pitch-number sequence)
group or window by the plate-appearance key, which holds a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.numeric import RATE_PLACEHOLDERS, count_where
from dugout.plans.boxscores import BATTING_KEYS, BATTING_RATE_KEYS, PITCHING_FLAG_KEYS, PITCHING_INT_KEYS, PITCHING_RATE_KEYS

RAW_PITCH_KEY = ("game_pk", "at_bat_number", "pitch_number")
# Physical ranges of raw pitch measures (inclusive); a value outside is a violation.
RAW_PITCH_RANGES = {
    "launch_speed": (0, 130),
    "launch_angle": (-90, 90),
    "spin_axis": (0, 360),
    "release_spin_rate": (0, 4500),
    "plate_x": (-3, 3),
    "plate_z": (0, 7),
}
HIT_EVENTS = ("single", "double", "triple", "home_run")
BALL_DESCRIPTIONS = ("ball", "blocked_ball", "automatic_ball")
STRIKE_EXTRA_DESCRIPTIONS = ("foul_tip", "missed_bunt")


def _num(c: str) -> Column:
    """A measure with NaN read as missing."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def statcast_quality_report(pitch_feed: DataFrame) -> DataFrame:
    """One row per check over all raw pitch rows: violations and their share of rows."""
    desc, ev = F.col("description"), F.col("events")
    bip = _false_if_null(desc.startswith("hit_into_play"))
    is_strike_desc = _false_if_null(desc.contains("strike") | desc.isin(*STRIKE_EXTRA_DESCRIPTIONS))
    is_ball_desc = _false_if_null(desc.isin(*BALL_DESCRIPTIONS))
    seq = Window.partitionBy("game_pk", "at_bat_number").orderBy("pitch_number")
    rows = pitch_feed.select(
        *RAW_PITCH_KEY, "pitcher", "batter", "description", "events",
        *[_num(c).alias(c) for c in RAW_PITCH_RANGES],
        F.lead("pitch_number").over(seq).alias("_next"))
    row_checks = {
        "null_ids": (F.col("pitcher").isNull() | (F.col("pitcher") <= 0)
                     | F.col("batter").isNull() | (F.col("batter") <= 0)),
        "sequence_gaps": F.col("_next").isNotNull() & ((F.col("_next") - F.col("pitch_number")) != 1),
        **{f"range_{c}": ~F.col(c).between(lo, hi) for c, (lo, hi) in RAW_PITCH_RANGES.items()},
        "bip_incomplete": bip & (F.col("launch_speed").isNull() | F.col("launch_angle").isNull()),
        "hit_not_in_play": _false_if_null(ev.isin(*HIT_EVENTS)) & ~bip,
        "walk_not_ball": _false_if_null(ev == "walk") & ~is_ball_desc,
        "strikeout_not_strike": _false_if_null(ev == "strikeout") & ~is_strike_desc,
    }
    counts = rows.agg(F.count(F.lit(1)).alias("_rows"),
                      *[count_where(c).alias(n) for n, c in row_checks.items()])
    dup_keys = (pitch_feed.groupBy(*RAW_PITCH_KEY).count().where(F.col("count") > 1)
                .agg(F.count(F.lit(1)).alias("duplicate_keys")))
    names = ["duplicate_keys", *row_checks]
    wide = counts.crossJoin(dup_keys)
    long = wide.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("violations")) for n in names
    ])).alias("c"))
    return long.select(F.col("c.check").alias("check"), F.col("c.violations").alias("violations"),
                       F.try_divide(F.col("c.violations").cast("double"), F.col("_rows").cast("double"))
                       .alias("share"))


# Raw boxscore statistics checked as unsigned integers, by table: column and key in the payload.
INTEGER_STATS = {"batting": {**BATTING_KEYS, "errors": "errors"}, "pitching": {**PITCHING_INT_KEYS, **PITCHING_FLAG_KEYS}}
# Those checked as unsigned decimals (placeholders allowed).
RATE_STATS = {"batting": BATTING_RATE_KEYS, "pitching": PITCHING_RATE_KEYS}
UNSIGNED_INTEGER = r"^[0-9]+$"
UNSIGNED_DECIMAL = r"^([0-9]+(\.[0-9]+)?|\.[0-9]+)$"
MIN_PITCHERS_PER_GAME = 2


def _stat_cells(raw_batting: DataFrame, raw_pitching: DataFrame) -> DataFrame:
    """Long form of every raw statistic text: (column, value, game_pk, player_id, is_rate)."""
    parts = []
    for table, raw in (("batting", raw_batting), ("pitching", raw_pitching)):
        cells = [F.struct(F.lit(f"{table}.{key}").alias("column"), F.col(f"{c}_text").alias("value"), F.lit(is_rate).alias("is_rate"))
                 for is_rate, stats in ((False, INTEGER_STATS), (True, RATE_STATS)) for c, key in stats[table].items()]
        parts.append(raw.select("game_pk", "player_id", F.explode(F.array(*cells)).alias("s"))
                     .select(F.col("s.column").alias("column"), F.col("s.value").alias("value"),
                             "game_pk", "player_id", F.col("s.is_rate").alias("is_rate")))
    return parts[0].unionByName(parts[1])


def _violation(value: Column, is_rate: Column) -> Column:
    t = F.trim(value)
    present = value.isNotNull() & (t != "")
    bad_int = ~value.rlike(UNSIGNED_INTEGER)
    bad_rate = ~t.isin(*RATE_PLACEHOLDERS) & ~value.rlike(UNSIGNED_DECIMAL)
    return present & F.when(is_rate, bad_rate).otherwise(bad_int)


def numeric_text_violations(raw_batting: DataFrame, raw_pitching: DataFrame,
                            per_column: int = 50, salt_buckets: int = 64) -> DataFrame:
    """Up to ``per_column`` offending texts per statistic column, with the column's total.

    The sample is taken in two steps so that no single task gathers all
    violations of one column: first per (column, game bucket), then per column
    over at most ``salt_buckets * per_column`` survivors."""
    cells = _stat_cells(raw_batting, raw_pitching)
    bad = cells.where(_violation(F.col("value"), F.col("is_rate"))).drop("is_rate")
    bad = bad.withColumn("_bucket", F.pmod(F.xxhash64("game_pk", "player_id"), F.lit(salt_buckets)))
    order = [F.col("game_pk"), F.col("player_id"), F.col("value")]
    first = bad.withColumn("_rn", F.row_number().over(
        Window.partitionBy("column", "_bucket").orderBy(*order))).where(F.col("_rn") <= per_column)
    sample = first.withColumn("_rn", F.row_number().over(
        Window.partitionBy("column").orderBy(*order))).where(F.col("_rn") <= per_column)
    totals = bad.groupBy("column").agg(F.count(F.lit(1)).alias("total"))
    return sample.join(totals, "column").select("column", "value", "game_pk", "player_id", "total")


def boxscore_quality_report(raw_batting: DataFrame, raw_pitching: DataFrame) -> DataFrame:
    """Violation counts per (check, column) over raw batting and pitching lines.

    Statistic columns are named ``<table>.<key in the payload>``; whole-row checks use ``*``
    and add up both tables."""
    key = ["player_id", "team_id", "game_pk"]

    def dups(raw):
        return raw.groupBy(*key).count().where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("n"))

    def invalid(raw):
        bad = (F.col("player_id").isNull() | (F.col("player_id") <= 0) | F.col("team_id").isNull()
               | (F.col("team_id") <= 0) | (F.col("game_pk") <= 0)
               | F.col("full_name").isNull() | (F.trim("full_name") == ""))
        return raw.agg(count_where(bad).alias("n"))

    few_pitchers = (raw_pitching.groupBy("game_pk").count()
                    .where(F.col("count") < MIN_PITCHERS_PER_GAME).agg(F.count(F.lit(1)).alias("n")))
    whole_rows = (dups(raw_batting).select(F.lit("duplicate_keys").alias("check"), "n")
                  .unionByName(dups(raw_pitching).select(F.lit("duplicate_keys").alias("check"), "n"))
                  .unionByName(invalid(raw_batting).select(F.lit("invalid_ids").alias("check"), "n"))
                  .unionByName(invalid(raw_pitching).select(F.lit("invalid_ids").alias("check"), "n"))
                  .unionByName(few_pitchers.select(
                      F.lit("games_with_fewer_than_two_pitchers").alias("check"), "n"))
                  .groupBy("check").agg(F.sum("n").cast("bigint").alias("violations"))
                  .select("check", F.lit("*").alias("column"), "violations"))
    cells = _stat_cells(raw_batting, raw_pitching)
    per_column = cells.groupBy("column").agg(
        count_where(_violation(F.col("value"), F.col("is_rate"))).alias("non_numeric"),
        count_where(F.trim("value").isin(*RATE_PLACEHOLDERS)).alias("placeholders"))
    columns = per_column.select("column", F.explode(F.array(
        F.struct(F.lit("non_numeric").alias("check"), F.col("non_numeric").alias("violations")),
        F.struct(F.lit("placeholders").alias("check"), F.col("placeholders").alias("violations")),
    )).alias("c")).select(F.col("c.check").alias("check"), "column",
                          F.col("c.violations").cast("bigint").alias("violations"))
    return whole_rows.unionByName(columns)


def orphan_keys(fact_pa: DataFrame, fact_pitch: DataFrame, staged_pitches: DataFrame,
                staged_batting: DataFrame, games: DataFrame, players: DataFrame) -> DataFrame:
    """Keys whose parent row is missing, one row per (check, key).

    Each check is an anti join of the child's distinct keys against the
    parent's keys."""
    game_keys = games.select("game_pk")
    player_keys = players.select(F.col("player_id").alias("key"))

    def missing(child: DataFrame, parent: DataFrame, name: str) -> DataFrame:
        return (child.where(F.col("key").isNotNull()).distinct()
                .join(parent, "key", "left_anti").select(F.lit(name).alias("check"), "key"))

    checks = [
        missing(fact_pitch.select(F.col("pa_id").alias("key")),
                fact_pa.select(F.col("pa_id").alias("key")), "fact_pitch_pa_id"),
        missing(staged_batting.select(F.col("game_pk").alias("key")),
                game_keys.select(F.col("game_pk").alias("key")), "staged_batting_game_pk"),
        missing(staged_pitches.select(F.col("game_pk").alias("key")),
                game_keys.select(F.col("game_pk").alias("key")), "staged_pitches_game_pk"),
        missing(fact_pa.select(F.col("batter").alias("key")), player_keys, "fact_pa_batter"),
        missing(fact_pa.select(F.col("pitcher").alias("key")), player_keys, "fact_pa_pitcher"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.select("check", F.col("key").cast("bigint").alias("key"))


def _range_sql(c: str, lo, hi) -> str:
    v = f"CASE WHEN isnan({c}) OR {c}::VARCHAR ILIKE '%nan' THEN NULL ELSE {c} END"
    return f"count_if(NOT ({v} BETWEEN {lo} AND {hi})) AS range_{c}"


# DuckDB statement of the pitch quality report over the landed ``pitch_feed``
# table, written independently of the plan above; tests compare the two.
STATCAST_QUALITY_REPORT_SQL = f"""
WITH seq AS (
    SELECT *, lead(pitch_number) OVER (PARTITION BY game_pk, at_bat_number ORDER BY pitch_number) AS nxt,
           CASE WHEN isnan(launch_speed) OR launch_speed::VARCHAR ILIKE '%nan' THEN NULL ELSE launch_speed END AS ls,
           CASE WHEN isnan(launch_angle) OR launch_angle::VARCHAR ILIKE '%nan' THEN NULL ELSE launch_angle END AS la
    FROM pitch_feed
), counts AS (
    SELECT count(*) AS n_rows,
           count_if(pitcher IS NULL OR pitcher <= 0 OR batter IS NULL OR batter <= 0) AS null_ids,
           count_if(nxt IS NOT NULL AND nxt - pitch_number <> 1) AS sequence_gaps,
           {", ".join(_range_sql(c, lo, hi) for c, (lo, hi) in RAW_PITCH_RANGES.items())},
           count_if(coalesce(starts_with(description, 'hit_into_play'), false)
                    AND (ls IS NULL OR la IS NULL)) AS bip_incomplete,
           count_if(coalesce(events IN ('single', 'double', 'triple', 'home_run'), false)
                    AND NOT coalesce(starts_with(description, 'hit_into_play'), false)) AS hit_not_in_play,
           count_if(coalesce(events = 'walk', false)
                    AND NOT coalesce(description IN ('ball', 'blocked_ball', 'automatic_ball'), false))
               AS walk_not_ball,
           count_if(coalesce(events = 'strikeout', false)
                    AND NOT coalesce(contains(description, 'strike')
                                     OR description IN ('foul_tip', 'missed_bunt'), false))
               AS strikeout_not_strike
    FROM seq
), dups AS (
    SELECT count(*) AS duplicate_keys FROM (
        SELECT 1 FROM pitch_feed GROUP BY game_pk, at_bat_number, pitch_number HAVING count(*) > 1)
)
SELECT u.check, u.violations::BIGINT AS violations, u.violations / n_rows AS share
FROM counts, dups,
LATERAL (SELECT unnest([
    {", ".join(f"{{'check': '{n}', 'violations': {n}}}" for n in
               ["duplicate_keys", "null_ids", "sequence_gaps", *[f"range_{c}" for c in RAW_PITCH_RANGES],
                "bip_incomplete", "hit_not_in_play", "walk_not_ball", "strikeout_not_strike"])}
], recursive := true)) AS u
"""


# -------------------------------------------------------- warehouse checks

# Allowed minor-league sport ids and levels, and the range of major-league org ids.
MINOR_SPORT_IDS = [11, 12, 13, 14, 16]
MINOR_LEVELS = ["AAA", "AA", "A+", "A", "ROK"]
MAJOR_ORG_IDS = (108, 158)


def warehouse_checks(milb_batting: DataFrame, prospects: DataFrame, fact_pa: DataFrame,
                     fact_pitch: DataFrame, transactions: DataFrame) -> DataFrame:
    """Domain, identifier and key checks over built tables, one row per
    (table, check) with violations, rows and share."""
    from dugout.operators.checks import domain_violations, invalid_identifiers

    def dup_count(df, keys, table):
        counts = df.groupBy(*keys).count().agg(
            F.count_if(F.col("count") > 1).alias("violations"), F.sum("count").alias("rows"))
        return counts.select(F.lit(table).alias("table"), F.lit("duplicate_keys").alias("check"),
                             F.col("violations").cast("bigint"), F.col("rows").cast("bigint"),
                             F.try_divide(F.col("violations").cast("double"), F.col("rows").cast("double"))
                             .alias("share"))

    def tagged(df, table):
        return df.select(F.lit(table).alias("table"), "check", "violations", "rows", "share")

    parts = [
        tagged(domain_violations(milb_batting, {"sport_id": MINOR_SPORT_IDS, "level": MINOR_LEVELS}),
               "milb_batting_game_logs"),
        tagged(invalid_identifiers(milb_batting, ["player_id"]), "milb_batting_game_logs"),
        tagged(domain_violations(prospects, {"level": MINOR_LEVELS, "parent_org_id": MAJOR_ORG_IDS}),
               "dim_prospects"),
        tagged(invalid_identifiers(prospects, ["player_id", "season"]), "dim_prospects"),
        tagged(invalid_identifiers(transactions, ["transaction_id"]), "dim_transaction"),
        dup_count(fact_pa, ["game_pk", "game_counter"], "fact_pa"),
        dup_count(fact_pitch, ["game_pk", "game_counter", "pitch_number"], "fact_pitch"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _orphan_keys_sql() -> str:
    from dugout.plans.boxscores import BATTING_LINES_SQL
    from dugout.plans.facts import FACT_PA_SQL, FACT_PITCH_SQL
    from dugout.plans.pitches import OBSERVED_PLAYERS_SQL, STAGED_PITCHES_SQL
    from dugout.plans.schedule import GAMES_SQL
    return f"""
WITH g AS (SELECT game_pk FROM ({GAMES_SQL})), pa AS ({FACT_PA_SQL}),
players AS ({OBSERVED_PLAYERS_SQL})
SELECT DISTINCT 'fact_pitch_pa_id' AS "check", pa_id AS key FROM ({FACT_PITCH_SQL})
WHERE pa_id NOT IN (SELECT pa_id FROM pa)
UNION ALL
SELECT DISTINCT 'staged_batting_game_pk', game_pk FROM ({BATTING_LINES_SQL}) WHERE game_pk NOT IN (SELECT game_pk FROM g)
UNION ALL
SELECT DISTINCT 'staged_pitches_game_pk', game_pk FROM ({STAGED_PITCHES_SQL}) WHERE game_pk NOT IN (SELECT game_pk FROM g)
UNION ALL
SELECT DISTINCT 'fact_pa_batter', batter FROM pa WHERE batter NOT IN (SELECT player_id FROM players)
UNION ALL
SELECT DISTINCT 'fact_pa_pitcher', pitcher FROM pa WHERE pitcher NOT IN (SELECT player_id FROM players)
"""


# DuckDB statement of the orphan-key check; tests compare it with the plan.
ORPHAN_KEYS_SQL = _orphan_keys_sql()
