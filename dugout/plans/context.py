"""Context queries: leaderboards, per-player season summaries and captions.

Each is computed for all players at once; one player's answer is a filter on
the result.  Captions annotate event tables through joins, not per-row calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.batting import HARD_HIT_EV, barrel_widening, flag, is_event
from dugout.functions.numeric import ratio

K_LEADER_MIN_PA = 200
BARREL_LEADER_MIN_BB = 100
VELOCITY_MIN_PITCHES = 20
MOVEMENT_MIN_PITCHES = 10
AT_BAT_MIN_SEEN = 30
AT_BAT_MIN_THROWN = 50


def _rank(df: DataFrame, part: str, metric: str, tie: str) -> DataFrame:
    w = Window.partitionBy(part).orderBy(F.col(metric).desc_nulls_last(), F.col(tie).asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def k_rate_leaders(fact_pa: DataFrame, players: DataFrame, min_pa: int = K_LEADER_MIN_PA) -> DataFrame:
    s = fact_pa.groupBy("pitcher", "season").agg(
        F.count(F.lit(1)).alias("pa"),
        F.sum(flag(is_event(F.col("events"), "strikeout"))).cast("bigint").alias("strikeouts"))
    s = s.where(F.col("pa") >= min_pa).withColumn("k_rate", ratio("strikeouts", "pa"))
    s = _rank(s, "season", "k_rate", "pitcher")
    names = players.select(F.col("player_id").alias("pitcher"), F.col("full_name").alias("name"))
    return s.join(names, "pitcher", "left").select("season", "rank", "pitcher", "name", "pa",
                                                   "strikeouts", "k_rate")


def barrel_rate_leaders(fbb: DataFrame, players: DataFrame,
                        min_bb: int = BARREL_LEADER_MIN_BB) -> DataFrame:
    m = fbb.where(F.col("launch_speed").isNotNull())
    s = m.groupBy("batter", "season").agg(
        F.count(F.lit(1)).alias("batted_balls"),
        F.sum(flag(barrel_widening())).cast("bigint").alias("barrels"))
    s = s.where(F.col("batted_balls") >= min_bb).withColumn("barrel_rate", ratio("barrels", "batted_balls"))
    s = _rank(s, "season", "barrel_rate", "batter")
    names = players.select(F.col("player_id").alias("batter"), F.col("full_name").alias("name"))
    return s.join(names, "batter", "left").select("season", "rank", "batter", "name", "batted_balls",
                                                  "barrels", "barrel_rate")


def ev_percentile(fbb: DataFrame) -> DataFrame:
    """Each measured batted ball against its batter's career exit velocities.

    Values are first counted per (batter, exit velocity), so the cumulative
    frame runs over distinct values only; a batter with a very long history
    still needs one sort of at most a few thousand distinct values."""
    m = fbb.where(F.col("launch_speed").isNotNull())
    per_value = m.groupBy("batter", "launch_speed").agg(F.count(F.lit(1)).alias("n"))
    w_cum = Window.partitionBy("batter").orderBy("launch_speed").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_value.select("batter", "launch_speed", F.sum("n").over(w_cum).alias("at_or_below"))
    hist = m.groupBy("batter").agg(F.count(F.lit(1)).alias("history_count"),
                                   F.max("launch_speed").alias("history_max"),
                                   F.avg("launch_speed").alias("history_mean"))
    out = m.select("pitch_id", "batter", "launch_speed").join(cum, ["batter", "launch_speed"]).join(hist, "batter")
    return out.select("pitch_id", "batter", "launch_speed",
                      F.round(100.0 * F.col("at_or_below") / F.col("history_count"), 1).alias("percentile"),
                      F.col("history_count").cast("bigint"), "history_max", "history_mean")


def batter_contact_season(fbb: DataFrame) -> DataFrame:
    ev = F.col("launch_speed")
    s = fbb.groupBy("batter", "season").agg(
        F.count(F.lit(1)).alias("batted_balls"),
        F.avg("launch_speed").alias("avg_launch_speed"),
        ratio(F.sum(flag(ev >= HARD_HIT_EV)), F.count("launch_speed")).alias("hard_hit_rate"),
        ratio(F.sum(flag(barrel_widening())), F.count("launch_speed")).alias("barrel_rate"),
        F.avg("xwoba").alias("avg_xwoba"))
    return s


def pitcher_season(fact_pa: DataFrame, fact_pitch: DataFrame) -> DataFrame:
    e = F.col("events")
    pa = fact_pa.groupBy("pitcher", "season").agg(
        F.count(F.lit(1)).alias("pa"),
        F.sum(flag(is_event(e, "strikeout", "strikeout_double_play"))).cast("bigint").alias("strikeouts"),
        F.sum(flag(is_event(e, "walk"))).cast("bigint").alias("walks"))
    pt = fact_pitch.groupBy("pitcher", "season").agg(
        F.count(F.lit(1)).alias("pitches"),
        F.avg("release_speed").alias("avg_speed"),
        F.sum(flag(F.col("is_whiff"))).alias("whiffs"),
        F.sum(flag(F.col("is_whiff") | F.col("is_called_strike"))).alias("csw"))
    j = pa.join(pt, ["pitcher", "season"], "left")
    return j.select("pitcher", "season", "pa", "strikeouts", "walks",
                    ratio("strikeouts", "pa").alias("k_rate"), ratio("walks", "pa").alias("bb_rate"),
                    F.coalesce("pitches", F.lit(0)).cast("bigint").alias("pitches"), "avg_speed",
                    ratio("whiffs", "pitches").alias("whiff_rate"), ratio("csw", "pitches").alias("csw_rate"))


def velocity_by_pitch_type(fact_pitch: DataFrame, min_pitches: int = VELOCITY_MIN_PITCHES) -> DataFrame:
    s = fact_pitch.where(F.col("pitch_type").isNotNull()).groupBy("pitcher", "season", "pitch_type").agg(
        F.count(F.lit(1)).alias("pitches"), F.avg("release_speed").alias("avg_speed"),
        ratio(F.sum(flag(F.col("is_whiff"))), F.count(F.lit(1))).alias("whiff_rate"))
    s = s.where(F.col("pitches") >= min_pitches)
    w = Window.partitionBy("pitcher", "season").orderBy(F.col("pitches").desc(), F.col("pitch_type"))
    return s.withColumn("usage_rank", F.row_number().over(w).cast("int"))


def league_xwoba_by_type(fbb: DataFrame) -> DataFrame:
    s = fbb.where(F.col("xwoba").isNotNull() & F.col("pitch_type").isNotNull())
    return s.groupBy("pitch_type", "season").agg(F.count(F.lit(1)).alias("batted_balls"),
                                                  F.avg("xwoba").alias("avg_xwoba"))


def batter_vs_pitch_type(fact_pitch: DataFrame) -> DataFrame:
    s = fact_pitch.where(F.col("pitch_type").isNotNull()).groupBy("batter", "pitch_type", "season").agg(
        F.count(F.lit(1)).alias("pitches"),
        F.avg(F.col("is_whiff").cast("double")).alias("whiff_rate"),
        F.avg(F.col("is_swing").cast("double")).alias("swing_rate"),
        F.avg(F.col("is_called_strike").cast("double")).alias("called_strike_rate"))
    return s


def pitcher_pitch_type(fact_pitch: DataFrame) -> DataFrame:
    return fact_pitch.where(F.col("pitch_type").isNotNull()).groupBy("pitcher", "pitch_type", "season").agg(
        F.count(F.lit(1)).alias("pitches"),
        F.avg("release_speed").alias("avg_speed"),
        F.avg(F.col("is_whiff").cast("double")).alias("whiff_rate"),
        F.avg((F.col("is_whiff") | F.col("is_called_strike")).cast("double")).alias("csw_rate"))


def pitch_movement(fact_pitch: DataFrame) -> DataFrame:
    s = fact_pitch.where(F.col("pitch_type").isNotNull() & F.col("pfx_x").isNotNull()
                         & F.col("pfx_z").isNotNull())
    return s.select("pitch_id", "pitcher", "season", "pitch_type",
                    (12 * F.col("pfx_x")).alias("break_x_in"), (12 * F.col("pfx_z")).alias("break_z_in"),
                    "release_speed", "release_spin_rate")


def pitch_movement_averages(movement: DataFrame, min_pitches: int = MOVEMENT_MIN_PITCHES) -> DataFrame:
    s = movement.groupBy("pitcher", "season", "pitch_type").agg(
        F.count(F.lit(1)).alias("pitches"),
        F.round(F.avg("break_x_in"), 1).alias("avg_break_x_in"),
        F.round(F.avg("break_z_in"), 1).alias("avg_break_z_in"),
        F.round(F.avg("release_speed"), 1).alias("avg_speed"),
        F.round(F.avg("release_spin_rate"), 1).alias("avg_spin"))
    s = s.where(F.col("pitches") >= min_pitches)
    w = Window.partitionBy("pitcher", "season").orderBy(F.col("pitches").desc(), F.col("pitch_type"))
    return s.withColumn("usage_rank", F.row_number().over(w).cast("int"))


def annotate_batted_balls(percentiles: DataFrame) -> DataFrame:
    p = F.col("percentile")
    caption = (F.when(F.col("launch_speed") >= F.col("history_max"), F.lit("career high"))
               .when(p >= 99, F.lit("top 1%"))
               .when(p >= 95, F.concat(F.format_number(p, 1), F.lit("th percentile"))))
    return percentiles.select("pitch_id", "batter", "launch_speed", "percentile", caption.alias("caption"))


def annotate_at_bats(fact_pa: DataFrame, vs_type: DataFrame, pitcher_type: DataFrame,
                     min_seen: int = AT_BAT_MIN_SEEN, min_thrown: int = AT_BAT_MIN_THROWN) -> DataFrame:
    pa = fact_pa.select("pa_id", "batter", "pitcher", "season", F.col("last_pitch_type").alias("pitch_type"))
    b = vs_type.where(F.col("pitches") >= min_seen).select(
        "batter", "pitch_type", "season", F.col("whiff_rate").alias("batter_whiff_rate"))
    p = pitcher_type.where(F.col("pitches") >= min_thrown).select(
        "pitcher", "pitch_type", "season", F.col("csw_rate").alias("pitcher_csw_rate"))
    j = pa.join(b, ["batter", "pitch_type", "season"], "left").join(p, ["pitcher", "pitch_type", "season"], "left")
    part_b = F.when(F.col("batter_whiff_rate").isNotNull(),
                    F.format_string("misses %.0f of 100 %s seen", 100 * F.col("batter_whiff_rate"), F.col("pitch_type")))
    part_p = F.when(F.col("pitcher_csw_rate").isNotNull(),
                    F.format_string("faces a %s taken or missed %.0f times in 100", F.col("pitch_type"), 100 * F.col("pitcher_csw_rate")))
    caption = F.nullif(F.concat_ws("; ", part_b, part_p), F.lit(""))
    return j.select("pa_id", "pitch_type", "batter_whiff_rate", "pitcher_csw_rate", caption.alias("caption"))


def annotate_pitchers(fact_pa: DataFrame, season_stats: DataFrame) -> DataFrame:
    apps = fact_pa.select("pitcher", "game_pk", "season").distinct()
    s = season_stats.select("pitcher", "season", "k_rate", "whiff_rate", "avg_speed")
    j = apps.join(s, ["pitcher", "season"], "left")
    caption = F.when(F.col("k_rate") > 0, F.format_string(
        "K rate %.1f%%, whiff rate %.1f%%, avg velo %.1f mph",
        100 * F.col("k_rate"), 100 * F.col("whiff_rate"), F.col("avg_speed")))
    return j.select("pitcher", "game_pk", "season", "k_rate", "whiff_rate", "avg_speed", caption.alias("caption"))


# ------------------------------------------------------- DuckDB statements
#
# DuckDB statements over the landed tables, composed from the fact statements
# and written independently of the plans above; tests compare the two.

def _fp() -> str:
    from dugout.plans.facts import FACT_PITCH_WIDE_SQL
    return FACT_PITCH_WIDE_SQL


def _fpa() -> str:
    from dugout.plans.facts import FACT_PA_SQL
    return FACT_PA_SQL


BATTER_VS_PITCH_TYPE_SQL = f"""
SELECT batter, pitch_type, season, count(*) AS pitches,
       avg(is_whiff::INT) AS whiff_rate, avg(is_swing::INT) AS swing_rate,
       avg(is_called_strike::INT) AS called_strike_rate
FROM ({_fp()}) WHERE pitch_type IS NOT NULL
GROUP BY batter, pitch_type, season
"""

PITCHER_PITCH_TYPE_SQL = f"""
SELECT pitcher, pitch_type, season, count(*) AS pitches, avg(release_speed) AS avg_speed,
       avg(is_whiff::INT) AS whiff_rate, avg((is_whiff OR is_called_strike)::INT) AS csw_rate
FROM ({_fp()}) WHERE pitch_type IS NOT NULL
GROUP BY pitcher, pitch_type, season
"""

PITCH_MOVEMENT_SQL = f"""
SELECT pitch_id, pitcher, season, pitch_type, 12 * pfx_x AS break_x_in, 12 * pfx_z AS break_z_in,
       release_speed, release_spin_rate
FROM ({_fp()}) WHERE pitch_type IS NOT NULL AND pfx_x IS NOT NULL AND pfx_z IS NOT NULL
"""

VELOCITY_BY_PITCH_TYPE_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY pitcher, season ORDER BY pitches DESC, pitch_type)::INT AS usage_rank
FROM (SELECT pitcher, season, pitch_type, count(*) AS pitches, avg(release_speed) AS avg_speed,
             avg(is_whiff::INT) AS whiff_rate
      FROM ({_fp()}) WHERE pitch_type IS NOT NULL
      GROUP BY pitcher, season, pitch_type HAVING count(*) >= 20)
"""

PITCHER_SEASON_SQL = f"""
WITH pa AS (
    SELECT pitcher, season, count(*) AS pa,
           count_if(lower(events) IN ('strikeout', 'strikeout_double_play')) AS strikeouts,
           count_if(lower(events) = 'walk') AS walks
    FROM ({_fpa()}) GROUP BY pitcher, season
), pt AS (
    SELECT pitcher, season, count(*) AS pitches, avg(release_speed) AS avg_speed,
           count_if(is_whiff) AS whiffs, count_if(is_whiff OR is_called_strike) AS csw
    FROM ({_fp()}) GROUP BY pitcher, season
)
SELECT pa.pitcher, pa.season, pa.pa, pa.strikeouts, pa.walks,
       pa.strikeouts / nullif(pa.pa, 0) AS k_rate, pa.walks / nullif(pa.pa, 0) AS bb_rate,
       coalesce(pt.pitches, 0) AS pitches, pt.avg_speed,
       pt.whiffs / nullif(pt.pitches, 0) AS whiff_rate, pt.csw / nullif(pt.pitches, 0) AS csw_rate
FROM pa LEFT JOIN pt ON pt.pitcher = pa.pitcher AND pt.season = pa.season
"""


def _fbb() -> str:
    from dugout.plans.facts import FACT_BATTED_BALLS_SQL
    return FACT_BATTED_BALLS_SQL


LEAGUE_XWOBA_BY_TYPE_SQL = f"""
SELECT pitch_type, season, count(*) AS batted_balls, avg(xwoba) AS avg_xwoba
FROM ({_fbb()}) WHERE xwoba IS NOT NULL AND pitch_type IS NOT NULL
GROUP BY pitch_type, season
"""

BATTER_CONTACT_SEASON_SQL = f"""
SELECT batter, season, count(*) AS batted_balls, avg(launch_speed) AS avg_launch_speed,
       count_if(launch_speed >= 95) / nullif(count(launch_speed), 0) AS hard_hit_rate,
       count_if(launch_speed >= 98
                AND launch_angle >= greatest(26 - (launch_speed - 98), 8)
                AND launch_angle <= least(30 + 1.2 * (launch_speed - 98), 50))
           / nullif(count(launch_speed), 0) AS barrel_rate,
       avg(xwoba) AS avg_xwoba
FROM ({_fbb()})
GROUP BY batter, season
"""


def _names() -> str:
    from dugout.plans.players import PLAYER_DIM_SQL
    return f"SELECT player_id, full_name FROM ({PLAYER_DIM_SQL})"


K_RATE_LEADERS_SQL = f"""
WITH s AS (
    SELECT pitcher, season, count(*) AS pa, count_if(lower(events) = 'strikeout') AS strikeouts
    FROM ({_fpa()}) GROUP BY pitcher, season HAVING count(*) >= 200
)
SELECT s.season, row_number() OVER (PARTITION BY s.season ORDER BY s.strikeouts / s.pa DESC, s.pitcher)::INT
           AS rank,
       s.pitcher, n.full_name AS name, s.pa, s.strikeouts, s.strikeouts / s.pa AS k_rate
FROM s LEFT JOIN ({_names()}) n ON n.player_id = s.pitcher
"""

BARREL_RATE_LEADERS_SQL = f"""
WITH s AS (
    SELECT batter, season, count(*) AS batted_balls,
           count_if(launch_speed >= 98
                    AND launch_angle >= greatest(26 - (launch_speed - 98), 8)
                    AND launch_angle <= least(30 + 1.2 * (launch_speed - 98), 50)) AS barrels
    FROM ({_fbb()}) WHERE launch_speed IS NOT NULL
    GROUP BY batter, season HAVING count(*) >= 100
)
SELECT s.season, row_number() OVER (PARTITION BY s.season ORDER BY s.barrels / s.batted_balls DESC, s.batter)::INT
           AS rank,
       s.batter, n.full_name AS name, s.batted_balls, s.barrels, s.barrels / s.batted_balls AS barrel_rate
FROM s LEFT JOIN ({_names()}) n ON n.player_id = s.batter
"""
