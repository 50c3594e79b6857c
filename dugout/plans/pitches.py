"""Staging of landed pitch-tracking rows and the plate-appearance summary.

The landed rows are hash-partitioned once by ``game_pk``.  Every later step at
pitch, plate-appearance or game grain (key merge, PA aggregation, a pitcher's PA
numbering within a game, the pitch-to-PA join) needs clustering on a superset of
``game_pk``, so Spark plans no further exchange for them.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from dugout.functions.numeric import between_or_null
from dugout.functions.pitch import FLAGS, outs_on_event, pitch_class, pitch_flag, pitch_flags
from dugout.operators import conform
from dugout.operators.conform import Derived, Field, Layout, Rule, conform_table, derive_columns
from dugout.operators.dedup import first_non_null_by_key
from dugout.sources.extracts import layout_hash

PITCH_KEY = ("game_pk", "game_counter", "pitch_number")
ARRIVAL = ("extract_file", "file_row")

# Inclusive bounds for contact measures of staged batted balls.
BATTED_BALL_BOUNDS = {"launch_speed": (0, 130), "launch_angle": (-90, 90)}

# Strike-zone plausibility limits (feet).
SZ_TOP_RANGE = (2.0, 5.5)
SZ_BOT_RANGE = (0.5, 3.5)
SZ_HEIGHT_RANGE = (0.5, 5.0)
# Largest allowed gap between effective and release speed (mph).
EFFECTIVE_SPEED_MAX_GAP = 6.0

STAGED_PITCH_COLUMNS = [
    "game_pk", "game_counter", "pitch_number", "game_date", "pitcher", "batter", "stand",
    "p_throws", "description", "events", "pitch_result", "pitch_type", "release_speed",
    "effective_speed", "release_spin_rate", "plate_x", "plate_z", "sz_top", "sz_bot", "zone",
    "balls", "strikes", "delta_run_exp",
]


def _between(value: Column, limits: tuple[float, float]) -> Column:
    return value.between(*limits)


# Staged pitches: landed names, physical bounds and what values must have to do with each other.
PITCH_LAYOUT = Layout(
    key=PITCH_KEY,
    fields=(
        Field("game_pk", "bigint", required=True),
        Field("game_counter", "bigint", source="at_bat_number", required=True),
        Field("pitch_number", "int", required=True),
        Field("pitcher", "bigint", required=True),
        Field("batter", "bigint", required=True),
        Field("game_date", "string", required=True),
        Field("release_speed", "double", bounds=(20, 108)),
        Field("effective_speed", "double", bounds=(60, 110)),
        Field("release_spin_rate", "double", bounds=(500, 3500)),
        Field("spin_axis", "double", bounds=(0, 360)),
        Field("pfx_x", "double", bounds=(-5, 5)),
        Field("pfx_z", "double", bounds=(-4.5, 4.5)),
        Field("plate_x", "double", bounds=(-3, 3)),
        Field("plate_z", "double", bounds=(0, 7)),
        Field("sz_top", "double"),
        Field("sz_bot", "double"),
        Field("zone", "int", bounds=(1, 14)),
        Field("balls", "int", bounds=(0, 3)),
        Field("strikes", "int", bounds=(0, 2)),
    ),
    rules=(
        Rule(("sz_top", "sz_bot"), {
            "strike_zone_inverted": lambda v: v("sz_bot") > v("sz_top"),
            "strike_zone_absolute": lambda v: ~_between(v("sz_top"), SZ_TOP_RANGE) | ~_between(v("sz_bot"), SZ_BOT_RANGE),
            "strike_zone_height": lambda v: ~_between(v("sz_top") - v("sz_bot"), SZ_HEIGHT_RANGE)}),
        Rule(("effective_speed",), {
            "effective_speed_gap": lambda v: F.abs(v("effective_speed") - v("release_speed")) > EFFECTIVE_SPEED_MAX_GAP}),
    ))

# Columns made from a pitch after its arrivals have been merged.
PITCH_DERIVED = (
    Derived("game_date", ("game_date",), lambda: F.try_to_date(F.col("game_date"), "yyyy-MM-dd")),
    Derived("pitch_result", ("description",), lambda: pitch_class("description")),
    *(Derived(name, (source,), partial(pitch_flag, name)) for name, (source, _) in FLAGS.items()),
)


def staged_pitches(pitch_feed: DataFrame, seen: Observation | None = None) -> DataFrame:
    """One row per (game_pk, game_counter, pitch_number).

    For a repeated key the earliest arrival (extract file, then row) supplies
    each column and later arrivals only fill its NULLs.  Adds ``pitch_result``,
    the nine result flags and ``game_date`` as a date.  A NULL key part raises.
    ``seen`` counts what conforming changes.
    """
    rows = conform_table(pitch_feed, PITCH_LAYOUT, seen)
    null_key = F.col("game_pk").isNull() | F.col("game_counter").isNull() | F.col("pitch_number").isNull()
    rows = rows.withColumn("game_pk", F.when(null_key, F.raise_error(F.lit("pitch row with a NULL key")))
                           .otherwise(F.col("game_pk")))
    rows = rows.repartition("game_pk")
    value_cols = [c for c in rows.columns if c not in PITCH_KEY and c not in ARRIVAL]
    merged = first_non_null_by_key(rows, PITCH_KEY, ARRIVAL, value_cols)
    return derive_columns(merged, PITCH_DERIVED)


def staged_batted_balls(staged: DataFrame, *kept: str) -> DataFrame:
    """Pitches put in play, contact measures bounded, with a home-run flag and the columns ``kept``."""
    bip = staged.where(F.lower(F.col("description")) == "hit_into_play")
    return bip.select(
        "game_pk", "game_counter", "pitch_number", "batter", "pitcher", "stand",
        *[between_or_null(c, lo, hi).alias(c) for c, (lo, hi) in BATTED_BALL_BOUNDS.items()],
        "hit_distance_sc", "hc_x", "hc_y", "bb_type",
        F.col("estimated_ba_using_speedangle").alias("xba"),
        F.col("estimated_woba_using_speedangle").alias("xwoba"),
        F.col("estimated_slg_using_speedangle").alias("xslg"),
        "events",
        F.coalesce(F.lower(F.col("events")) == "home_run", F.lit(False)).alias("is_homerun"),
        *kept,
    )


def at_bats(staged: DataFrame) -> DataFrame:
    """One row per plate appearance (game_pk, game_counter).

    Final-pitch columns come from the highest pitch number; pitch counts come
    from the result flags; ``pitcher_pa_number`` numbers the pitcher's PAs in
    the game; RBI is the non-negative score change on the final pitch.
    """
    final = F.struct(*[F.col(c) for c in (
        "pitch_number", "pitcher", "batter", "events", "description", "bat_score",
        "post_bat_score", "pitch_type", "stand", "p_throws", "inning", "inning_topbot",
        "game_date", "home_team", "away_team", "woba_value", "woba_denom", "des")])
    pa = staged.groupBy("game_pk", "game_counter").agg(
        F.max_by(final, F.col("pitch_number")).alias("f"),
        F.count(F.lit(1)).cast("int").alias("pitch_count"),
        F.count_if("is_whiff").cast("int").alias("whiffs"),
        F.count_if("is_called_strike").cast("int").alias("called_strikes"),
        F.count_if("is_swing").cast("int").alias("swings"),
        F.count_if("is_foul").cast("int").alias("fouls"),
        F.sum("release_speed").alias("speed_total"),
        F.count("release_speed").alias("speeds_known"),
    )
    score_change = F.col("f.post_bat_score") - F.col("f.bat_score")
    pa = pa.select(
        "game_pk", "game_counter",
        F.col("f.pitcher").alias("pitcher"),
        F.col("f.batter").alias("batter"),
        F.col("f.events").alias("events"),
        F.col("f.pitch_number").alias("last_pitch_number"),
        "pitch_count", "whiffs", "called_strikes", "swings", "fouls", "speed_total", "speeds_known",
        F.coalesce(F.greatest(score_change, F.lit(0)), F.lit(0)).cast("int").alias("rbi"),
        outs_on_event("f.events").cast("int").alias("outs"),
        F.coalesce(F.lower(F.col("f.description")) == "hit_into_play", F.lit(False)).alias("is_bip"),
        pitch_flag("is_walk", events="f.events").alias("is_walk"),
        pitch_flag("is_strikeout", events="f.events").alias("is_strikeout"),
        F.col("f.description").alias("last_description"),
        F.col("f.pitch_type").alias("last_pitch_type"),
        F.col("f.stand").alias("last_stand"),
        F.col("f.p_throws").alias("p_throws"),
        F.col("f.inning").alias("inning"),
        F.col("f.inning_topbot").alias("inning_topbot"),
        F.col("f.game_date").alias("statcast_game_date"),
        F.col("f.woba_value").alias("woba_value"),
        F.col("f.woba_denom").alias("woba_denom"),
    )
    w = Window.partitionBy("game_pk", "pitcher").orderBy("game_counter")
    return pa.withColumn("pitcher_pa_number", F.row_number().over(w).cast("int"))


AT_BAT_COLUMNS = [
    "game_pk", "game_counter", "pitcher", "batter", "events", "last_pitch_number", "pitch_count",
    "whiffs", "called_strikes", "swings", "fouls", "pitcher_pa_number", "rbi", "outs", "is_bip",
    "is_walk", "is_strikeout",
]


def classify_pitches(pitch_feed: DataFrame) -> DataFrame:
    """Every landed row (repeats kept) with its result class and flags."""
    return pitch_feed.select(
        "extract_file", "file_row",
        pitch_class("description").alias("pitch_class"),
        *[c.alias(n) for n, c in pitch_flags("description", "events").items()],
    ).select("extract_file", "file_row", "pitch_class", "is_whiff", "is_swing", "is_called_strike",
             "is_ball", "is_bip", "is_foul", "is_walk", "is_strikeout", "is_homerun")


def observed_players(pitch_feed: DataFrame) -> DataFrame:
    """Distinct non-NULL ids seen as pitcher or batter."""
    ids = pitch_feed.select(F.explode(F.array("pitcher", "batter")).alias("player_id"))
    return ids.where(F.col("player_id").isNotNull()).distinct()


# ------------------------------------------------------- DuckDB statements
#
# DuckDB statements of the staging results over the landed ``pitch_feed``
# table, written independently of the DataFrame plans above; tests compare the
# two.

_PITCH_CLASS_SQL = """
    CASE WHEN lower(description) IS NULL THEN NULL
         WHEN lower(description) IN ('swinging_strike', 'swinging_strike_blocked', 'foul_tip') THEN 'whiff'
         WHEN lower(description) = 'called_strike' THEN 'called_strike'
         WHEN lower(description) = 'automatic_strike' THEN 'automatic_strike'
         WHEN lower(description) IN ('ball', 'blocked_ball', 'automatic_ball') THEN 'ball'
         WHEN lower(description) = 'hit_into_play' THEN 'in_play'
         WHEN lower(description) = 'foul' THEN 'foul'
         WHEN lower(description) = 'hit_by_pitch' THEN 'hit_by_pitch'
         WHEN lower(description) IN ('bunt_foul_tip', 'foul_bunt', 'missed_bunt') THEN 'bunt_strike'
         ELSE 'others' END"""

_PITCH_FLAGS_SQL = """
    coalesce(lower(description) IN ('swinging_strike', 'swinging_strike_blocked', 'foul_tip'), false) AS is_whiff,
    coalesce(lower(description) IN ('swinging_strike', 'swinging_strike_blocked', 'foul_tip', 'hit_into_play',
                                    'foul', 'bunt_foul_tip', 'foul_bunt', 'missed_bunt'), false) AS is_swing,
    coalesce(lower(description) = 'called_strike', false) AS is_called_strike,
    coalesce(lower(description) IN ('ball', 'blocked_ball', 'automatic_ball'), false) AS is_ball,
    coalesce(lower(description) = 'hit_into_play', false) AS is_bip,
    coalesce(lower(description) = 'foul', false) AS is_foul,
    coalesce(lower(events) IN ('walk', 'intent_walk'), false) AS is_walk,
    coalesce(lower(events) IN ('strikeout', 'strikeout_double_play'), false) AS is_strikeout,
    coalesce(lower(events) = 'home_run', false) AS is_homerun"""

CLASSIFY_PITCHES_SQL = f"""
SELECT extract_file, file_row, {_PITCH_CLASS_SQL} AS pitch_class, {_PITCH_FLAGS_SQL}
FROM pitch_feed
"""

OBSERVED_PLAYERS_SQL = """
SELECT DISTINCT player_id FROM (
    SELECT pitcher AS player_id FROM pitch_feed UNION ALL SELECT batter FROM pitch_feed
) WHERE player_id IS NOT NULL
"""


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) OR {c}::VARCHAR ILIKE '%nan' THEN NULL ELSE {c} END"


def _bound(expr: str, lo, hi) -> str:
    return f"CASE WHEN ({expr}) BETWEEN {lo} AND {hi} THEN ({expr}) END"


_MERGED_COLUMNS = [
    "game_date", "pitcher", "batter", "stand", "p_throws", "description", "events", "pitch_type",
    "release_speed", "effective_speed", "release_spin_rate", "plate_x", "plate_z", "sz_top", "sz_bot",
    "zone", "balls", "strikes", "delta_run_exp", "bat_score", "post_bat_score", "launch_speed", "pfx_x", "pfx_z",
    "launch_angle", "hit_distance_sc", "hc_x", "hc_y", "bb_type", "estimated_ba_using_speedangle",
    "estimated_woba_using_speedangle", "estimated_slg_using_speedangle",
]

_STAGED_ALL_SQL = f"""
WITH typed AS (
    SELECT game_pk, CAST(at_bat_number AS BIGINT) AS game_counter, pitch_number, extract_file, file_row,
           game_date, pitcher, batter, stand, p_throws, description, events, pitch_type,
           {_bound(_nan('release_speed'), 20, 108)} AS release_speed,
           {_bound(_nan('effective_speed'), 60, 110)} AS effective_speed,
           {_bound(_nan('release_spin_rate'), 500, 3500)} AS release_spin_rate,
           {_bound(_nan('plate_x'), -3, 3)} AS plate_x,
           {_bound(_nan('pfx_x'), -5, 5)} AS pfx_x, {_bound(_nan('pfx_z'), -4.5, 4.5)} AS pfx_z,
           {_bound(_nan('plate_z'), 0, 7)} AS plate_z,
           {_nan('sz_top')} AS sz_top, {_nan('sz_bot')} AS sz_bot,
           {_bound('zone', 1, 14)} AS zone, {_bound('balls', 0, 3)} AS balls,
           {_bound('strikes', 0, 2)} AS strikes,
           {_nan('delta_run_exp')} AS delta_run_exp, bat_score, post_bat_score,
           {_nan('launch_speed')} AS launch_speed, {_nan('launch_angle')} AS launch_angle,
           {_nan('hit_distance_sc')} AS hit_distance_sc, {_nan('hc_x')} AS hc_x, {_nan('hc_y')} AS hc_y,
           bb_type,
           {_nan('estimated_ba_using_speedangle')} AS estimated_ba_using_speedangle,
           {_nan('estimated_woba_using_speedangle')} AS estimated_woba_using_speedangle,
           {_nan('estimated_slg_using_speedangle')} AS estimated_slg_using_speedangle
    FROM pitch_feed
), ruled AS (
    SELECT * REPLACE (
        CASE WHEN bad_zone THEN NULL ELSE sz_top END AS sz_top,
        CASE WHEN bad_zone THEN NULL ELSE sz_bot END AS sz_bot,
        CASE WHEN abs(effective_speed - release_speed) > 6 THEN NULL ELSE effective_speed END AS effective_speed)
    FROM (SELECT *, coalesce(sz_bot > sz_top OR NOT (sz_top BETWEEN 2 AND 5.5)
                             OR NOT (sz_bot BETWEEN 0.5 AND 3.5)
                             OR NOT ((sz_top - sz_bot) BETWEEN 0.5 AND 5), false) AS bad_zone
          FROM typed)
)
SELECT DISTINCT game_pk, game_counter, pitch_number,
    {", ".join(f"first_value({c} IGNORE NULLS) OVER w AS {c}" for c in _MERGED_COLUMNS)}
FROM ruled
WINDOW w AS (PARTITION BY game_pk, game_counter, pitch_number ORDER BY extract_file, file_row
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

STAGED_PITCHES_SQL = f"""
WITH merged AS ({_STAGED_ALL_SQL})
SELECT game_pk, game_counter, pitch_number, try_strptime(game_date, '%Y-%m-%d')::DATE AS game_date,
       pitcher, batter, stand, p_throws, description, events, {_PITCH_CLASS_SQL} AS pitch_result,
       pitch_type, release_speed, effective_speed, release_spin_rate, plate_x, plate_z, sz_top, sz_bot,
       zone, balls, strikes, delta_run_exp
FROM merged
"""

STAGED_BATTED_BALLS_SQL = f"""
WITH merged AS ({_STAGED_ALL_SQL})
SELECT game_pk, game_counter, pitch_number, batter,
       {_bound('launch_speed', 0, 130)} AS launch_speed, {_bound('launch_angle', -90, 90)} AS launch_angle,
       hit_distance_sc, hc_x, hc_y, bb_type, estimated_ba_using_speedangle AS xba,
       estimated_woba_using_speedangle AS xwoba, estimated_slg_using_speedangle AS xslg, events,
       coalesce(lower(events) = 'home_run', false) AS is_homerun
FROM merged WHERE lower(description) = 'hit_into_play'
"""

PLATE_APPEARANCES_SQL = f"""
WITH merged AS ({_STAGED_ALL_SQL}),
flags AS (SELECT *, {_PITCH_FLAGS_SQL} FROM merged),
pa AS (
    SELECT game_pk, game_counter,
           arg_max_null(pitcher, pitch_number) AS pitcher, arg_max_null(batter, pitch_number) AS batter,
           arg_max_null(events, pitch_number) AS events, max(pitch_number) AS last_pitch_number,
           count(*)::INT AS pitch_count, count_if(is_whiff)::INT AS whiffs,
           count_if(is_called_strike)::INT AS called_strikes, count_if(is_swing)::INT AS swings,
           count_if(is_foul)::INT AS fouls,
           arg_max_null(post_bat_score - bat_score, pitch_number) AS score_change,
           arg_max_null(description, pitch_number) AS last_description
    FROM flags GROUP BY game_pk, game_counter
)
SELECT game_pk, game_counter, pitcher, batter, events, last_pitch_number, pitch_count, whiffs,
       called_strikes, swings, fouls,
       row_number() OVER (PARTITION BY game_pk, pitcher ORDER BY game_counter)::INT AS pitcher_pa_number,
       coalesce(greatest(score_change, 0), 0)::INT AS rbi,
       (CASE WHEN lower(events) = 'triple_play' THEN 3
             WHEN lower(events) IN ('double_play', 'strikeout_double_play', 'grounded_into_double_play') THEN 2
             WHEN lower(events) IN ('field_out', 'strikeout', 'force_out', 'sac_bunt', 'sac_fly',
                                    'fielders_choice', 'fielders_choice_out') THEN 1
             ELSE 0 END)::INT AS outs,
       coalesce(lower(last_description) = 'hit_into_play', false) AS is_bip,
       coalesce(lower(events) IN ('walk', 'intent_walk'), false) AS is_walk,
       coalesce(lower(events) IN ('strikeout', 'strikeout_double_play'), false) AS is_strikeout,
       last_description
FROM pa
"""

AT_BATS_SQL = f"""
SELECT * EXCLUDE (last_description) FROM ({PLATE_APPEARANCES_SQL})
"""

STAGED_PITCH_FLAGS_SQL = f"""
WITH merged AS ({_STAGED_ALL_SQL})
SELECT *, {_PITCH_FLAGS_SQL} FROM merged
"""


# --------------------------------------------------------- landing and checks

def extract_manifest(pitch_feed: DataFrame) -> DataFrame:
    """One manifest row per landed extract: game-date range, row count and a
    SHA-256 of the ``name:type`` list of the columns that it has values for.

    Landed extracts share one table, so a column that a download lacked is NULL in all of its rows."""
    columns = {f"_{i}": f for i, f in enumerate(pitch_feed.schema.fields) if f.name not in ARRIVAL}
    # By date first: counts are kept in a hash table, while the least of a text column would have all landed rows sorted.
    days = pitch_feed.groupBy("extract_file", "game_date").agg(
        F.count(F.lit(1)).alias("row_count"), *[F.count(f.name).alias(c) for c, f in columns.items()])
    held = days.groupBy("extract_file").agg(
        F.min("game_date").alias("start_date"), F.max("game_date").alias("end_date"), F.sum("row_count").alias("row_count"),
        F.array_compact(F.array(*[F.when(F.sum(c) > 0, F.lit(f"{f.name}:{f.dataType.simpleString()}")) for c, f in columns.items()])).alias("columns"))
    return held.select("extract_file", F.try_to_date("start_date", "yyyy-MM-dd").alias("start_date"),
                       F.try_to_date("end_date", "yyyy-MM-dd").alias("end_date"), "row_count", layout_hash("columns").alias("schema_hash"))


def conformance_report(pitch_feed: DataFrame, path: str) -> DataFrame:
    """Write the staged pitches to ``path`` and return counts of what staging changed or found missing."""
    return conform.conformance_report(pitch_feed, replace(PITCH_LAYOUT, derived=PITCH_DERIVED), lambda seen: staged_pitches(pitch_feed, seen), path)
