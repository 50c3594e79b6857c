"""Star-schema facts and satellites at PA and pitch grain.

Surrogate ids are computed from the natural key so they survive reloads:
``pa_id = game_pk * 1000 + game_counter`` and ``pitch_id = pa_id * 1000 +
pitch_number`` (PA numbers stay below 1000 per game and pitch numbers below
1000 per PA).  The game dimension is joined without a hint: the planner
broadcasts it when its estimated (or, under adaptive execution, measured) size
is below the broadcast threshold and uses a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.plans.pitches import staged_batted_balls

EXHIBITION = "E"
SPRING = "S"

FACT_PA_COLUMNS = [
    "pa_id", "game_pk", "game_counter", "season", "game_date", "game_type", "batter", "pitcher",
    "events", "last_description", "rbi", "outs",
]
FACT_PITCH_COLUMNS = [
    "pitch_id", "pa_id", "pitch_number", "pitcher", "batter", "batter_stand", "pitch_type",
    "release_speed", "zone", "is_whiff", "is_swing", "is_called_strike", "is_bip", "is_foul",
    "delta_run_exp",
]
SHAPE_COLUMNS = [
    "release_speed", "effective_speed", "release_spin_rate", "spin_axis", "release_pos_x",
    "release_pos_z", "release_extension", "pfx_x", "pfx_z", "vx0", "vy0", "vz0", "ax", "ay", "az",
    "plate_x", "plate_z", "sz_top", "sz_bot",
]


def not_type(*types: str):
    return ~F.coalesce(F.col("game_type").isin(*types), F.lit(False))


def fact_games(games: DataFrame) -> DataFrame:
    """Games whose plate appearances become facts: known and not exhibition."""
    return games.where(not_type(EXHIBITION)).select(
        "game_pk", "season", "game_date", "game_type", "venue_id", "home_team_id", "away_team_id")


def fact_pa(at_bats: DataFrame, games: DataFrame) -> DataFrame:
    """PAs of known games whose type is not exhibition, with surrogate ids."""
    pa = at_bats.join(fact_games(games), "game_pk")
    return pa.withColumn("pa_id", F.col("game_pk") * 1000 + F.col("game_counter"))


def fact_pitch(staged: DataFrame, games: DataFrame) -> DataFrame:
    """Pitches of the fact PAs with ids, flags, stance and PA context.

    Every staged pitch belongs to a PA of the PA summary, so "the pitch's PA
    is a fact" is the same as "the pitch's game is a fact game": the pitches
    join the (small) game dimension directly instead of the PA table, and the
    landed pitch rows are shuffled only once, by ``game_pk``, for staging."""
    p = staged.drop("game_date", "game_type").join(fact_games(games), "game_pk")
    pa_id = F.col("game_pk") * 1000 + F.col("game_counter")
    return p.withColumns({
        "pa_id": pa_id,
        "pitch_id": pa_id * 1000 + F.col("pitch_number"),
        "batter_stand": F.col("stand"),
    })


def sat_pitch_shape(fact_pitch_df: DataFrame) -> DataFrame:
    """Release, movement, velocity, acceleration and location per pitch id."""
    return fact_pitch_df.select("pitch_id", *SHAPE_COLUMNS)


def fact_batted_balls(fact_pitch_df: DataFrame) -> DataFrame:
    """Batted balls among the fact pitches, carrying pitch ids and season."""
    return staged_batted_balls(fact_pitch_df, "pitch_id", "pa_id", "season", "game_date", "game_type",
                               "pitch_type", "batter_stand", "zone")


def _band(c, edges, labels):
    expr = None
    for edge, label in zip(edges, labels):
        expr = F.when(c < edge, label) if expr is None else expr.when(c < edge, label)
    return expr.otherwise(labels[-1])


# Hard-hit exit velocity (mph) and sweet-spot launch-angle range (degrees).
HARD_HIT_EV = 95.0
SWEET_SPOT_LA = (8.0, 32.0)
# Spray-angle proxy: horizontal hit coordinate offset from the plate and the dead band.
SPRAY_CENTER_X = 125.0
SPRAY_DEAD_BAND = 15.0


def sat_batted_balls(fbb: DataFrame, players: DataFrame) -> DataFrame:
    """Batted-ball satellite: hard-hit, sweet-spot, angle and speed bands, spray.

    The spray side uses the batter's listed bats (a switch hitter is
    ``middle``); any NULL input gives a NULL output.  Batters missing from the
    player dimension are dropped."""
    bats = players.select(F.col("player_id").alias("batter"), "bats")
    j = fbb.join(bats, "batter")
    ev, la = F.col("launch_speed"), F.col("launch_angle")
    hard = F.when(ev.isNotNull(), ev >= HARD_HIT_EV)
    sweet = F.when(la.isNotNull(), la.between(*SWEET_SPOT_LA))
    x = F.col("hc_x") - SPRAY_CENTER_X
    bats_c = F.col("bats")
    spray = (F.when(x.isNull() | bats_c.isNull(), None)
             .when(bats_c == "S", "middle")
             .when(x < -SPRAY_DEAD_BAND, F.when(bats_c == "R", "pull").when(bats_c == "L", "oppo"))
             .when(x > SPRAY_DEAD_BAND, F.when(bats_c == "R", "oppo").when(bats_c == "L", "pull"))
             .otherwise("middle"))
    return j.select(
        "pitch_id", "launch_speed", "launch_angle",
        hard.alias("is_hard_hit"), sweet.alias("is_sweet_spot"),
        F.when(hard.isNotNull() & sweet.isNotNull(), hard & sweet).alias("is_ideal"),
        F.when(la.isNotNull(), _band(la, [10, 25, 50], ["GB", "LD", "FB", "PU"])).alias("la_band"),
        F.when(ev.isNotNull(), _band(ev, [95, 100, 105], ["<95", "95-99", "100-104", "105+"])).alias("ev_band"),
        spray.alias("spray"),
    )


def pitch_shape_features(fact_pitch_df: DataFrame, players: DataFrame) -> DataFrame:
    """Per fact pitch: movement in inches, break per spin, arm-side break,
    listed-hand platoon and outcome flags."""
    hands = players.select("player_id", "bats", "throws")
    b = hands.select(F.col("player_id").alias("batter"), F.col("bats").alias("batter_bats"))
    t = hands.select(F.col("player_id").alias("pitcher"), F.col("throws").alias("pitcher_throws"))
    j = fact_pitch_df.join(b, "batter", "left").join(t, "pitcher", "left")
    bx, bz = F.col("pfx_x") * 12, F.col("pfx_z") * 12
    mag = F.sqrt(bx * bx + bz * bz)
    spin = F.col("release_spin_rate")
    return j.select(
        "pitch_id", "pa_id", "game_pk", "season", "pitcher", "batter", "batter_stand", "pitch_type",
        "pitch_name", "release_speed", "release_spin_rate", "release_extension", "release_pos_x",
        "release_pos_z", "plate_x", "plate_z", "sz_top", "sz_bot", "zone", "strikes",
        bx.alias("break_x_in"), bz.alias("break_z_in"), mag.alias("break_magnitude"),
        F.when(spin.isNotNull() & (spin != 0), mag / (spin / 1000)).alias("break_per_1000_rpm"),
        F.when(F.col("pitcher_throws") == "L", -bx).otherwise(bx).alias("arm_side_break"),
        F.when(F.col("batter_bats").isNull() | F.col("pitcher_throws").isNull(), None)
        .when(F.col("batter_bats") == F.col("pitcher_throws"), "same").otherwise("opposite")
        .alias("platoon"),
        (F.col("is_called_strike") | F.col("is_whiff")).alias("is_csw"),
        (F.col("is_swing") & ~F.col("is_whiff")).alias("is_contact"),
        F.col("is_foul").alias("is_foul_contact"),
        F.col("is_bip").alias("is_in_play"),
        "is_whiff", "is_called_strike", "is_swing", "is_foul", "is_bip",
    )


PITCH_SHAPE_FEATURE_COLUMNS = [
    "pitch_id", "pitcher", "pitch_type", "break_x_in", "break_z_in", "break_magnitude",
    "break_per_1000_rpm", "arm_side_break", "platoon", "is_csw", "is_contact", "is_foul_contact",
    "is_in_play",
]


# ------------------------------------------------------- DuckDB statements
#
# DuckDB statements over the landed ``pitch_feed`` and ``schedule_docs``
# tables, composed from the staging and game-dimension statements and written
# independently of the plans above; tests compare the two.

def _fact_games_sql() -> str:
    from dugout.plans.schedule import DIM_GAME_SQL
    return f"SELECT * FROM ({DIM_GAME_SQL}) WHERE coalesce(game_type <> 'E', true)"


def _fact_pa_sql() -> str:
    from dugout.plans.pitches import PLATE_APPEARANCES_SQL
    return f"""
WITH pa AS ({PLATE_APPEARANCES_SQL}), g AS ({_fact_games_sql()})
SELECT pa.game_pk * 1000 + pa.game_counter AS pa_id, pa.game_pk, pa.game_counter, g.season, g.game_date,
       g.game_type, pa.batter, pa.pitcher, pa.events, pa.last_description, pa.rbi, pa.outs
FROM pa JOIN g ON g.game_pk = pa.game_pk
"""


def _fact_pitch_sql() -> str:
    from dugout.plans.pitches import STAGED_PITCH_FLAGS_SQL
    return f"""
WITH p AS ({STAGED_PITCH_FLAGS_SQL}), g AS ({_fact_games_sql()})
SELECT (p.game_pk * 1000 + p.game_counter) * 1000 + p.pitch_number AS pitch_id,
       p.game_pk * 1000 + p.game_counter AS pa_id, p.pitch_number, p.pitcher, p.batter,
       p.stand AS batter_stand, p.pitch_type, p.release_speed, p.zone, p.is_whiff, p.is_swing,
       p.is_called_strike, p.is_bip, p.is_foul, p.delta_run_exp,
       g.season, p.pfx_x, p.pfx_z, p.release_spin_rate
FROM p JOIN g ON g.game_pk = p.game_pk
"""


FACT_PA_SQL = _fact_pa_sql()
# Pitch facts with the season and movement columns the context statements use.
FACT_PITCH_WIDE_SQL = _fact_pitch_sql()
FACT_PITCH_SQL = f"""
SELECT pitch_id, pa_id, pitch_number, pitcher, batter, batter_stand, pitch_type, release_speed, zone,
       is_whiff, is_swing, is_called_strike, is_bip, is_foul, delta_run_exp
FROM ({FACT_PITCH_WIDE_SQL})
"""


def _fact_batted_balls_sql() -> str:
    from dugout.plans.pitches import STAGED_BATTED_BALLS_SQL
    return f"""
WITH bb AS ({STAGED_BATTED_BALLS_SQL}), fp AS ({FACT_PITCH_WIDE_SQL})
SELECT fp.pitch_id, bb.batter, fp.pitcher, fp.season, fp.pitch_type, bb.launch_speed, bb.launch_angle,
       bb.xwoba, bb.events
FROM bb JOIN fp ON fp.pitch_id = (bb.game_pk * 1000 + bb.game_counter) * 1000 + bb.pitch_number
"""


# Batted balls of pitch facts with the pitch's season, type and pitcher.
FACT_BATTED_BALLS_SQL = _fact_batted_balls_sql()
