"""How pitchers, umpires and ball parks do under given circumstances.

Pitches are summed per game, or per plate appearance, where staging has already
brought them together; what is joined or windowed after that has one row per
outing or game.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.batting import flag, is_event, woba_denominator, woba_weight
from dugout.functions.numeric import ratio
from dugout.plans.boxscores import UMPIRES_SQL, WEATHER_SQL
from dugout.plans.facts import FACT_PA_SQL
from dugout.plans.pitches import AT_BATS_SQL, STAGED_BATTED_BALLS_SQL, STAGED_PITCH_FLAGS_SQL
from dugout.plans.schedule import DIM_GAME_SQL
from dugout.plans.transactions import TRANSACTIONS_SQL

BATTERS_IN_ORDER = 9
# Half the width of the plate plus a ball's radius, in feet.
PLATE_HALF_WIDTH = 0.83
FASTBALL = "FF"
# Days after an outing in which an injured-list placement is put down to it.
INJURY_DAYS = 30


def _distance(x: str, z: str) -> Column:
    """Distance of the places (x, z) of the ``first`` and ``second`` pitch of a pair."""
    dx, dz = (F.col(f"second.{c}") - F.col(f"first.{c}") for c in (x, z))
    return F.sqrt(dx * dx + dz * dz)


def times_through_order(fact_pa: DataFrame) -> DataFrame:
    """Results per pitcher, season and time through the order (3 stands for all later ones too)."""
    turn = F.least(F.ceil(F.col("pitcher_pa_number") / BATTERS_IN_ORDER), F.lit(3)).cast("int")
    e = F.col("events")
    lines = fact_pa.groupBy("pitcher", "season", turn.alias("time_through")).agg(
        F.count(F.lit(1)).alias("pa"),
        F.avg(flag(is_event(e, "strikeout", "strikeout_double_play"))).alias("k_rate"),
        F.avg(flag(is_event(e, "walk"))).alias("bb_rate"),
        ratio(F.sum(woba_weight(e)), F.sum(woba_denominator(e))).alias("woba_against"),
        F.sum("pitch_count").alias("pitches"),
        ratio(F.sum("whiffs"), F.sum("pitch_count")).alias("whiff_rate"),
        ratio(F.sum("speed_total"), F.sum("speeds_known")).alias("avg_speed"))
    season = Window.partitionBy("pitcher", "season")

    def change(c: str) -> Column:
        return F.col(c) - F.max(F.when(F.col("time_through") == 1, F.col(c))).over(season)

    return lines.withColumns({"woba_change": change("woba_against"), "speed_change": change("avg_speed")})


def umpire_zone(fact_pitch: DataFrame, umpires: DataFrame) -> DataFrame:
    """Calls of each home-plate umpire and season against the rule-book zone and the season's strike rate."""
    x, z = F.abs(F.col("plate_x")), F.col("plate_z")
    known = x.isNotNull() & z.isNotNull() & F.col("sz_top").isNotNull() & F.col("sz_bot").isNotNull()
    called = fact_pitch.where(known & F.lower("description").isin("called_strike", "ball", "blocked_ball"))
    inside, strike = (x <= PLATE_HALF_WIDTH) & z.between(F.col("sz_bot"), F.col("sz_top")), F.col("is_called_strike")
    games = called.groupBy("game_pk", "season").agg(
        F.count(F.lit(1)).alias("called_pitches"), F.count_if(strike).alias("called_strikes"),
        F.count_if(strike & ~inside).alias("strikes_outside"), F.count_if(~strike & inside).alias("balls_inside"))
    counts = ["called_pitches", "called_strikes", "strikes_outside", "balls_inside"]
    lines = (games.join(umpires.where(F.col("hp_umpire").isNotNull()), "game_pk").groupBy("hp_umpire", "season")
             .agg(F.count(F.lit(1)).alias("games"), *[F.sum(c).alias(c) for c in counts]))
    season = Window.partitionBy("season")
    return lines.withColumns({
        "accuracy": 1 - (F.col("strikes_outside") + F.col("balls_inside")) / F.col("called_pitches"),
        "strike_rate_diff": F.col("called_strikes") / F.col("called_pitches")
        - F.sum("called_strikes").over(season) / F.sum("called_pitches").over(season)})


def pitcher_workload(fact_pitch: DataFrame, transactions: DataFrame) -> DataFrame:
    """Rest, recent pitches, fastball speed and injured-list placements around each outing.

    Earlier outings are those on earlier dates; the frames count days, so two games
    of one date do not see each other.  Outings without a date have no earlier ones.
    """
    speed = F.when(F.col("pitch_type") == FASTBALL, F.col("release_speed"))
    outings = fact_pitch.groupBy("pitcher", "game_pk", "game_date", "season").agg(
        F.count(F.lit(1)).alias("pitches"), F.sum(speed).alias("_total"), F.count(speed).alias("_known"))
    outings = outings.withColumn("_day", F.unix_date("game_date"))
    career = Window.partitionBy("pitcher").orderBy(F.asc_nulls_last("_day"))
    season = Window.partitionBy("pitcher", "season").orderBy(F.asc_nulls_last("_day"))
    dated, start = F.col("_day").isNotNull(), Window.unboundedPreceding

    def thrown(days: int) -> Column:
        return F.coalesce(F.when(dated, F.sum("pitches").over(career.rangeBetween(-days, -1))), F.lit(0))

    before = season.rangeBetween(start, -1)
    usual = F.when(dated, ratio(F.sum("_total").over(before), F.sum("_known").over(before)))
    placed = (transactions.where(F.col("is_il_placement")).groupBy(F.col("player_id").alias("pitcher"))
              .agg(F.collect_set("effective_date").alias("_placed")))
    injured = F.exists("_placed", lambda d: F.date_diff(d, F.col("game_date")).between(1, INJURY_DAYS))
    return outings.withColumns({
        "days_rest": F.when(dated, F.col("_day") - F.max("_day").over(career.rangeBetween(start, -1))),
        "pitches_7d": thrown(7), "pitches_30d": thrown(30),
        "fastball_speed": ratio("_total", "_known"), "speed_change": ratio("_total", "_known") - usual,
    }).join(placed, "pitcher", "left").withColumn("il_within_30d", F.coalesce(injured, F.lit(False)))


def pitch_tunnels(fact_pitch: DataFrame) -> DataFrame:
    """Pairs of successive pitches by their two types: distances at release and at the plate, and whiffs."""
    pitch = F.struct("pitcher", "pitch_number", "pitch_type", "release_pos_x", "release_pos_z", "plate_x", "plate_z",
                     "release_speed", "is_swing", "is_whiff")
    order = Window.partitionBy("game_pk", "game_counter").orderBy("pitch_number")
    pairs = fact_pitch.select("season", pitch.alias("second"), F.lag(pitch).over(order).alias("first")).where(
        (F.col("first.pitcher") == F.col("second.pitcher"))
        & (F.col("first.pitch_number") + 1 == F.col("second.pitch_number"))
        & F.col("first.pitch_type").isNotNull() & F.col("second.pitch_type").isNotNull())
    return pairs.groupBy(F.col("second.pitcher").alias("pitcher"), "season", F.col("first.pitch_type").alias("first_type"),
                         F.col("second.pitch_type").alias("second_type")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(_distance("release_pos_x", "release_pos_z")).alias("release_distance"),
        F.avg(_distance("plate_x", "plate_z")).alias("plate_distance"),
        F.avg(F.col("first.release_speed") - F.col("second.release_speed")).alias("speed_gap"),
        F.avg(F.when(F.col("second.is_swing"), flag(F.col("second.is_whiff")))).alias("whiff_rate"))


def weather_effects(fact_pa: DataFrame, batted_balls: DataFrame, weather: DataFrame) -> DataFrame:
    """Home runs by roof, wind and temperature against those expected from each game's venue and season."""
    games = fact_pa.where(F.col("venue_id").isNotNull()).groupBy("game_pk", "venue_id", "season").agg(
        F.count(F.lit(1)).alias("pa"), F.count_if(is_event("events", "home_run")).alias("home_runs"))
    venue = Window.partitionBy("venue_id", "season")
    expected = F.col("pa") * F.sum("home_runs").over(venue) / F.sum("pa").over(venue)
    flights = batted_balls.groupBy("game_pk").agg(F.sum("hit_distance_sc").alias("_total"),
                                                  F.count("hit_distance_sc").alias("_known"))
    known = weather.where(F.col("temperature").isNotNull())
    return (games.withColumn("expected", expected).join(known, "game_pk").join(flights, "game_pk", "left")
            .groupBy("is_dome", "wind_category", (F.floor(F.col("temperature") / 10) * 10).alias("temperature_from"))
            .agg(F.count(F.lit(1)).alias("games"), F.sum("pa").alias("pa"), F.sum("home_runs").alias("home_runs"),
                 F.sum("expected").alias("expected_home_runs"),
                 ratio(F.sum("home_runs"), F.sum("expected")).alias("hr_factor"),
                 ratio(F.sum("_total"), F.sum("_known")).alias("avg_distance")))


# ------------------------------------------------------- DuckDB statements
#
# Written independently of the plans above, over the landed tables; tests compare the two.

_PITCHES_SQL = f"""
SELECT p.* EXCLUDE (game_date), g.season, g.game_date FROM ({STAGED_PITCH_FLAGS_SQL}) p
JOIN ({DIM_GAME_SQL}) g ON g.game_pk = p.game_pk AND coalesce(g.game_type <> 'E', true)
"""

TIMES_THROUGH_ORDER_SQL = f"""
WITH pa AS (
    SELECT f.pa_id, f.pitcher, f.season, lower(f.events) AS e,
           CASE WHEN a.pitcher_pa_number <= 9 THEN 1 WHEN a.pitcher_pa_number <= 18 THEN 2 ELSE 3 END AS turn
    FROM ({FACT_PA_SQL}) f JOIN ({AT_BATS_SQL}) a USING (game_pk, game_counter)
), p AS (
    SELECT pa.pitcher, pa.season, turn, count(*) AS pitches, avg(is_whiff::INT) AS whiff_rate, avg(release_speed) AS avg_speed
    FROM pa JOIN ({_PITCHES_SQL}) q ON pa.pa_id = q.game_pk * 1000 + q.game_counter GROUP BY ALL
), r AS (
    SELECT pitcher, season, turn, count(*) AS pa,
           count_if(e IN ('strikeout', 'strikeout_double_play')) / count(*) AS k_rate, count_if(e = 'walk') / count(*) AS bb_rate,
           sum(CASE e WHEN 'walk' THEN 0.69 WHEN 'hit_by_pitch' THEN 0.72 WHEN 'single' THEN 0.88 WHEN 'double' THEN 1.24
                      WHEN 'triple' THEN 1.56 WHEN 'home_run' THEN 2.0 ELSE 0 END)::DOUBLE
           / nullif(count_if(e NOT IN ('intent_walk', 'sac_bunt', 'catcher_interf')), 0) AS woba_against
    FROM pa GROUP BY ALL
), j AS (SELECT * FROM r JOIN p USING (pitcher, season, turn))
SELECT j.pitcher, j.season, j.turn AS time_through, j.pa, j.k_rate, j.bb_rate, j.woba_against, j.pitches, j.whiff_rate,
       j.avg_speed, j.woba_against - f.woba_against AS woba_change, j.avg_speed - f.avg_speed AS speed_change
FROM j LEFT JOIN j f ON f.pitcher = j.pitcher AND f.season = j.season AND f.turn = 1
"""

UMPIRE_ZONE_SQL = f"""
WITH c AS (
    SELECT hp_umpire, season, p.game_pk, is_called_strike AS strike,
           plate_x BETWEEN -0.83 AND 0.83 AND plate_z >= sz_bot AND plate_z <= sz_top AS inside
    FROM ({_PITCHES_SQL}) p JOIN ({UMPIRES_SQL}) u ON u.game_pk = p.game_pk
    WHERE hp_umpire IS NOT NULL AND lower(description) IN ('called_strike', 'ball', 'blocked_ball')
      AND plate_x + plate_z + sz_top + sz_bot IS NOT NULL
), s AS (SELECT season, avg(strike::INT) AS rate FROM c GROUP BY season)
SELECT hp_umpire, season, count(DISTINCT game_pk) AS games, count(*) AS called_pitches, count_if(strike) AS called_strikes,
       count_if(strike AND NOT inside) AS strikes_outside, count_if(inside AND NOT strike) AS balls_inside,
       avg((strike = inside)::INT) AS accuracy, avg(strike::INT) - any_value(rate) AS strike_rate_diff
FROM c JOIN s USING (season) GROUP BY hp_umpire, season
"""

PITCHER_WORKLOAD_SQL = f"""
WITH p AS ({_PITCHES_SQL}), o AS (SELECT pitcher, game_pk, game_date, season, count(*) AS pitches,
    avg(release_speed) FILTER (pitch_type = 'FF') AS fastball_speed FROM p GROUP BY ALL
), t AS ({TRANSACTIONS_SQL})
SELECT pitcher, game_pk, game_date, season, pitches,
       (SELECT min(o.game_date - e.game_date) FROM o e WHERE e.pitcher = o.pitcher AND e.game_date < o.game_date)::INT AS days_rest,
       coalesce((SELECT sum(e.pitches) FROM o e WHERE e.pitcher = o.pitcher AND o.game_date - e.game_date BETWEEN 1 AND 7), 0)::BIGINT
           AS pitches_7d,
       coalesce((SELECT sum(e.pitches) FROM o e WHERE e.pitcher = o.pitcher AND o.game_date - e.game_date BETWEEN 1 AND 30), 0)::BIGINT
           AS pitches_30d,
       fastball_speed, fastball_speed - (SELECT avg(e.release_speed) FROM p e WHERE e.pitcher = o.pitcher AND e.season = o.season
           AND e.game_date < o.game_date AND e.pitch_type = 'FF') AS speed_change,
       EXISTS (SELECT 1 FROM t WHERE t.is_il_placement AND t.player_id = o.pitcher
               AND t.effective_date - o.game_date BETWEEN 1 AND 30) AS il_within_30d
FROM o
"""

WEATHER_EFFECTS_SQL = f"""
WITH pa AS (
    SELECT f.game_pk, g.venue_id, g.season, coalesce(lower(f.events) = 'home_run', false)::INT AS hr
    FROM ({FACT_PA_SQL}) f JOIN ({DIM_GAME_SQL}) g USING (game_pk) WHERE g.venue_id IS NOT NULL
), v AS (SELECT venue_id, season, avg(hr) AS rate FROM pa GROUP BY ALL),
w AS (SELECT *, (floor(temperature / 10) * 10)::INT AS temperature_from FROM ({WEATHER_SQL}) WHERE temperature IS NOT NULL),
d AS (SELECT is_dome, wind_category, temperature_from, avg(hit_distance_sc) AS avg_distance
      FROM ({STAGED_BATTED_BALLS_SQL}) b JOIN w USING (game_pk) WHERE game_pk IN (SELECT game_pk FROM pa) GROUP BY ALL)
SELECT is_dome, wind_category, temperature_from, count(DISTINCT game_pk) AS games, count(*) AS pa, sum(hr)::BIGINT AS home_runs,
       sum(rate) AS expected_home_runs, sum(hr) / nullif(sum(rate), 0) AS hr_factor, any_value(avg_distance) AS avg_distance
FROM pa JOIN v USING (venue_id, season) JOIN w USING (game_pk) LEFT JOIN d USING (is_dome, wind_category, temperature_from)
GROUP BY is_dome, wind_category, temperature_from
"""
