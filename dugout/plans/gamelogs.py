"""Team and player game logs from staged boxscore lines, with rolling form,
streaks and fantasy scoring.

Windows are partitioned by player (and role, and season where the metric
resets), so each window partition is one player's games: bounded by a career
and never a hot spot.  All frame widths over one ordering are computed in one
``select`` so Spark sorts each partition once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.numeric import ratio
from dugout.plans.facts import EXHIBITION, SPRING, not_type

GAME_TOTAL_STATS = ["at_bats", "runs", "hits", "doubles", "triples", "home_runs", "rbi", "walks",
                    "strikeouts", "hit_by_pitch", "stolen_bases", "caught_stealing", "sac_flies",
                    "left_on_base", "errors"]


def game_totals(mlb_batting: DataFrame, games: DataFrame) -> DataFrame:
    """Batting totals per (game_pk, team_id), side home or away, all game types."""
    g = games.select("game_pk", "home_team_id")
    t = mlb_batting.groupBy("game_pk", "team_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in GAME_TOTAL_STATS])
    t = t.join(g, "game_pk", "left")
    return t.select("game_pk", "team_id",
                    F.when(F.col("team_id") == F.col("home_team_id"), "home").otherwise("away").alias("side"),
                    *GAME_TOTAL_STATS)


def _tb(h, d, t, hr) -> Column:
    return (F.col(h) - F.col(d) - F.col(t) - F.col(hr)) + 2 * F.col(d) + 3 * F.col(t) + 4 * F.col(hr)


PLAYER_GAME_COLUMNS = [
    "player_id", "game_pk", "role", "game_date", "season", "team_id", "ab", "hits", "doubles",
    "triples", "home_runs", "walks", "strikeouts", "avg", "obp", "slg", "innings_pitched",
    "earned_runs", "era", "whip", "started",
]


def player_game_mlb(mlb_batting: DataFrame, mlb_pitching: DataFrame, games: DataFrame) -> DataFrame:
    """One log per player, game and role for games of types other than E and S.

    Batter lines are summed across teams (highest team id kept) with AVG, OBP
    (without sacrifice flies) and SLG to 3 places; pitcher lines are one per
    line, and a pitcher listed for both teams of a game is summed the same way,
    with ERA and WHIP to 2 places.  Extra columns (runs, RBI, HBP, SB,
    SF, earned runs...) feed rolling form and streaks."""
    g = games.where(not_type(EXHIBITION, SPRING)).select("game_pk", "game_date", "season")
    b = mlb_batting.join(g, "game_pk").groupBy("player_id", "game_pk", "game_date", "season").agg(
        F.max("team_id").alias("team_id"),
        *[F.sum(c).cast("bigint").alias(a) for c, a in [
            ("at_bats", "ab"), ("hits", "hits"), ("doubles", "doubles"), ("triples", "triples"),
            ("home_runs", "home_runs"), ("walks", "walks"), ("strikeouts", "strikeouts"),
            ("runs", "runs"), ("rbi", "rbi"), ("hit_by_pitch", "hbp"), ("stolen_bases", "sb"),
            ("sac_flies", "sf"), ("sac_bunts", "sac_bunts")]])
    tb = _tb("hits", "doubles", "triples", "home_runs")
    b = b.withColumns({
        "role": F.lit("batter"),
        "total_bases": tb,
        "avg": F.round(ratio("hits", "ab"), 3),
        "obp": F.round(ratio(F.col("hits") + F.col("walks") + F.col("hbp"),
                             F.col("ab") + F.col("walks") + F.col("hbp")), 3),
        "slg": F.round(ratio(tb, "ab"), 3),
    })
    p = mlb_pitching.join(g, "game_pk").groupBy("player_id", "game_pk", "game_date", "season").agg(
        F.max("team_id").alias("team_id"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("hits", "home_runs", "walks", "strikeouts",
                                                     "earned_runs")],
        F.sum("innings_pitched").alias("innings_pitched"),
        F.bool_or("started").alias("started"))
    p = p.withColumns({
        "role": F.lit("pitcher"),
        "era": F.round(ratio(9 * F.col("earned_runs"), "innings_pitched"), 2),
        "whip": F.round(ratio(F.col("hits") + F.col("walks"), "innings_pitched"), 2),
    })
    return b.unionByName(p, allowMissingColumns=True)


ROLLING_COLUMNS = [
    "player_id", "game_pk", "role", "window", "game_date", "games_in_window", "ab", "hits",
    "home_runs", "walks", "strikeouts", "avg", "obp", "slg", "ops", "ip", "earned_runs", "era",
    "whip", "k9", "bb9",
]


def rolling_form(player_games: DataFrame, sizes=(15, 30)) -> DataFrame:
    """Trailing sums over each player's last N games (across seasons), per role."""
    order = Window.partitionBy("player_id", "role").orderBy("game_date", "game_pk")
    bat_sums = ["ab", "hits", "doubles", "triples", "home_runs", "runs", "rbi", "walks",
                "strikeouts", "hbp", "sb", "sf"]
    pit_sums = ["innings_pitched", "hits", "earned_runs", "walks", "strikeouts", "home_runs"]
    base = player_games.select("player_id", "game_pk", "role", "game_date", *set(bat_sums + pit_sums))
    cols = {}
    for n in sizes:
        w = order.rowsBetween(1 - n, 0)
        for c in set(bat_sums + pit_sums):
            cols[f"{c}_{n}"] = F.sum(c).over(w)
        cols[f"games_{n}"] = F.count(F.lit(1)).over(w)
    wide = base.select("player_id", "game_pk", "role", "game_date", *[v.alias(k) for k, v in cols.items()])
    wide = wide.withColumn("window", F.explode(F.array(*[F.lit(n) for n in sizes])))

    def pick(name: str) -> Column:
        expr = None
        for n in sizes:
            expr = (F.when(F.col("window") == n, F.col(f"{name}_{n}")) if expr is None
                    else expr.when(F.col("window") == n, F.col(f"{name}_{n}")))
        return expr

    s = {c: pick(c) for c in set(bat_sums + pit_sums)}
    is_bat = F.col("role") == "batter"
    tb = (s["hits"] - s["doubles"] - s["triples"] - s["home_runs"]) + 2 * s["doubles"] \
        + 3 * s["triples"] + 4 * s["home_runs"]
    avg = ratio(s["hits"], s["ab"])
    obp = ratio(s["hits"] + s["walks"] + s["hbp"], s["ab"] + s["walks"] + s["hbp"])
    ip = s["innings_pitched"]
    return wide.select(
        "player_id", "game_pk", "role", F.col("window").cast("int").alias("window"), "game_date",
        pick("games").cast("int").alias("games_in_window"),
        F.when(is_bat, s["ab"]).alias("ab"),
        s["hits"].cast("bigint").alias("hits"),
        s["home_runs"].cast("bigint").alias("home_runs"),
        s["walks"].cast("bigint").alias("walks"),
        s["strikeouts"].cast("bigint").alias("strikeouts"),
        F.when(is_bat, avg).alias("avg"),
        F.when(is_bat, obp).alias("obp"),
        F.when(is_bat, ratio(tb, s["ab"])).alias("slg"),
        F.when(is_bat, avg + obp).alias("ops"),
        F.when(~is_bat, ip).alias("ip"),
        F.when(~is_bat, s["earned_runs"]).cast("bigint").alias("earned_runs"),
        F.when(~is_bat, ratio(9 * s["earned_runs"], ip)).alias("era"),
        F.when(~is_bat, ratio(s["hits"] + s["walks"], ip)).alias("whip"),
        F.when(~is_bat, ratio(9 * s["strikeouts"], ip)).alias("k9"),
        F.when(~is_bat, ratio(9 * s["walks"], ip)).alias("bb9"),
    )


STREAK_COLUMNS = ["player_id", "game_pk", "role", "season", "games_to_date", "z_avg", "z_obp",
                  "z_slg", "z_era", "z_whip", "streak"]
# Streak settings: recent-window length, minimum games and the z threshold.
STREAK_WINDOW = 10
STREAK_MIN_GAMES = 5
STREAK_Z = 1.0


def streak_indicator(player_games: DataFrame) -> DataFrame:
    """Hot / cold / neutral per player-game from 10-game rates against season-to-date.

    A part of the plate appearances that a line lacks counts as none."""
    pg = player_games
    bat = pg.where(F.col("role") == "batter").withColumns({
        "pa": sum((F.coalesce(c, F.lit(0)) for c in ("ab", "walks", "hbp", "sf", "sac_bunts")), F.lit(0)),
        "obp_num": sum((F.coalesce(c, F.lit(0)) for c in ("hits", "walks", "hbp")), F.lit(0)),
        "tb": F.col("total_bases")})
    pit = pg.where(F.col("role") == "pitcher").groupBy("player_id", "game_pk", "game_date", "season").agg(
        F.sum("innings_pitched").alias("ip"), F.sum("earned_runs").alias("er"),
        F.sum("hits").alias("h"), F.sum("walks").alias("bb"))
    order = Window.partitionBy("player_id", "season").orderBy("game_date", "game_pk")
    w10 = order.rowsBetween(1 - STREAK_WINDOW, 0)
    wsz = order.rowsBetween(Window.unboundedPreceding, 0)

    def z(recent, season, sd):
        return F.when(F.count(F.lit(1)).over(wsz) >= STREAK_MIN_GAMES, F.try_divide(recent - season, F.nullif(sd, F.lit(0.0))))

    def rate(num, den, w):
        return ratio(F.sum(num).over(w), F.sum(den).over(w))

    b = bat.select(
        "player_id", "game_pk", F.lit("batter").alias("role"), "season",
        F.count(F.lit(1)).over(wsz).cast("int").alias("games_to_date"),
        z(rate("hits", "ab", w10), rate("hits", "ab", wsz),
          F.stddev_samp(ratio("hits", "ab")).over(wsz)).alias("z_avg"),
        z(rate("obp_num", "pa", w10), rate("obp_num", "pa", wsz),
          F.stddev_samp(ratio("obp_num", "pa")).over(wsz)).alias("z_obp"),
        z(rate("tb", "ab", w10), rate("tb", "ab", wsz),
          F.stddev_samp(ratio("tb", "ab")).over(wsz)).alias("z_slg"),
        F.lit(None).cast("double").alias("z_era"), F.lit(None).cast("double").alias("z_whip"))
    hot_b = (F.col("z_avg") > STREAK_Z) | (F.col("z_obp") > STREAK_Z) | (F.col("z_slg") > STREAK_Z)
    cold_b = (F.col("z_avg") < -STREAK_Z) | (F.col("z_obp") < -STREAK_Z) | (F.col("z_slg") < -STREAK_Z)
    b = b.withColumn("streak", F.when(F.coalesce(hot_b, F.lit(False)), "hot")
                     .when(F.coalesce(cold_b, F.lit(False)), "cold").otherwise("neutral"))

    p = pit.withColumns({"er9": 9 * F.col("er"), "hbb": F.col("h") + F.col("bb")}).select(
        "player_id", "game_pk", F.lit("pitcher").alias("role"), "season",
        F.count(F.lit(1)).over(wsz).cast("int").alias("games_to_date"),
        F.lit(None).cast("double").alias("z_avg"), F.lit(None).cast("double").alias("z_obp"),
        F.lit(None).cast("double").alias("z_slg"),
        z(rate("er9", "ip", w10), rate("er9", "ip", wsz),
          F.stddev_samp(ratio("er9", "ip")).over(wsz)).alias("z_era"),
        z(rate("hbb", "ip", w10), rate("hbb", "ip", wsz),
          F.stddev_samp(ratio("hbb", "ip")).over(wsz)).alias("z_whip"))
    hot_p = (F.col("z_era") < -STREAK_Z) | (F.col("z_whip") < -STREAK_Z)
    cold_p = (F.col("z_era") > STREAK_Z) | (F.col("z_whip") > STREAK_Z)
    p = p.withColumn("streak", F.when(F.coalesce(hot_p, F.lit(False)), "hot")
                     .when(F.coalesce(cold_p, F.lit(False)), "cold").otherwise("neutral"))
    return b.unionByName(p).select(*STREAK_COLUMNS)


# ------------------------------------------------------------------ fantasy

# Daily-fantasy batter points per event.
DK_BATTER_POINTS = {"singles": 3, "doubles": 5, "triples": 8, "home_runs": 10, "rbi": 2,
                    "runs": 2, "walks": 2, "hit_by_pitch": 2, "stolen_bases": 5}
# Daily-fantasy pitcher points per unit.
DK_PITCHER_POINTS = {"innings": 2.25, "strikeouts": 2, "wins": 4, "earned_runs": -2,
                     "hits_walks_hbp": -0.6, "complete_game": 2.5, "cg_shutout": 2.5,
                     "cg_no_hitter": 5}
# Season-long pitcher points per unit.
ESPN_PITCHER_POINTS = {"strikeouts": 1, "pickoffs": 1, "hits": -1, "runs": -1, "earned_runs": -1,
                       "walks": -1, "decisions_saves": 2, "full_innings": 3, "complete_game": 3,
                       "cg_shutout": 3, "cg_no_hitter": 5, "perfect_game": 5}
ESPN_CYCLE_BONUS = 10


def _batter_game_sums(mlb_batting: DataFrame, games: DataFrame) -> DataFrame:
    g = games.select("game_pk", "game_date")
    stats = ["at_bats", "runs", "hits", "doubles", "triples", "home_runs", "rbi", "walks",
             "strikeouts", "hit_by_pitch", "stolen_bases", "errors"]
    s = mlb_batting.groupBy("player_id", "game_pk").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in stats])
    s = s.withColumn("singles", F.col("hits") - F.col("doubles") - F.col("triples") - F.col("home_runs"))
    return s.join(g, "game_pk", "left")


def dk_batter_scores(mlb_batting: DataFrame, games: DataFrame) -> DataFrame:
    s = _batter_game_sums(mlb_batting, games)
    points = sum((F.col(c) * w for c, w in DK_BATTER_POINTS.items()), F.lit(0))
    return s.select("player_id", "game_pk", "game_date", "singles", "doubles", "triples",
                    "home_runs", "rbi", "runs", "walks", "hit_by_pitch", "stolen_bases",
                    points.cast("double").alias("points"))


def espn_batter_scores(mlb_batting: DataFrame, games: DataFrame) -> DataFrame:
    s = _batter_game_sums(mlb_batting, games)
    tb = F.col("singles") + 2 * F.col("doubles") + 3 * F.col("triples") + 4 * F.col("home_runs")
    cycle = (F.col("singles") >= 1) & (F.col("doubles") >= 1) & (F.col("triples") >= 1) & (F.col("home_runs") >= 1)
    points = (F.col("hits") + F.col("runs") + tb + F.col("rbi") + F.col("walks") - F.col("strikeouts")
              + F.col("stolen_bases") - F.col("errors") + F.when(cycle, ESPN_CYCLE_BONUS).otherwise(0))
    return s.select("player_id", "game_pk", "game_date", tb.cast("bigint").alias("total_bases"),
                    cycle.alias("cycle"), F.lit(0).alias("gwrbi"), F.lit(0).alias("grand_slam"),
                    points.cast("double").alias("points"))


def _pitcher_lines(mlb_pitching: DataFrame, games: DataFrame) -> DataFrame:
    g = games.select("game_pk", "game_date")
    p = mlb_pitching.join(g, "game_pk", "left")
    cg = F.col("complete_game")
    return p.withColumns({
        "cg_shutout": cg & F.col("shutout"),
        "cg_no_hitter": cg & (F.col("hits") == 0),
    })


def dk_pitcher_scores(mlb_pitching: DataFrame, games: DataFrame) -> DataFrame:
    """One row per (player_id, game_pk); a NULL statistic other than hit batsmen nulls the points."""
    p = _pitcher_lines(mlb_pitching, games)
    w = DK_PITCHER_POINTS
    hbp = F.coalesce(F.col("hit_batsmen"), F.lit(0))
    b = lambda c: F.col(c).cast("int")
    points = (w["innings"] * F.col("innings_pitched") + w["strikeouts"] * F.col("strikeouts")
              + w["wins"] * F.col("wins") + w["earned_runs"] * F.col("earned_runs")
              + w["hits_walks_hbp"] * (F.col("hits") + F.col("walks") + hbp)
              + w["complete_game"] * b("complete_game") + w["cg_shutout"] * b("cg_shutout")
              + w["cg_no_hitter"] * b("cg_no_hitter"))
    out = p.select("player_id", "game_pk", "game_date",
                   (w["innings"] * F.col("innings_pitched")).alias("ip_points"),
                   "strikeouts", "wins", "earned_runs", "hits", "walks",
                   hbp.cast("int").alias("hit_batsmen"),
                   "complete_game", F.col("cg_shutout").alias("shutout"),
                   F.col("cg_no_hitter").alias("no_hitter"),
                   points.cast("double").alias("points"), "team_id")
    return _one_per_player_game(out)


def espn_pitcher_scores(mlb_pitching: DataFrame, games: DataFrame) -> DataFrame:
    p = _pitcher_lines(mlb_pitching, games)
    w = ESPN_PITCHER_POINTS
    hbp = F.coalesce(F.col("hit_batsmen"), F.lit(0))
    pko = F.coalesce(F.col("pickoffs"), F.lit(0))
    cg = F.col("complete_game")
    perfect = cg & (F.col("hits") == 0) & (F.col("walks") == 0) & (hbp == 0)
    b = lambda c: c.cast("int")
    points = (w["strikeouts"] * F.col("strikeouts") + w["pickoffs"] * pko + w["hits"] * F.col("hits")
              + w["runs"] * F.col("runs") + w["earned_runs"] * F.col("earned_runs")
              + w["walks"] * F.col("walks")
              + w["decisions_saves"] * (F.col("wins") - F.col("losses") + F.col("saves") - F.col("blown_saves"))
              + w["full_innings"] * F.floor(F.col("innings_pitched"))
              + w["complete_game"] * b(cg) + w["cg_shutout"] * b(F.col("cg_shutout"))
              + w["cg_no_hitter"] * b(F.col("cg_no_hitter")) + w["perfect_game"] * b(perfect))
    out = p.select("player_id", "game_pk", "game_date", perfect.alias("perfect_game"),
                   F.col("cg_no_hitter").alias("no_hitter"), points.cast("double").alias("points"),
                   "team_id")
    return _one_per_player_game(out)


def _one_per_player_game(df: DataFrame) -> DataFrame:
    """A pitcher listed for two teams in one game keeps the line of the highest team id."""
    from dugout.operators.dedup import dedup_by_key
    return dedup_by_key(df, ["player_id", "game_pk"], ["team_id"], keep="last").drop("team_id")


# ------------------------------------------------------- DuckDB statements
#
# Fantasy batter scores over the landed ``boxscore_docs`` and
# ``schedule_docs`` tables, composed from the staged-batting and schedule
# statements and written independently of the plans above; tests compare them.

def _batter_sums_sql() -> str:
    from dugout.plans.boxscores import BOXSCORE_BATTING_SQL
    from dugout.plans.schedule import MAJOR_GAMES_SQL
    stats = ["hits", "doubles", "triples", "home_runs", "rbi", "runs", "walks", "hit_by_pitch",
             "stolen_bases", "strikeouts", "errors"]
    sums = ", ".join(f"coalesce(sum(b.{c}), 0) AS {c}" for c in stats)
    return f"""
SELECT b.player_id, b.game_pk, g.game_date, {sums}
FROM ({BOXSCORE_BATTING_SQL}) b JOIN ({MAJOR_GAMES_SQL}) g ON g.game_pk = b.game_pk
GROUP BY b.player_id, b.game_pk, g.game_date
"""


DK_BATTER_SCORES_SQL = f"""
SELECT player_id, game_pk, game_date, hits - doubles - triples - home_runs AS singles, doubles, triples,
       home_runs, rbi, runs, walks, hit_by_pitch, stolen_bases,
       (3 * (hits - doubles - triples - home_runs) + 5 * doubles + 8 * triples + 10 * home_runs
        + 2 * (rbi + runs + walks + hit_by_pitch) + 5 * stolen_bases)::DOUBLE AS points
FROM ({_batter_sums_sql()})
"""

ESPN_BATTER_SCORES_SQL = f"""
WITH s AS (SELECT *, hits - doubles - triples - home_runs AS singles FROM ({_batter_sums_sql()}))
SELECT player_id, game_pk, game_date, singles + 2 * doubles + 3 * triples + 4 * home_runs AS total_bases,
       (singles >= 1 AND doubles >= 1 AND triples >= 1 AND home_runs >= 1) AS cycle,
       0 AS gwrbi, 0 AS grand_slam,
       (hits + runs + singles + 2 * doubles + 3 * triples + 4 * home_runs + rbi + walks - strikeouts
        + stolen_bases - errors
        + CASE WHEN singles >= 1 AND doubles >= 1 AND triples >= 1 AND home_runs >= 1 THEN 10 ELSE 0 END
       )::DOUBLE AS points
FROM s
"""


def _pitcher_lines_sql() -> str:
    from dugout.plans.boxscores import STAGED_PITCHING_SQL
    from dugout.plans.schedule import MAJOR_GAMES_SQL
    return f"""
SELECT * FROM (
    SELECT p.*, g.game_date,
           p.complete_game AND p.shutout AS cg_shutout, p.complete_game AND p.hits = 0 AS cg_no_hitter,
           row_number() OVER (PARTITION BY p.player_id, p.game_pk ORDER BY p.team_id DESC) AS rn
    FROM ({STAGED_PITCHING_SQL}) p LEFT JOIN ({MAJOR_GAMES_SQL}) g ON g.game_pk = p.game_pk)
WHERE rn = 1
"""


DK_PITCHER_SCORES_SQL = f"""
SELECT player_id, game_pk, game_date, 2.25 * innings_pitched AS ip_points, strikeouts, wins, earned_runs, hits,
       walks, coalesce(hit_batsmen, 0) AS hit_batsmen, complete_game, cg_shutout AS shutout,
       cg_no_hitter AS no_hitter,
       (2.25 * innings_pitched + 2 * strikeouts + 4 * wins - 2 * earned_runs
        - 0.6 * (hits + walks + coalesce(hit_batsmen, 0)) + 2.5 * complete_game::INT
        + 2.5 * cg_shutout::INT + 5 * cg_no_hitter::INT)::DOUBLE AS points
FROM ({_pitcher_lines_sql()})
"""

ESPN_PITCHER_SCORES_SQL = f"""
SELECT player_id, game_pk, game_date,
       complete_game AND hits = 0 AND walks = 0 AND coalesce(hit_batsmen, 0) = 0 AS perfect_game,
       cg_no_hitter AS no_hitter,
       (strikeouts + coalesce(pickoffs, 0) - hits - runs - earned_runs - walks
        + 2 * (wins - losses + saves - blown_saves) + 3 * floor(innings_pitched)
        + 3 * complete_game::INT + 3 * cg_shutout::INT + 5 * cg_no_hitter::INT
        + 5 * (complete_game AND hits = 0 AND walks = 0 AND coalesce(hit_batsmen, 0) = 0)::INT)::DOUBLE
           AS points
FROM ({_pitcher_lines_sql()})
"""


def _game_totals_sql() -> str:
    from dugout.plans.boxscores import BATTING_LINES_SQL
    from dugout.plans.schedule import GAMES_SQL
    sums = ", ".join(f"sum(b.{c})::BIGINT AS {c}" for c in GAME_TOTAL_STATS)
    return f"""
WITH g AS (SELECT * FROM ({GAMES_SQL}))
SELECT t.game_pk, t.team_id, CASE WHEN t.team_id = g.home_team_id THEN 'home' ELSE 'away' END AS side,
       {", ".join(f"t.{c}" for c in GAME_TOTAL_STATS)}
FROM (SELECT b.game_pk, b.team_id, {sums}
      FROM ({BATTING_LINES_SQL}) b
      WHERE b.game_pk IN (SELECT game_pk FROM g WHERE sport_group = 1)
      GROUP BY b.game_pk, b.team_id) t
LEFT JOIN g ON g.game_pk = t.game_pk
"""


# DuckDB statement of the team game totals; tests compare it with the plan.
GAME_TOTALS_SQL = _game_totals_sql()
