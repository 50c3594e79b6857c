"""PA-event sets, linear weights and contact-quality predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dugout.functions.numeric import col

HIT_EVENTS = ("single", "double", "triple", "home_run")
TOTAL_BASES = {"single": 1, "double": 2, "triple": 3, "home_run": 4}

# Events that are not at-bats in the season batting line (a NULL event is no at-bat either).
NON_AB_EVENTS_SEASON = ("walk", "intent_walk", "hit_by_pitch", "sac_fly", "sac_bunt", "catcher_interf")
# Events that are not at-bats in splits and matchups: intentional walks count as at-bats here.
NON_AB_EVENTS_SPLITS = ("walk", "hit_by_pitch", "sac_bunt", "sac_fly", "sac_fly_double_play",
                        "catcher_interf")

# wOBA linear weights by event.
WOBA_WEIGHTS = {"walk": 0.69, "hit_by_pitch": 0.72, "single": 0.88, "double": 1.24,
                "triple": 1.56, "home_run": 2.00}
# Events left out of the wOBA denominator (a NULL event is left out too).
WOBA_EXCLUDED_EVENTS = ("intent_walk", "sac_bunt", "catcher_interf")
# wOBA scale used by wRC+.
WOBA_SCALE = 1.15

# Barrel definitions: the fixed band of the season tables, and the widening band of leaderboards.
BARREL_MIN_EV = 98.0
BARREL_FIXED_LA = (26.0, 30.0)
BARREL_WIDE_LA_START = (26.0, 30.0)
BARREL_WIDE_LA_LIMITS = (8.0, 50.0)
BARREL_WIDE_UPPER_SLOPE = 1.2
HARD_HIT_EV = 95.0


def is_event(events, *names) -> Column:
    return F.coalesce(F.lower(col(events)).isin(*names), F.lit(False))


def flag(cond: Column) -> Column:
    """Boolean (NULL as false) to 0/1."""
    return F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0)


def total_bases(events) -> Column:
    e = F.lower(col(events))
    expr = None
    for name, tb in TOTAL_BASES.items():
        expr = F.when(e == name, tb) if expr is None else expr.when(e == name, tb)
    return expr.otherwise(0)


def woba_weight(events) -> Column:
    e = F.lower(col(events))
    expr = None
    for name, w in WOBA_WEIGHTS.items():
        expr = F.when(e == name, w) if expr is None else expr.when(e == name, w)
    return expr.otherwise(0.0)


def woba_denominator(events) -> Column:
    e = F.lower(col(events))
    return F.when(e.isNotNull() & ~e.isin(*WOBA_EXCLUDED_EVENTS), 1).otherwise(0)


def is_at_bat(events, excluded=NON_AB_EVENTS_SEASON) -> Column:
    e = F.lower(col(events))
    return F.coalesce(e.isNotNull() & ~e.isin(*excluded), F.lit(False))


def barrel_fixed(ev="launch_speed", la="launch_angle") -> Column:
    """EV >= 98 with LA in 26..30 (NULL when EV or LA is missing)."""
    ev, la = col(ev), col(la)
    return (ev >= BARREL_MIN_EV) & la.between(*BARREL_FIXED_LA)


def barrel_widening(ev="launch_speed", la="launch_angle") -> Column:
    """EV >= 98 with an angle band widening with EV: from max(26 - d, 8) to
    min(30 + 1.2 d, 50), d = EV - 98."""
    ev, la = col(ev), col(la)
    d = ev - BARREL_MIN_EV
    lo = F.greatest(F.lit(BARREL_WIDE_LA_START[0]) - d, F.lit(BARREL_WIDE_LA_LIMITS[0]))
    hi = F.least(F.lit(BARREL_WIDE_LA_START[1]) + BARREL_WIDE_UPPER_SLOPE * d,
                 F.lit(BARREL_WIDE_LA_LIMITS[1]))
    return (ev >= BARREL_MIN_EV) & (la >= lo) & (la <= hi)
