"""Pitch-result and PA-event classification.

The class and flag rules follow the tracking feed's description vocabulary,
compared case-insensitively.  A NULL description gives a NULL class but false
flags, so counts of flags never go NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dugout.functions.numeric import col

# Description vocabulary for each pitch-result class.
WHIFF_DESCRIPTIONS = ("swinging_strike", "swinging_strike_blocked", "foul_tip")
CALLED_STRIKE_DESCRIPTIONS = ("called_strike",)
AUTOMATIC_STRIKE_DESCRIPTIONS = ("automatic_strike",)
BALL_DESCRIPTIONS = ("ball", "blocked_ball", "automatic_ball")
IN_PLAY_DESCRIPTIONS = ("hit_into_play",)
FOUL_DESCRIPTIONS = ("foul",)
HIT_BY_PITCH_DESCRIPTIONS = ("hit_by_pitch",)
BUNT_STRIKE_DESCRIPTIONS = ("bunt_foul_tip", "foul_bunt", "missed_bunt")

# PA events behind the walk, strikeout and home-run flags.
WALK_EVENTS = ("walk", "intent_walk")
STRIKEOUT_EVENTS = ("strikeout", "strikeout_double_play")
HOME_RUN_EVENTS = ("home_run",)

# Outs recorded by a PA's final event; any other event records none.
OUTS_BY_EVENT = {
    "triple_play": 3,
    "double_play": 2, "strikeout_double_play": 2, "grounded_into_double_play": 2,
    "field_out": 1, "strikeout": 1, "force_out": 1, "sac_bunt": 1, "sac_fly": 1,
    "fielders_choice": 1, "fielders_choice_out": 1,
}


def _in(c: Column, values) -> Column:
    return F.coalesce(c.isin(*values), F.lit(False))


def pitch_class(description) -> Column:
    d = F.lower(col(description))
    return (F.when(d.isNull(), F.lit(None).cast("string"))
            .when(d.isin(*WHIFF_DESCRIPTIONS), "whiff")
            .when(d.isin(*CALLED_STRIKE_DESCRIPTIONS), "called_strike")
            .when(d.isin(*AUTOMATIC_STRIKE_DESCRIPTIONS), "automatic_strike")
            .when(d.isin(*BALL_DESCRIPTIONS), "ball")
            .when(d.isin(*IN_PLAY_DESCRIPTIONS), "in_play")
            .when(d.isin(*FOUL_DESCRIPTIONS), "foul")
            .when(d.isin(*HIT_BY_PITCH_DESCRIPTIONS), "hit_by_pitch")
            .when(d.isin(*BUNT_STRIKE_DESCRIPTIONS), "bunt_strike")
            .otherwise("others"))


# Result flags: the column each one looks at and the values that set it.
FLAGS = {
    "is_whiff": ("description", WHIFF_DESCRIPTIONS),
    "is_swing": ("description", WHIFF_DESCRIPTIONS + IN_PLAY_DESCRIPTIONS + FOUL_DESCRIPTIONS + BUNT_STRIKE_DESCRIPTIONS),
    "is_called_strike": ("description", CALLED_STRIKE_DESCRIPTIONS),
    "is_ball": ("description", BALL_DESCRIPTIONS),
    "is_bip": ("description", IN_PLAY_DESCRIPTIONS),
    "is_foul": ("description", FOUL_DESCRIPTIONS),
    "is_walk": ("events", WALK_EVENTS),
    "is_strikeout": ("events", STRIKEOUT_EVENTS),
    "is_homerun": ("events", HOME_RUN_EVENTS),
}


def pitch_flag(name: str, description="description", events="events") -> Column:
    """One of the boolean result flags, never NULL."""
    source, values = FLAGS[name]
    return _in(F.lower(col(description if source == "description" else events)), values)


def pitch_flags(description, events) -> dict[str, Column]:
    """The nine boolean result flags, never NULL."""
    return {name: pitch_flag(name, description, events) for name in FLAGS}


def outs_on_event(events) -> Column:
    e = F.lower(col(events))
    expr = F.lit(0)
    chain = None
    for name, outs in OUTS_BY_EVENT.items():
        chain = (F.when(e == name, F.lit(outs)) if chain is None
                 else chain.when(e == name, F.lit(outs)))
    return chain.otherwise(expr) if chain is not None else expr
