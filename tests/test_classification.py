"""Pitch classification, outs and rate parsing on hand-built rows, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from dugout.functions.numeric import bool_flag, lenient_double, lenient_int, ratio
from dugout.functions.pitch import outs_on_event, pitch_class, pitch_flags


def test_pitch_class_is_case_insensitive_and_null_safe(spark):
    df = spark.createDataFrame(
        [("SWINGING_STRIKE", None), ("called_strike", "strikeout"), ("Hit_Into_Play", "home_run"),
         (None, None), ("pitchout", None), ("foul_bunt", None), ("BALL", "WALK")],
        "description string, events string")
    out = df.select(pitch_class("description").alias("c"),
                    *[v.alias(k) for k, v in pitch_flags("description", "events").items()]).collect()
    assert [r.c for r in out] == ["whiff", "called_strike", "in_play", None, "others", "bunt_strike", "ball"]
    assert out[0].is_whiff and out[0].is_swing
    assert out[2].is_bip and out[2].is_homerun and out[2].is_swing
    assert not any(out[3][k] for k in pitch_flags("description", "events"))
    assert out[6].is_walk and out[6].is_ball
    assert out[5].is_swing and not out[5].is_foul


def test_outs_by_event(spark):
    df = spark.createDataFrame([("triple_play",), ("GROUNDED_INTO_DOUBLE_PLAY",), ("sac_fly",),
                                ("single",), (None,)], "events string")
    assert [r[0] for r in df.select(outs_on_event("events")).collect()] == [3, 2, 1, 0, 0]


def test_lenient_parsing_of_feed_text(spark):
    df = spark.createDataFrame([(".---",), ("-.--",), ("2024.0",), ("3",), (" 7 ",), ("abc",), ("2.5",), (None,)],
                               "t string")
    rows = df.select(lenient_int("t").alias("i"), lenient_double("t").alias("d"),
                     bool_flag("t").alias("b")).collect()
    assert [r.i for r in rows] == [None, None, 2024, 3, 7, None, None, None]
    assert [r.d for r in rows] == [None, None, 2024.0, 3.0, 7.0, None, 2.5, None]
    assert [r.b for r in rows][3] is None and rows[0].b is None


def test_ratio_is_null_on_zero_denominator(spark):
    df = spark.createDataFrame([(1, 0), (1, None), (1, 4)], "n int, d int")
    assert [r[0] for r in df.select(ratio("n", "d")).collect()] == [None, None, 0.25]


def test_bool_flag_reads_zero_one(spark):
    df = spark.createDataFrame([("1",), ("0",), ("2",)], "t string")
    assert [r[0] for r in df.select(bool_flag(F.col("t"))).collect()] == [True, False, None]
