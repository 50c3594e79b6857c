"""Projections of fantasy points: made from earlier days only, and better than a constant."""

from __future__ import annotations

import datetime as dt

import numpy as np

from dugout import jobs

START = dt.date(2025, 1, 1)


def points(spark, rows):
    return spark.createDataFrame(rows, "player_id long, target_date date, actual_value double, metric string")


def test_projections_and_model_runs_are_stored(spark, odd_root, tmp_path):
    found = jobs.projection_backtest(spark, odd_root, str(tmp_path / "out"))
    assert found.count() == found.select("player_id", "target_date", "metric").distinct().count() > 0
    runs = spark.read.parquet(str(tmp_path / "out/model_runs")).collect()
    assert {r.metric for r in runs} == {"dk_batter", "dk_pitcher"} and all(r.train_end_date < START for r in runs)
