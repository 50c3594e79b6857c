"""Data that lands while a session runs is seen by the next job."""

from __future__ import annotations

from pyspark.sql import functions as F

from dugout import jobs
from dugout.sources.landed import landed_path
from dugout.streaming import live


def test_games_that_land_later_join_the_game_dimension(spark, small_root, tmp_path):
    landed = spark.read.parquet(landed_path(small_root, "schedule_docs"))
    cut = landed.approxQuantile("doc_id", [0.5], 0.0)[0]
    path = str(tmp_path / "schedule_docs.parquet")
    landed.where(F.col("doc_id") <= cut).write.parquet(path)
    before = jobs.dim_game(spark, str(tmp_path)).count()
    landed.where(F.col("doc_id") > cut).write.mode("append").parquet(path)
    assert before < jobs.dim_game(spark, str(tmp_path)).count() == jobs.dim_game(spark, small_root).count()


def test_a_live_file_that_is_rewritten_is_read_again(spark, odd_root, tmp_path):
    rows = spark.read.parquet(landed_path(odd_root, "live_snapshots")).toPandas()
    path, state = tmp_path / "live_snapshots.parquet", str(tmp_path / "state")
    for part in (rows[: len(rows) // 3], rows, rows):
        part.to_parquet(path, coerce_timestamps="us")
        live.run_live_ingest(spark, str(path), state)
        read = live.read_events(spark, state, "headers").select("snapshot_id").distinct().count()
        assert read == part["snapshot_id"].nunique()
