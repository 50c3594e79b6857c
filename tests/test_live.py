"""The live-feed stream: micro-batches, replays and restarts give the batch result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dugout import jobs
from dugout.sources.landed import landed_path
from dugout.streaming import live


def _batch(spark, path):
    parsed = live.parse_snapshots(spark.read.parquet(path))
    return (live.live_pitches(live.pitch_events(parsed)),
            live.live_batted_balls(live.batted_events(parsed)),
            live.live_game_state(live.snapshot_headers(parsed)))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_in_many_batches_equals_batch_and_restart_changes_nothing(spark, odd_root, tmp_path):
    snapshots = spark.read.parquet(landed_path(odd_root, "live_snapshots"))
    landing = str(tmp_path / "landing")
    # Land the snapshots as several files, as a poller would over time.
    snapshots.withColumn("_part", F.col("snapshot_id") % 4).write.partitionBy("_part").parquet(
        str(tmp_path / "split"))
    os.makedirs(landing)
    for i, part in enumerate(sorted(p for p in os.listdir(tmp_path / "split") if p.startswith("_part="))):
        spark.read.parquet(str(tmp_path / "split" / part)).coalesce(1).write.parquet(
            os.path.join(landing, f"batch{i}"))
    files_root = str(tmp_path / "files")
    os.makedirs(files_root)
    for i in range(4):
        d = os.path.join(landing, f"batch{i}")
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.link(os.path.join(d, f), os.path.join(files_root, f"snap{i}.parquet"))
    state = str(tmp_path / "state")
    live.run_live_ingest(spark, files_root, state, max_files_per_trigger=1)
    want = dict(zip(live.MERGED, _batch(spark, landed_path(odd_root, "live_snapshots"))))
    for name, rows in want.items():
        assert _same(live.run_live_merge(spark, state, name), rows)
    # A restart over the same files processes nothing new and keeps the result.
    stored = {p: p.stat().st_mtime_ns for p in (tmp_path / "state").glob("live_*/*/*.parquet")}
    live.run_live_ingest(spark, files_root, state, max_files_per_trigger=1)
    for name, rows in want.items():
        assert _same(live.run_live_merge(spark, state, name), rows)
    assert stored and stored == {p: p.stat().st_mtime_ns for p in (tmp_path / "state").glob("live_*/*/*.parquet")}


def test_a_trigger_passes_on_only_the_games_that_changed(spark, tmp_path, monkeypatch):
    # made-up headers of three games, then a late one and a correction
    def land(batch, *rows):
        (spark.createDataFrame(list(rows), "game_pk long, ingested_at string, snapshot_id long, is_malformed boolean, home_team_id int, away_team_id int, status string")
         .withColumn("ingested_at", F.to_timestamp("ingested_at")).write.parquet(str(tmp_path / f"headers/batch_id={batch}")))

    seen = []
    merge = live.BlockTable.merge
    monkeypatch.setattr(live.BlockTable, "merge", lambda self, rows, how: (seen.append(sorted(r.game_pk for r in rows.collect())), merge(self, rows, how))[1])
    land(0, *[(g, "2025-05-01 10:00:00", g, False, 10, 20, "Live") for g in (1, 2, 3)])
    live.run_live_merge(spark, str(tmp_path), "headers")
    land(1, (2, "2025-05-01 11:00:00", 4, False, 10, 20, "Final"), (3, "2025-05-01 09:00:00", 5, False, 10, 20, "Preview"))
    found = {r.game_pk: r.status for r in live.run_live_merge(spark, str(tmp_path), "headers").collect()}
    assert [x for x in seen if x] == [[1, 2, 3], [2, 3]] and found == {1: "Live", 2: "Final", 3: "Live"}


def test_malformed_snapshots_are_counted_not_fatal(spark, odd_root):
    parsed = live.parse_snapshots(spark.read.parquet(landed_path(odd_root, "live_snapshots")))
    counts = live.malformed_snapshots(live.snapshot_headers(parsed)).collect()[0]
    assert counts.snapshots > 0 and counts.malformed >= 0


def test_game_state_flags_final_games(spark):
    headers = spark.createDataFrame(
        [(1, "2025-05-01 10:00:00", 1, False, 10, 20, "Live"),
         (1, "2025-05-01 11:00:00", 2, False, 10, 20, "Final"),
         (1, "2025-05-01 12:00:00", 3, True, None, None, None),
         (2, "2025-05-01 10:00:00", 4, True, None, None, None)],
        "game_pk long, ingested_at string, snapshot_id long, is_malformed boolean, "
        "home_team_id int, away_team_id int, status string").withColumn(
        "ingested_at", F.to_timestamp("ingested_at"))
    rows = {r.game_pk: r for r in live.live_game_state(headers).collect()}
    assert rows[1].status == "Final" and rows[1].is_active is False
    assert rows[2].status == "Preview" and rows[2].is_active is True
    assert str(rows[1].last_ingested_at).startswith("2025-05-01 12:00")


def test_live_balls_are_placed_in_earlier_games_only(spark):
    # made-up exit velocities: 1 to 100 in earlier games, 120 on the day itself
    history = spark.createDataFrame([(7, "2025-04-01", float(v)) for v in range(1, 101)] + [(7, "2025-05-01", 120.0), (7, "2025-04-02", None)],
                                    "batter long, game_date string, launch_speed double")
    balls = spark.createDataFrame([(1, k, b, v, "2025-05-01") for k, (b, v) in enumerate(
        [(7, 100.0), (7, 99.5), (7, 96.0), (7, 50.0), (8, 90.0)])],
        "game_pk long, at_bat_index int, batter_id long, launch_speed double, game_date string")
    found = live.live_context(balls, history).orderBy("at_bat_index").collect()
    assert [(r.history_count, r.history_max, r.percentile, r.caption) for r in found] == [
        (100, 100.0, 100.0, "career high"), (100, 100.0, 99.0, "top 1%"), (100, 100.0, 96.0, "96.0th percentile"),
        (100, 100.0, 50.0, None), (0, None, None, None)]


def test_every_live_ball_has_one_row_of_context(spark, odd_root):
    context, balls = jobs.live_context(spark, odd_root), jobs.live_batted_balls(spark, odd_root)
    assert _same(context.select("game_pk", "at_bat_index", "launch_speed"),
                 balls.where("launch_speed is not null").select("game_pk", "at_bat_index", "launch_speed"))
    assert context.where("history_count > 0").count() > 0
