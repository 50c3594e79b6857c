"""The full build writes to a named folder that later sessions can open."""

from __future__ import annotations

from dugout import jobs
from dugout.plans.build import sized_in_memory, stored_warehouse


def test_build_can_be_opened_and_has_late_run_values(spark, small_root, tmp_path):
    out = str(tmp_path / "warehouse")
    tables = {r["table"]: r["rows"] for r in jobs.warehouse_build(spark, small_root, out).collect()}
    assert {"pitch_shape_features", "pitch_type_profile", "game_pitch_profile"} <= tables.keys()
    facts = stored_warehouse(spark, small_root, out).fact_pitch
    assert facts.count() == tables["fact_pitch"]
    late = jobs.run_value_backfill(spark, small_root).withColumnsRenamed(
        {"at_bat_number": "game_counter", "delta_run_exp": "late"})
    both = facts.join(late, ["game_pk", "game_counter", "pitch_number"])
    assert both.count() == facts.count()
    assert both.where("not (delta_run_exp <=> late)").count() == 0


def test_tables_with_small_files_are_not_sent_whole_during_a_build(spark, tmp_path):
    path, limit = str(tmp_path / "rows"), "spark.sql.autoBroadcastJoinThreshold"
    spark.range(20_000).write.parquet(path)
    size, before = sum(p.stat().st_size for p in (tmp_path / "rows").glob("*.parquet")), spark.conf.get(limit)
    plan = lambda: spark.read.parquet(path).join(spark.read.parquet(path), "id")._jdf.queryExecution().executedPlan().toString()
    spark.conf.set(limit, str(2 * size))
    try:
        with sized_in_memory(spark):
            assert "BroadcastHashJoin" not in plan()
        assert "BroadcastHashJoin" in plan()
    finally:
        spark.conf.set(limit, before)
