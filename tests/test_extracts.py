"""Extracts of different layouts are told apart, read together, and unreadable files passed over."""

from __future__ import annotations

import datetime as dt

from dugout.plans.pitches import extract_manifest


def test_extracts_in_one_table_have_hashes_of_their_own_columns(spark):
    feed = spark.createDataFrame([("a", 1, "2024-04-01", 1.0), ("a", 2, "2024-04-01", None), ("b", 1, "2024-04-02", None), ("c", 1, "2024-04-02", 2.0)],
                                 "extract_file string, file_row long, game_date string, spin_axis double")
    found = {r.extract_file: r.schema_hash for r in extract_manifest(feed).collect()}
    assert found["a"] == found["c"] != found["b"]


def test_landed_rows_are_counted_without_sorting_them(spark):
    feed = spark.createDataFrame([("a", 1, "2024-04-02", 1.0), ("a", 2, None, None), ("a", 3, "2024-04-01", None)],
                                 "extract_file string, file_row long, game_date string, spin_axis double")
    found = extract_manifest(feed)
    assert [(r.start_date, r.end_date, r.row_count) for r in found.collect()] == [(dt.date(2024, 4, 1), dt.date(2024, 4, 2), 3)]
    plan = extract_manifest(feed)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan[plan.rindex("Exchange"):]
