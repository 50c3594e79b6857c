"""Layouts of tables compiled to projections, and the counts of what they change."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dugout.operators.conform import Derived, Field, Layout, Rule, conform_table, conformance_report

LAYOUT = Layout(
    key=("id",),
    fields=(Field("id", "bigint", "key_text", required=True), Field("low", "double"), Field("high", "double", bounds=(0, 10)), Field("code", "string", "inner.code"), Field("absent", "int")),
    rules=(Rule(("low", "high"), {"crossed": lambda v: v("low") > v("high"), "far": lambda v: v("high") - v("low") > 8}),),
    # declared before what it needs
    derived=(Derived("double_span", ("span",), lambda: 2 * F.col("span")), Derived("span", ("low", "high"), lambda: F.col("high") - F.col("low")),
             Derived("never", ("absent", "span"), lambda: F.lit(1)), Derived("nor_this", ("never",), lambda: F.lit(1))))


def rows(spark):
    return spark.createDataFrame([("1", 1.0, "3", ("a",), "x"), ("2.0", 4.0, "3", ("b",), "x"), ("3", 0.0, "9.5", (None,), "x"), ("4", 1.0, "11", None, "x"), ("five", float("nan"), "ten", None, None)],
                                 "key_text string, low double, high string, inner struct<code: string>, other string")


def test_values_that_do_not_conform_become_null(spark):
    found = conform_table(rows(spark), LAYOUT)
    assert {"id", "low", "high", "code", "inner", "other", "span", "double_span"} == set(found.columns)
    assert [tuple(r) for r in found.select("id", "low", "high", "code", "span", "double_span").collect()] == [
        (1, 1.0, 3.0, "a", 2.0, 4.0), (2, None, None, "b", None, None), (3, None, None, None, None, None), (4, 1.0, None, None, None, None), (None, None, None, None, None, None)]


def test_the_report_comes_from_the_write_itself(spark, tmp_path):
    df, path = rows(spark), str(tmp_path / "table")
    report = {(r.check, r.column): r.violations for r in conformance_report(df, LAYOUT, lambda seen: conform_table(df, LAYOUT, seen).where("id is not null"), path).collect()}
    assert {k: n for k, n in report.items() if n} == {
        ("rows_in", "*"): 5, ("rows_out", "*"): 4, ("coercion", "id"): 1, ("null", "id"): 1, ("coercion", "low"): 1, ("coercion", "high"): 1, ("bound", "high"): 1,
        ("crossed", "low,high"): 1, ("far", "low,high"): 1, ("missing", "absent"): 1, ("missing_input", "never <- absent"): 1, ("missing_input", "nor_this <- never"): 1}
    assert spark.read.parquet(path).count() == 4


def test_a_missing_key_column_is_an_error(spark):
    with pytest.raises(ValueError, match="id"):
        conform_table(rows(spark).drop("key_text"), LAYOUT)
    # a column that has its new name already is taken as it is
    assert conform_table(spark.range(3), LAYOUT).count() == 3
