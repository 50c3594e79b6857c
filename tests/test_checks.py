"""Generic data-quality operators and schema alignment on hand-built rows."""

from __future__ import annotations

from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from dugout.operators.checks import (domain_violations, duplicate_keys, invalid_identifiers, null_rates,
                                     undersized_groups)
from dugout.operators.conform import align_to_schema


def _df(spark):
    return spark.createDataFrame(
        [(1, "AA", 11, 0.5, "ann"), (1, "XX", 15, float("nan"), " "), (0, None, None, None, None),
         (2, "ROK", 16, 1.0, "bo")],
        "player_id int, level string, sport_id int, x double, name string")


def test_counts_of_each_check(spark):
    df = _df(spark)
    dom = {r.check: r.violations for r in domain_violations(
        df, {"level": ["AA", "ROK"], "sport_id": (11, 14)}).collect()}
    assert dom == {"domain_level": 1, "domain_sport_id": 2}
    ids = {r.check: r.violations for r in invalid_identifiers(df, ["player_id"], ["name"]).collect()}
    assert ids == {"invalid_player_id": 1, "blank_name": 2}
    nulls = {r.column: r.nulls for r in null_rates(df, ["x", "level"]).collect()}
    assert nulls == {"x": 2, "level": 1}
    assert [tuple(r) for r in duplicate_keys(df, ["player_id"]).collect()] == [(1, 2)]
    assert sorted(r.player_id for r in undersized_groups(df, ["player_id"], 2).collect()) == [0, 2]


def test_align_to_schema_adds_drops_orders_and_blanks(spark):
    df = spark.createDataFrame([("", "7", "extra")], "b string, a string, z string")
    schema = StructType([StructField("a", IntegerType()), StructField("b", StringType()),
                         StructField("c", DoubleType())])
    out = align_to_schema(df, schema)
    assert out.schema == schema
    assert tuple(out.collect()[0]) == (7, None, None)
