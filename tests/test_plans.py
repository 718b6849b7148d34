"""Plan properties: no Python UDFs or Cartesian products in the contract table, pushed-down
period filters, and results that do not depend on the number of shuffle partitions."""

from __future__ import annotations

import pytest

from fleetmart.plans import feeds, mart, refresh
from tests.conftest import data_dir
from tests.oracle import normalized

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_contract_table_plan_is_jvm_only(spark):
    df = mart.build_contract_mart(mart.mart_inputs(spark, data_dir("sf0.01")))
    text = plan_text(df)
    for op in FORBIDDEN:
        assert op not in text, op
    assert "PushedFilters: [IsNotNull(DATE_FROM), EqualTo(DATE_FROM,2025-11-30)]" in text


@pytest.mark.parametrize("job", [feeds.feed_union,
                                 refresh.quality_violations])
def test_result_independent_of_partitioning(spark, job):
    src = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = normalized(job(spark, src).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = normalized(job(spark, src).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_result_independent_of_broadcasts(spark):
    src = data_dir("odd")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        small = normalized(feeds.feed_fleet_manual(spark, src).collect())
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert normalized(feeds.feed_fleet_manual(spark, src).collect()) == small
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_reported_contracts_drop_out_before_the_vehicle_join(spark):
    df = mart.build_contract_mart(mart.mart_inputs(spark, data_dir("sf0.01")))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    stock = plan[plan.index("LeftAnti"):]
    assert "vehicleRegPlateNumber" not in stock.split("LeftAnti")[0]
    assert plan.index("LeftOuter") < plan.index("LeftAnti")
