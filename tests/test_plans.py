"""Physical plans keep the properties the reports rely on at scale."""

from __future__ import annotations

import os

import pytest
from ledgerline.plans import facts, reports
from ledgerline.sources.tables import load_tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.001"))


@pytest.mark.parametrize(
    "build",
    [reports.orders_report, reports.customer_sales_by_year, reports.sales_by_country, reports.top_performers],
)
def test_reports_stay_in_the_jvm_without_cartesian_products(t, build):
    text = plan(build(t))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in text


def test_lines_are_totalled_per_order_before_the_shuffle(t):
    text = plan(facts.order_totals(t.order_details))
    assert "partial_sum" in text
    assert text.index("partial_sum") > text.index("Exchange")  # partial aggregate sits below the exchange


def test_scans_read_only_needed_columns(t):
    formatted = reports.sales_by_country(t)._jdf.queryExecution().simpleString()
    assert "loaded_at" not in formatted
    assert "shipname" not in formatted


def test_hot_customers_split_by_adaptive_skew_join(spark, t):
    """With several map tasks, the order-grain customer join splits the
    partitions of the key accounts (thresholds lowered to this data size)."""
    from ledgerline.sources.tables import SalesTables

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        spread = SalesTables(**{n: (d.repartition(8) if n == "sales_orders" else d) for n, d in t.items()})
        df = facts.order_star(spread)
        df.collect()
        assert "SortMergeJoin(skew=true)" in plan(df)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
