"""Relations that must hold between the jobs on the same tables."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import pytest
from conftest import bag
from pyspark.sql import functions as F

from ledgerline.jobs import batch
from ledgerline.plans import audits, facts, reports, views
from ledgerline.sources.tables import SalesTables, load_tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def t(spark, tables_dir):
    return load_tables(spark, tables_dir)


def _sum(df, col) -> Decimal:
    return df.agg(F.sum(col)).first()[0] or Decimal(0)


def test_yearly_customer_and_country_totals_agree(t):
    customers = reports.customer_sales_exact(t)
    country = reports.country_sales_exact(t, 2023)
    assert _sum(customers, "sales_2023") == _sum(country, "sales_2023")


def test_reconciliation_matches_yearly_sums(spark, t, tables_dir):
    recon = {r["year"]: r for r in audits.reconcile_year_totals(t).collect()}
    customers = reports.customer_sales_exact(t)
    for y in (2021, 2022, 2023):
        assert recon[y]["lines_total"] == pytest.approx(float(_sum(customers, f"sales_{y}")), rel=1e-12)


def test_known_and_unknown_lines_split_all_lines(t):
    known = facts.known_product_lines(t.order_details, t.products)
    unknown = facts.unknown_product_lines(t.order_details, t.products)
    assert bag(known) + bag(unknown) == bag(t.order_details)


def test_flag_grid_keeps_every_report_row(spark, t, tables_dir):
    report = reports.orders_report(t)
    lookup = batch.flag_lookup(spark, tables_dir)
    grid = views.orders_grid_with_flags(report, lookup)
    assert grid.count() == report.count()
    names = {r["name"] for r in lookup.collect()}
    with_entry = Counter(tuple(r)[:-1] for r in grid.collect() if r["customer_country"] in names)
    assert bag(views.orders_with_known_flag(report, lookup)) == with_entry


def test_filters_return_subsets(spark, tables_dir):
    report = bag(batch.orders_report(spark, tables_dir))
    filtered = bag(batch.filter_orders_report(spark, tables_dir))
    assert not filtered - report
    sales = bag(batch.customer_sales_by_year(spark, tables_dir))
    assert not bag(batch.filter_customer_sales(spark, tables_dir)) - sales


def test_country_by_year_agrees_with_country_report(t):
    long = {r["country"]: r["sales"] for r in reports.sales_by_country_by_year(t).collect() if r["year"] == 2023}
    for r in reports.sales_by_country(t).collect():
        if r["sales_2023"]:
            assert long[r["country"]] == pytest.approx(r["sales_2023"], rel=1e-12)


def test_results_do_not_depend_on_partitioning(t):
    scattered = SalesTables(**{name: df.repartition(7) for name, df in t.items()})
    single = SalesTables(**{name: df.coalesce(1) for name, df in t.items()})
    for build in (reports.orders_report, reports.customer_sales_by_year, reports.top_performers_long):
        assert bag(build(scattered)) == bag(build(single))
