"""Forecasts against those that repeat each month of the year before."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from conftest import T0, edge_tables, frame
from pyspark.sql import functions as F

from ledgerline.jobs.batch import tables
from ledgerline.plans.forecast import country_months, sales_forecast, year_pattern
from ledgerline.sources.tables import SalesTables


def test_year_pattern_by_hand():
    totals = {(2021, 1): 60.0, (2021, 2): 40.0, (2022, 1): 80.0, (2022, 2): 120.0, (2023, 1): 999.0}
    found = year_pattern(totals, 2023)
    assert (found.last, found.before) == (1.0, 2.0)
    assert found.months[:3] == pytest.approx((0.5, 0.5, 0.0))
    assert year_pattern({}, 2023).months == (1 / 12,) * 12


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_better_than_repeating_the_year_before(spark, data_dir, folder):
    t = tables(spark, os.path.join(data_dir, folder))
    sold = {(r["country"], r["month"]): float(r["net"] or 0) for r in country_months(t).collect()}
    rows = sales_forecast(t).collect()
    assert len(rows) == 24 * len({country for country, _ in sold})
    assert all(0 <= r["forecast_sales"] < float("inf") for r in rows)
    past = [r for r in rows if r["month"].year == 2024]
    assert all(r["actual_sales"] == pytest.approx(sold.get((r["country"], r["month"]), 0)) for r in past)
    assert all(r["actual_sales"] is None for r in rows if r["month"].year == 2025)
    repeated = [sold.get((r["country"], r["month"].replace(year=2023)), 0) for r in past]
    error = sum(abs(r["forecast_sales"] - r["actual_sales"]) for r in past)
    assert error <= sum(abs(x - r["actual_sales"]) for x, r in zip(repeated, past))


def test_later_amounts_leave_a_forecast_as_it_is(spark):
    t = edge_tables(spark)
    late = frame(spark, "sales_orders", [(200, 1, 1, 1, "A", dt.date(2024, 2, 2), None, None, T0)])
    frames = dict(t.items()) | {"sales_orders": t.sales_orders.union(late)}
    found = []
    for price in ("10", "9000"):
        line = frame(spark, "order_details", [(200, 1, Decimal(price), 1, Decimal(0), T0)])
        changed = SalesTables(**frames | {"order_details": t.order_details.union(line)})
        found.append(sales_forecast(changed).where(F.year("month") == 2024).select("country", "month", "forecast_sales"))
    assert sorted(found[0].collect()) == sorted(found[1].collect())
