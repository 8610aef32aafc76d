"""Monthly sales forecasts per country.

A single country's months are few and uneven, so only its level is taken from
its own sales; the growth and the shape of the year come from the whole
business.  Each forecast of a year uses sales of earlier years alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.facts import order_totals
from ledgerline.session import reliable_checkpoint
from ledgerline.sources.tables import SalesTables


@dataclass(frozen=True)
class YearPattern:
    """Next year's sales of a country are ``last * (its last year) + before *
    (the year before that)``, spread over the months by ``months``."""

    last: float
    before: float
    months: tuple[float, ...]


def year_pattern(totals: Mapping[tuple[int, int], float], year: int) -> YearPattern:
    """Growth and seasons for ``year`` from the business's ``(year, month)`` totals.

    Growth is last year's against the year before; a month's share is its mean
    share over all earlier years.  Years without sales are passed over: without
    two years there is no growth, without any the months are equal.
    """
    sums: dict[int, float] = {}
    for (y, _), amount in totals.items():
        if y < year:
            sums[y] = sums.get(y, 0.0) + amount
    sold = [y for y in sums if sums[y] > 0]
    shares = [sum(totals.get((y, m), 0.0) / sums[y] for y in sold) / len(sold) if sold else 1 / 12 for m in range(1, 13)]
    if year - 1 in sold and year - 2 in sold:
        growth = sums[year - 1] / sums[year - 2]
        return YearPattern(growth / 2, growth**2 / 2, tuple(shares))
    return YearPattern(1.0, 0.0, tuple(shares))


def country_months(t: SalesTables) -> DataFrame:
    """Exact net sales per raw country and month of the order date."""
    orders = t.sales_orders.select("orderid", "custid", F.trunc("orderdate", "month").alias("month"))
    per_customer = order_totals(t.order_details).join(orders, "orderid").groupBy("custid", "month").agg(F.sum("net").alias("net"))
    return (
        per_customer.join(t.customers.select("custid", "country"), "custid")
        .groupBy("country", "month")
        .agg(F.sum("net").alias("net"))
    )


def sales_forecast(t: SalesTables, years: Sequence[int] = (2024, 2025), known_until: int = 2024) -> DataFrame:
    """Per country with any sales line and month of ``years``: what was sold (null
    after ``known_until``) and what earlier years let expect, never below 0."""
    sales = reliable_checkpoint(country_months(t))
    months = sales.groupBy("month").agg(F.sum("net").cast("double").alias("net")).collect()  # one row per month
    totals = {(r["month"].year, r["month"].month): r["net"] or 0.0 for r in months}

    def sold(first: str, past: str):
        return F.coalesce(F.sum(F.when(F.col("month").between(F.lit(first).cast("date"), F.lit(past).cast("date")), F.col("net"))), F.lit(0)).cast("double")

    rows, sums = [], {}
    for year in years:
        pattern = year_pattern(totals, year)
        for y in (year - 2, year - 1):
            sums[f"y{y}"] = sold(f"{y}-01-01", f"{y}-12-01")
        level = F.greatest(F.lit(0.0), pattern.last * F.col(f"y{year - 1}") + pattern.before * F.col(f"y{year - 2}"))
        for m, share in enumerate(pattern.months, 1):
            month = f"{year}-{m:02d}-01"
            sums[month] = sold(month, month)
            actual = F.col(f"`{month}`") if year <= known_until else F.lit(None).cast("double")
            rows.append(F.struct(
                F.lit(month).cast("date").alias("month"), actual.alias("actual_sales"), (level * max(share, 0.0)).alias("forecast_sales")
            ))
    wide = sales.groupBy("country").agg(*(total.alias(name) for name, total in sums.items()))
    return wide.select("country", F.inline(F.array(*rows)))
