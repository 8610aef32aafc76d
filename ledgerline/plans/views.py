"""What the report viewer shows: trends, display text, the flag column, and
the grid's filtering, sorting and paging applied to the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.expressions import (
    exact_change,
    money_text,
    parse_decimal_comma,
    round_half_up,
    trend,
    trend_arrow,
)
from ledgerline.operators.browse import number_rows, paginate, sort_columns
from ledgerline.operators.joins import lookup_enrich, lookup_filter, lookup_miss
from ledgerline.session import reliable_checkpoint
from ledgerline.plans.reports import (
    AMOUNTS,
    YEAR,
    YEARS,
    country_sales_exact,
    customer_sales_by_year,
    customer_sales_exact,
    orders_report_exact,
)


def year_over_year(df: DataFrame, years: Sequence[int], prefix: str = "sales_", out: str = "trend_") -> DataFrame:
    """Add ``trend_<y>`` for each year after the first: ``up``, ``down`` or
    ``flat`` against the year before, on unrounded amounts (null and NaN count
    as 0).  Rows and their order are unchanged."""
    cols = [trend(f"{prefix}{cur}", f"{prefix}{prev}").alias(f"{out}{cur}") for prev, cur in zip(years, years[1:])]
    return df.select("*", *cols)


def customer_sales_trends(t, years: Sequence[int] = YEARS) -> DataFrame:
    """Yearly customer sales with an up/down/flat mark against the previous year."""
    return year_over_year(customer_sales_by_year(t, years), list(years))


def declining_customers(t, years: Sequence[int] = YEARS) -> DataFrame:
    """Customers whose last-year sales fell below the year before, with the drop."""
    prev, last = f"sales_{years[-2]}", f"sales_{years[-1]}"
    trends = customer_sales_trends(t, years)
    return trends.where(F.col(f"trend_{years[-1]}") == "down").select(
        "customer_name", prev, last,
        (F.coalesce(F.col(last), F.lit(0.0)) - F.coalesce(F.col(prev), F.lit(0.0))).alias("change"),
    )


def customer_sales_growth(t, years: Sequence[int] = (2020, 2021, 2022, 2023, 2024)) -> DataFrame:
    """Per customer name and year after the first: the year's sales, the year
    before, and the change as an amount (exact, null taken as 0).

    One pass: the yearly sums are laid out side by side, then each adjacent
    pair of years becomes a row.
    """
    exact = customer_sales_exact(t, years)
    pairs = [
        F.struct(
            F.lit(cur).alias("year"),
            F.col(f"sales_{cur}").alias("sales"),
            F.col(f"sales_{prev}").alias("previous"),
        )
        for prev, cur in zip(years, years[1:])
    ]
    rows = exact.select("customer_name", F.explode(F.array(*pairs)).alias("p"))

    return rows.select(
        "customer_name",
        F.col("p.year").cast("int").alias("year"),
        F.col("p.sales").cast("double").alias("sales"),
        F.col("p.previous").cast("double").alias("previous"),
        exact_change("p.sales", "p.previous").cast("double").alias("change"),
    )


def customer_trend_text(t, years: Sequence[int] = YEARS) -> DataFrame:
    """The yearly grid's cells as text: the first year as ``USD 1234.50``, the
    later years as ``1234.50 ↑`` / ``1234.50 ↓`` / ``1234.50 `` (flat).

    Text is rounded half-up from the exact sums; trends compare the amounts
    as published.  A null amount gives null text.
    """
    exact = customer_sales_exact(t, years)
    cols = [F.col("customer_name")]
    for i, y in enumerate(years):
        amount = F.col(f"sales_{y}")
        if i == 0:
            cols.append(money_text(amount, "USD ").alias(f"sales_{y}_text"))
        else:
            prev = F.col(f"sales_{years[i - 1]}")
            mark = trend(amount.cast("double"), prev.cast("double"))
            text = round_half_up(amount, 2).cast("decimal(38,2)").cast("string")
            cols.append(F.concat(text, F.lit(" "), trend_arrow(mark)).alias(f"cell_{y}"))
    return exact.select(*cols)


def orders_report_money_text(t) -> DataFrame:
    """The orders report with its amounts as ``USD 1234.50`` text (half-up from
    the exact amounts, no thousands separator); null stays null."""
    exact = orders_report_exact(t)
    return exact.select(*[money_text(c, "USD ").alias(c) if c in AMOUNTS else F.col(c) for c in exact.columns])


def map_series(df: DataFrame, location: str, value: str) -> DataFrame:
    """Shape rows into map points: ``location``, ``value`` and a ``$1,234.50`` label.

    ``value`` is the amount as published (a double), read back from its text
    form with a decimal comma allowed, which leaves a number unchanged.  The
    label rounds the exact amount half-up; null gives a null label.
    """
    amount = F.col(value)
    return df.select(
        F.col(location).alias("location"),
        parse_decimal_comma(amount.cast("double").cast("string")).alias("value"),
        money_text(amount, "$", grouping=True).alias("label"),
    )


def sales_map_series(t, year: int = YEAR) -> DataFrame:
    """Yearly country sales as map points."""
    return map_series(country_sales_exact(t, year), "country", f"sales_{year}")


def orders_grid_with_flags(report: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every orders-report row with the flag image of its (unchanged) country."""
    return lookup_enrich(report, lookup, "customer_country", "name", "image", "flag")


def orders_with_known_flag(report: DataFrame, lookup: DataFrame) -> DataFrame:
    """Orders-report rows whose country has a lookup entry, whatever its image."""
    return lookup_filter(report, lookup, "customer_country", "name")


def countries_without_flag(report: DataFrame, lookup: DataFrame) -> DataFrame:
    """Report countries (null included) with no lookup entry, and their row counts.

    Rows are counted per country first, so the lookup only meets one row per
    country.
    """
    per_country = report.groupBy("customer_country").agg(F.count(F.lit(1)).alias("report_rows"))
    return lookup_miss(per_country, lookup, "customer_country", "name")


ORDERS_SORT = (("customer_country", "asc"), ("billable_value", "desc"))


def sort_orders_report(report: DataFrame, order=ORDERS_SORT) -> DataFrame:
    """The report sorted by the chosen columns plus a full tiebreak, numbered from 1."""
    return number_rows(report, sort_columns(report, order))


def orders_report_page(report: DataFrame, page: int = 3, size: int = 20, order=ORDERS_SORT) -> DataFrame:
    """One page of the sorted orders report with row numbers and the total count."""
    return paginate(report, sort_columns(report, order), page, size)


def customer_sales_page(sales: DataFrame, page: int = 2, size: int = 10) -> DataFrame:
    """One page of yearly customer sales in report order (last year descending,
    then name), with row numbers and the total count."""
    last = [c for c in sales.columns if c.startswith("sales_")][-1]
    keys = [F.desc_nulls_last(last), F.asc_nulls_first("customer_name")]
    return paginate(sales, keys, page, size)


def top_performers_page(numbered: DataFrame, page: int = 1, size: int = 10) -> DataFrame:
    """One page of the top performers table in list-position order; ``row_no``
    is the list position and ``total_rows`` the table's row count."""
    first, last = (page - 1) * size + 1, page * size
    numbered = reliable_checkpoint(numbered)
    total = numbered.select(F.count(F.lit(1))).scalar()
    cols = [c for c in numbered.columns if c != "position"]
    return (
        numbered.where(F.col("position").between(first, last))
        .select(F.col("position").cast("long").alias("row_no"), *cols)
        .withColumn("total_rows", total)
        .orderBy("row_no")
    )
