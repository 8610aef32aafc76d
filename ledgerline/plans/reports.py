"""The four published reports and the steps between them.

Amounts are summed as exact decimals and turned into doubles only in the
final projection, so results do not depend on summation order.  Each report
has an ``*_exact`` form that keeps the decimals, for display text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.expressions import canonical_country, date_text, display_name, to_double
from ledgerline.operators.aggregates import (
    billable_totals,
    pivot_lists,
    positions_in_lists,
    sum_by_year,
)
from ledgerline.operators.joins import broadcast_if_small
from ledgerline.operators.ranking import top_n_with_ties
from ledgerline.plans.facts import REPORT_GROUP, billed_orders, customer_year_totals
from ledgerline.session import reliable_checkpoint
from ledgerline.sources.tables import SalesTables

YEARS = (2021, 2022, 2023)
YEAR = 2023
TOP_N = 10

AMOUNTS = ("freight_value", "order_value", "billable_value")


def orders_report_exact(t: SalesTables) -> DataFrame:
    """The orders report with its three amounts still exact decimals."""
    return orders_report_from_billed(billed_orders(t))


def orders_report_from_billed(billed: DataFrame) -> DataFrame:
    """The orders report (exact amounts) from rows holding the nine group values
    with a ``freight`` and a ``net``: single orders, or partial group totals
    whose freight is already a maximum and net already a sum."""
    grouped = billable_totals(billed, REPORT_GROUP, charge="freight", amount="net")
    return grouped.select(
        F.col("companyname").alias("customer_name"),
        F.col("contactname").alias("customer_contact_name"),
        canonical_country("country").alias("customer_country"),
        F.col("employee_name"),
        F.col("title").alias("employee_title"),
        F.col("shipper_name"),
        F.col("shipname").alias("ship_name"),
        date_text("orderdate").alias("order_date"),
        date_text("requireddate").alias("delivery_date"),
        F.col("charge_max").alias("freight_value"),
        F.col("amount_sum").alias("order_value"),
        F.col("billable").alias("billable_value"),
    )


def as_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turn the exact amount ``columns`` into doubles, the published type."""
    return df.select(*[to_double(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def orders_report(t: SalesTables) -> DataFrame:
    """Bill each group of orders: freight, net value and billable value.

    Orders agreeing on customer name, contact, raw country, employee name,
    title, shipper, ship name, order date and required date form one group:
    their lines add up and only the largest freight is billed.  The country
    is spelled out after grouping, so ``UK`` and ``United Kingdom`` stay apart.
    Row order is not defined.
    """
    return as_doubles(orders_report_exact(t), AMOUNTS)


def customer_sales_exact(t: SalesTables, years: Sequence[int] = YEARS) -> DataFrame:
    """Exact net sales per company name and year (unordered)."""
    return customer_sales_from_totals(customer_year_totals(t), years)


def customer_sales_from_totals(totals: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Yearly sales per company name from ``(companyname, year, net)`` totals
    at any finer grain (per customer, or partial totals of a stream)."""
    return sum_by_year(totals, ["companyname"], "year", "net", years).withColumnRenamed(
        "companyname", "customer_name"
    )


def order_by_last_year(sales: DataFrame, key: str, years: Sequence[int]) -> DataFrame:
    cols = [f"sales_{y}" for y in years]
    return as_doubles(sales, cols).orderBy(F.desc_nulls_last(cols[-1]), F.asc_nulls_first(key))


def customer_sales_by_year(t: SalesTables, years: Sequence[int] = YEARS) -> DataFrame:
    """Net sales per customer name in each year, largest last-year sales first.

    Customers sharing a name merge.  A name with lines only in other years
    shows 0.  Ties in the last year are ordered by name.
    """
    return order_by_last_year(customer_sales_exact(t, years), "customer_name", years)


def country_sales_exact(t: SalesTables, year: int = YEAR) -> DataFrame:
    return country_sales_from_totals(customer_year_totals(t), year)


def country_sales_from_totals(totals: DataFrame, year: int = YEAR) -> DataFrame:
    """Sales per raw country in ``year`` from ``(country, year, net)`` totals."""
    return sum_by_year(totals, ["country"], "year", "net", [year])


def sales_by_country(t: SalesTables, year: int = YEAR) -> DataFrame:
    """Net sales to each raw customer country in one year, largest first.

    Countries are not renamed: ``UK`` and ``United Kingdom`` are two rows.
    """
    return order_by_last_year(country_sales_exact(t, year), "country", [year])


def sales_by_country_by_year(t: SalesTables) -> DataFrame:
    """Net sales per raw country and calendar year, over the whole history."""
    totals = customer_year_totals(t)
    return (
        totals.groupBy("country", "year")
        .agg(F.sum("net").cast("double").alias("sales"))
        .select("country", F.col("year").cast("int").alias("year"), "sales")
    )


def customer_scores(t: SalesTables, year: int = YEAR) -> DataFrame:
    """Every customer with a sales line, any year, scored by exact net sales in ``year``."""
    totals = customer_year_totals(t)
    return sum_by_year(totals, ["custid", "companyname"], "year", "net", [year], prefix="score_").withColumnRenamed(
        f"score_{year}", "score"
    )


def top_customers_with_ties(t: SalesTables, year: int = YEAR, n: int = TOP_N) -> DataFrame:
    """The year's ``n`` biggest customers by net sales, ties at the cutoff kept."""
    top = top_n_with_ties(customer_scores(t, year), "score", n)
    return top.select(
        "custid", "companyname", F.col("score").cast("double").alias(f"sales_{year}"), "rank"
    )


def top_customers_per_year(t: SalesTables, years: Sequence[int] = (2020, 2021, 2022, 2023, 2024), n: int = TOP_N) -> DataFrame:
    """For every year, the ``n`` biggest customers with ties.

    Candidates are the same each year (customers with any sales line); each
    scores its sales in that year, 0 when none.
    """
    totals = customer_year_totals(t)
    # One pass: a conditional sum per reported year, then one row per
    # candidate and year (0 where the candidate had no sales that year).
    wide = sum_by_year(totals, ["custid", "companyname"], "year", "net", years, prefix="y")
    scored = wide.unpivot(["custid", "companyname"], [f"y{y}" for y in years], "year", "score").select(
        "custid", "companyname", F.substring("year", 2, 4).cast("int").alias("year"), "score"
    )
    top = top_n_with_ties(scored, "score", n, by=["year"])
    return top.select(
        F.col("year").cast("int"), "custid", "companyname", F.col("score").cast("double").alias("sales"), "rank"
    )


def _served_top_customers(t: SalesTables, year: int, n: int) -> DataFrame:
    # The top set is small except when a year ties at zero; materialise it
    # once so the size check and the join do not recompute the ranking.
    top = reliable_checkpoint(top_customers_with_ties(t, year, n).select("custid", "companyname"))
    top = broadcast_if_small(top)
    employees = broadcast_if_small(t.employees.select("empid", display_name().alias("employee_name")))
    return (
        t.sales_orders.select("orderid", "custid", "empid", "orderdate")
        .join(top, "custid")
        .join(employees, "empid")
    )


def top_customer_orders(t: SalesTables, year: int = YEAR, n: int = TOP_N) -> DataFrame:
    """Every order, any year, of the top customers, with the employee who took it.

    Orders without lines count; orders whose employee is unknown drop out.
    """
    return _served_top_customers(t, year, n).select("orderid", "custid", "companyname", "employee_name", "orderdate")


def employee_customer_tenure(t: SalesTables, year: int = YEAR, n: int = TOP_N) -> DataFrame:
    """Per employee and top customer: the first and last year the
    employee took one of its orders, and how many orders (any year, with or
    without lines)."""
    orders = _served_top_customers(t, year, n)
    order_year = F.year("orderdate")
    return orders.groupBy("empid", "employee_name", "custid", "companyname").agg(
        F.min(order_year).cast("int").alias("first_year"),
        F.max(order_year).cast("int").alias("last_year"),
        F.count(F.lit(1)).alias("orders"),
    )


def employee_customer_pairs(t: SalesTables, year: int = YEAR, n: int = TOP_N) -> DataFrame:
    """Distinct ``(employee_name, custid)`` pairs among the top customers' orders."""
    return top_customer_orders(t, year, n).select("employee_name", "custid").distinct()


def top_performers_long(t: SalesTables, year: int = YEAR, n: int = TOP_N) -> DataFrame:
    """Employee lists of the top customers, one row per company name and position.

    A list holds the distinct employee names per top customer id; top
    customers sharing a company name share one list, so a name may repeat.
    Positions follow ascending binary order of the name, nulls first.
    """
    pairs = top_customer_orders(t, year, n).select("companyname", "custid", "employee_name").distinct()
    listed = positions_in_lists(pairs.select("companyname", "employee_name"), "companyname", "employee_name")
    return listed.select(
        F.col("companyname").alias("customer_name"), "position", "employee_name"
    )


def top_performers_by_year(
    t: SalesTables,
    years: Sequence[int] = (2020, 2021, 2022, 2023, 2024),
    n: int = TOP_N,
) -> DataFrame:
    """For every year, the top customers' employee lists in long form: one row
    per (year, company name, position), as ``top_performers_long`` per year.

    The per-year top sets are small (n per year plus ties) and materialised
    once; every order meets them in a broadcast join when they are.
    """
    top = reliable_checkpoint(top_customers_per_year(t, years, n).select("year", "custid", "companyname"))
    top = broadcast_if_small(top)
    employees = broadcast_if_small(t.employees.select("empid", display_name().alias("employee_name")))
    pairs = (
        t.sales_orders.select("custid", "empid")
        .join(top, "custid")
        .join(employees, "empid")
        .select("year", "companyname", "custid", "employee_name")
        .distinct()
    )
    listed = positions_in_lists(pairs.drop("custid"), ["year", "companyname"], "employee_name")
    return listed.select(
        F.col("year").cast("int"), F.col("companyname").alias("customer_name"), "position", "employee_name"
    )


# The ten key accounts shown as columns of the top performers table, in column order.
KEY_ACCOUNTS = (
    "Aldmere Provisions", "Brenholt Trading", "Corvane Foods", "Dellwick Imports",
    "Elstraad Markets", "Farrowgate Supply", "Gilvane & Co.", "Hollisk Handel",
    "Istrova Delikatessen", "Jorvath Wholesale",
)


def top_performers_numbered(
    t: SalesTables,
    customers: Sequence[str] = KEY_ACCOUNTS,
    year: int = YEAR,
    n: int = TOP_N,
) -> DataFrame:
    """The top performers table with its list number in a ``position`` column.

    ``customers`` names the columns.
    """
    long = top_performers_long(t, year, n)
    return pivot_lists(long, "position", "customer_name", "employee_name", customers, prefix="customer_")


def top_performers(
    t: SalesTables,
    customers: Sequence[str] = KEY_ACCOUNTS,
    year: int = YEAR,
    n: int = TOP_N,
) -> DataFrame:
    """For the year's top customers, every employee who ever took one of their
    orders, listed side by side: one column per named account, one row per
    list position, ``''`` where a list is shorter.  A named account outside
    the top set has an all-``''`` column; positions reached only by unnamed
    top customers give all-``''`` rows.  Rows come in position order.
    """
    numbered = top_performers_numbered(t, customers, year, n)
    return numbered.drop("position")
