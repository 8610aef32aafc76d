"""Yearly activity per employee, product and shipper.

The top performers table lists who served the key accounts but does not
rank anyone by sales; these views give the sales behind each employee,
product and carrier, from the same sales fact as the yearly reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.expressions import display_name, net_amount
from ledgerline.operators.joins import broadcast_if_small
from ledgerline.plans.facts import order_totals, orders_with_customers
from ledgerline.sources.tables import SalesTables


def employee_sales_by_year(t: SalesTables) -> DataFrame:
    """Per employee and order year: orders with lines and their net sales.

    Lines count as in the yearly customer report (order and customer must
    exist, any product).  Lines are totalled per order first, so only order
    totals reach the join; employees are a broadcast dimension.
    """
    orders = orders_with_customers(t).select("orderid", "empid", F.year("orderdate").alias("year"))
    per_emp = (
        order_totals(t.order_details)
        .join(orders, "orderid")
        .groupBy("empid", "year")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("net").alias("net"))
    )
    employees = broadcast_if_small(t.employees.select("empid", display_name().alias("employee_name")))
    return per_emp.join(employees, "empid").select(
        "empid", "employee_name", F.col("year").cast("int"), "orders", F.col("net").cast("double").alias("sales")
    )


def product_sales_by_year(t: SalesTables) -> DataFrame:
    """Per product and order year: lines, units and net sales of the sales lines.

    Lines are first combined per ``(orderid, productid)`` (partially, before
    the shuffle), so a best-selling product is reduced inside each task.
    """
    per_order_product = t.order_details.groupBy("orderid", "productid").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("units"), F.sum(net_amount()).alias("net")
    )
    orders = orders_with_customers(t).select("orderid", F.year("orderdate").alias("year"))
    return (
        per_order_product.join(orders, "orderid")
        .groupBy("productid", "year")
        .agg(
            F.sum("lines").cast("long").alias("lines"),
            F.sum("units").cast("long").alias("units"),
            F.sum("net").cast("double").alias("sales"),
        )
        .select("productid", F.col("year").cast("int"), "lines", "units", "sales")
    )


def shipper_freight_by_year(t: SalesTables) -> DataFrame:
    """Per shipper and order year: orders carried and freight charged (exact, then double)."""
    shippers = broadcast_if_small(t.shippers.select("shipperid", F.col("companyname").alias("shipper_name")))
    return (
        t.sales_orders.groupBy("shipperid", F.year("orderdate").alias("year"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("freight").alias("freight"))
        .join(shippers, "shipperid")
        .select(
            "shipperid", "shipper_name", F.col("year").cast("int"), "orders",
            F.col("freight").cast("double").alias("freight"),
        )
    )
