"""The joined facts every report starts from.

Join order is chosen for scale.  ``order_details`` is the largest table, so
its lines are reduced to one exact total per order (a partial aggregation in
each task before the shuffle on ``orderid``) before they meet the orders.
Customers, whose key accounts hold a large share of all orders, are joined at
order grain, never at line grain; adaptive execution splits the hot
partitions of that join.  Employees, shippers and products are fixed-size
dimension tables and are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.expressions import display_name, net_amount
from ledgerline.operators.joins import broadcast_each_if_small, broadcast_if_small
from ledgerline.sources.tables import SalesTables


def known_product_lines(order_details: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose product is in the catalogue, each as often as it occurs."""
    keys = broadcast_if_small(products.select("productid"))
    return order_details.join(keys, "productid", "left_semi").select(*order_details.columns)


def unknown_product_lines(order_details: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines naming a product missing from the catalogue (kept as often as they occur)."""
    keys = broadcast_if_small(products.select("productid"))
    return order_details.join(keys, "productid", "left_anti").select(*order_details.columns)


def orphan_order_lines(order_details: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Order lines whose ``orderid`` matches no order."""
    return order_details.join(sales_orders.select("orderid"), "orderid", "left_anti").select(
        *order_details.columns
    )


def orders_without_lines(sales_orders: DataFrame, order_details: DataFrame) -> DataFrame:
    """Orders no line refers to.  Line ids are de-duplicated (partially, per
    task) before the anti-join, so only distinct order ids are shuffled."""
    line_orders = order_details.select("orderid").distinct()
    return sales_orders.join(line_orders, "orderid", "left_anti").select(
        "orderid", "custid", "empid", "orderdate", "freight"
    )


def order_totals(order_details: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """One row per order id with lines: the exact sum of its line nets.

    With ``products``, only lines of known products count (an order whose
    lines are all unknown disappears).  Null nets are skipped; the total is
    null only when every line's net is null.
    """
    lines = order_details if products is None else known_product_lines(order_details, products)
    return lines.groupBy("orderid").agg(F.sum(net_amount()).alias("net"))


def orders_with_customers(t: SalesTables) -> DataFrame:
    """Orders whose customer exists, with the customer's name, contact and raw country."""
    customers = t.customers.select("custid", "companyname", "contactname", "country")
    return t.sales_orders.join(customers, "custid")


def sales_lines(t: SalesTables) -> DataFrame:
    """The sales fact: each line whose order and customer exist, with its net amount.

    Products and employees are not checked.  Orders are matched to customers
    first (order grain), then lines join the much larger side on ``orderid``.
    """
    orders = orders_with_customers(t).select(
        "orderid", "custid", "companyname", "country", "empid", "orderdate"
    )
    lines = t.order_details.select("orderid", "productid", "unitprice", "qty", "discount")
    return lines.join(orders, "orderid").select(
        "orderid", "custid", "companyname", "country", "empid", "orderdate",
        "productid", "unitprice", "qty", "discount", net_amount().alias("net"),
    )


def customer_year_totals(t: SalesTables) -> DataFrame:
    """Exact net sales per customer and calendar year of the order date.

    Equal to summing ``sales_lines`` by ``(custid, year)``, but lines are first
    totalled per order and orders per customer-year, so the customer join sees
    at most one row per customer and year.  Columns: ``custid``,
    ``companyname``, ``country``, ``year``, ``net``.  When the bundle carries
    a precomputed copy (``t.customer_year``) that copy is used.
    """
    if getattr(t, "customer_year", None) is not None:
        return t.customer_year
    per_order = order_totals(t.order_details)
    orders = t.sales_orders.select("orderid", "custid", F.year("orderdate").alias("year"))
    per_year = per_order.join(orders, "orderid").groupBy("custid", "year").agg(F.sum("net").alias("net"))
    customers = t.customers.select("custid", "companyname", "country")
    return per_year.join(customers, "custid")


def _staff(t: SalesTables) -> tuple[DataFrame, DataFrame]:
    employees, shippers = broadcast_each_if_small(
        t.employees.select("empid", display_name().alias("employee_name"), "title"),
        t.shippers.select("shipperid", F.col("companyname").alias("shipper_name")),
    )
    return employees, shippers


def order_star(t: SalesTables) -> DataFrame:
    """Each line of a known product joined to its order, customer, employee and shipper.

    Inner joins on non-null keys; repeated lines stay repeated.  The order side
    is assembled first (customers at order grain, the two small dimensions
    broadcast), then joined once to the lines on ``orderid``.
    """
    employees, shippers = _staff(t)
    orders = orders_with_customers(t).join(employees, "empid").join(shippers, "shipperid")
    lines = known_product_lines(t.order_details, t.products).select(
        "orderid", "productid", net_amount().alias("net")
    )
    return lines.join(orders, "orderid").select(
        "orderid", "companyname", "contactname", "country", "employee_name", "title",
        "shipper_name", "shipname", "orderdate", "requireddate", "freight", "productid", "net",
    )


# The nine values an orders-report group is keyed by, before any renaming.
REPORT_GROUP = (
    "companyname", "contactname", "country", "employee_name", "title",
    "shipper_name", "shipname", "orderdate", "requireddate",
)


def billed_orders(t: SalesTables) -> DataFrame:
    """One row per order reaching the orders report: the nine group values,
    ``orderid``, ``freight`` and ``net`` (exact total of its known-product lines).

    This is ``order_star`` totalled per order, computed without ever joining at
    line grain: line totals per order meet the assembled orders on ``orderid``.
    """
    employees, shippers = _staff(t)
    orders = orders_with_customers(t).join(employees, "empid").join(shippers, "shipperid")
    totals = order_totals(t.order_details, t.products)
    return totals.join(orders, "orderid").select("orderid", *REPORT_GROUP, "freight", "net")
