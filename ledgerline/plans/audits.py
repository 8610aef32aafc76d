"""Audits of what the reports leave out, merge or count twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.expressions import date_text, display_name, exact_change, net_amount
from ledgerline.operators.joins import broadcast_if_small
from ledgerline.operators.quality import shared_values
from ledgerline.plans.facts import REPORT_GROUP, billed_orders, orders_with_customers
from ledgerline.sources.tables import SalesTables

ORDER_REASONS = ("order_no_lines", "order_unknown_customer", "order_unknown_employee", "order_unknown_shipper")
LINE_REASONS = ("line_unknown_order", "line_unknown_product")


def _marked(keys: DataFrame, on: str, flag: str) -> DataFrame:
    """Distinct non-null ``on`` keys with ``flag`` = true, broadcast after a size check."""
    marked = keys.select(on).where(F.col(on).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return broadcast_if_small(marked)


def _known(flag: str) -> Column:
    return F.coalesce(F.col(flag), F.lit(False))


def dropped_rows_audit(t: SalesTables) -> DataFrame:
    """Count, per reason, the orders and lines the orders report's inner joins drop.

    The lines are read once: per order id, the number of lines and of lines
    with an unknown product (partial aggregation before the shuffle).  One
    full outer join of those per-order counts with the orders then gives
    orders without lines and lines without an order; customer, employee and
    shipper keys are matched on the way.  A row meeting several reasons
    counts under each.
    """
    products = _marked(t.products, "productid", "known_product")
    per_order = (
        t.order_details.select("orderid", "productid")
        .join(products, "productid", "left")
        .groupBy("orderid")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(~_known("known_product")).alias("unknown_product_lines"),
        )
        .withColumn("has_lines", F.lit(True))
    )
    customers = t.customers.select("custid").where(F.col("custid").isNotNull()).distinct().withColumn(
        "known_customer", F.lit(True)
    )
    orders = (
        t.sales_orders.select("orderid", "custid", "empid", "shipperid")
        .join(customers, "custid", "left")
        .join(_marked(t.employees, "empid", "known_employee"), "empid", "left")
        .join(_marked(t.shippers, "shipperid", "known_shipper"), "shipperid", "left")
        .withColumn("is_order", F.lit(True))
    )
    both = orders.join(per_order, "orderid", "full_outer")
    is_order, has_lines = _known("is_order"), _known("has_lines")
    counts = both.agg(
        F.count_if(is_order & ~has_lines).alias("order_no_lines"),
        F.count_if(is_order & ~_known("known_customer")).alias("order_unknown_customer"),
        F.count_if(is_order & ~_known("known_employee")).alias("order_unknown_employee"),
        F.count_if(is_order & ~_known("known_shipper")).alias("order_unknown_shipper"),
        F.coalesce(F.sum(F.when(~is_order, F.col("lines"))), F.lit(0)).alias("line_unknown_order"),
        F.coalesce(F.sum("unknown_product_lines"), F.lit(0)).alias("line_unknown_product"),
    )
    return counts.unpivot([], [*ORDER_REASONS, *LINE_REASONS], "reason", "rows").select(
        "reason", F.col("rows").cast("long")
    )


def merged_order_groups(t: SalesTables) -> DataFrame:
    """Orders-report groups that bill two or more orders together, with their ids."""
    grouped = billed_orders(t).groupBy(*REPORT_GROUP).agg(
        F.count(F.lit(1)).alias("order_count"), F.array_sort(F.collect_list("orderid")).alias("orderids")
    )
    return grouped.where(F.col("order_count") >= 2).select(
        F.col("companyname").alias("customer_name"),
        F.col("contactname").alias("customer_contact_name"),
        "country",
        "employee_name",
        F.col("title").alias("employee_title"),
        "shipper_name",
        F.col("shipname").alias("ship_name"),
        date_text("orderdate").alias("order_date"),
        date_text("requireddate").alias("delivery_date"),
        F.col("order_count").cast("long"),
        "orderids",
    )


def reconcile_year_totals(t: SalesTables) -> DataFrame:
    """Per order year: net of all sales lines, net billed by the orders report,
    and the difference the report's extra joins drop.

    One pass over the lines totals each order twice - all lines, and lines of
    known products - and one join with the orders (customer required,
    employee and shipper marked) splits the totals by year.
    """
    products = _marked(t.products, "productid", "known_product")
    per_order = (
        t.order_details.join(products, "productid", "left")
        .groupBy("orderid")
        .agg(
            F.sum(net_amount()).alias("net"),
            F.sum(F.when(_known("known_product"), net_amount())).alias("known_net"),
        )
    )
    orders = (
        orders_with_customers(t)
        .select("orderid", "empid", "shipperid", F.year("orderdate").alias("year"))
        .join(_marked(t.employees, "empid", "known_employee"), "empid", "left")
        .join(_marked(t.shippers, "shipperid", "known_shipper"), "shipperid", "left")
    )
    billed = _known("known_employee") & _known("known_shipper")
    totals = per_order.join(orders, "orderid").groupBy("year").agg(
        F.sum("net").alias("lines_total"),
        F.coalesce(F.sum(F.when(billed, F.col("known_net"))), F.lit(0)).alias("report_total"),
    )

    return totals.select(
        F.col("year").cast("int"),
        F.col("lines_total").cast("double"),
        F.col("report_total").cast("double"),
        exact_change("lines_total", "report_total").cast("double").alias("dropped"),
    )


def late_loaded_lines(t: SalesTables) -> DataFrame:
    """Per order year: sales lines loaded in a later calendar year, and their net.

    Lines are first totalled per ``(orderid, load year)``, so only that
    reduced set meets the orders.
    """
    per_load_year = t.order_details.groupBy("orderid", F.year("loaded_at").alias("load_year")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(net_amount()).alias("net")
    )
    orders = orders_with_customers(t).select("orderid", F.year("orderdate").alias("year"))
    joined = per_load_year.join(orders, "orderid")
    late = F.col("load_year") > F.col("year")
    return joined.groupBy("year").agg(
        F.coalesce(F.sum(F.when(late, F.col("lines"))), F.lit(0)).cast("long").alias("late_lines"),
        F.coalesce(F.sum(F.when(late, F.col("net"))), F.lit(0)).cast("double").alias("late_sales"),
    ).select(F.col("year").cast("int"), "late_lines", "late_sales")


def restated_customer_sales(t: SalesTables) -> DataFrame:
    """Yearly sales per customer name that changed after the year was closed.

    A line was known at the close if it and its order were loaded before the
    next year began.  Lines are totalled per order and load year, and these per
    customer, before names are looked up.
    """
    per_load_year = t.order_details.groupBy("orderid", F.year("loaded_at").alias("line_loaded")).agg(
        F.sum(net_amount()).alias("net")
    )
    orders = t.sales_orders.select(
        "orderid", "custid", F.year("orderdate").alias("year"), F.year("loaded_at").alias("order_loaded")
    )
    in_time = F.greatest("line_loaded", "order_loaded") <= F.col("year")
    per_customer = (
        per_load_year.join(orders, "orderid")
        .groupBy("custid", "year")
        .agg(F.sum(F.when(in_time, F.col("net"))).alias("closing"), F.sum("net").alias("current"))
    )
    per_name = (
        per_customer.join(t.customers.select("custid", "companyname"), "custid")
        .groupBy("companyname", "year")
        .agg(F.sum("closing").alias("closing"), F.sum("current").alias("current"))
    )
    return per_name.withColumn("change", exact_change("current", "closing")).where("change <> 0").select(
        F.col("companyname").alias("customer_name"),
        F.col("year").cast("int"),
        F.coalesce("closing", F.lit(0)).cast("double").alias("closing_sales"),
        F.coalesce("current", F.lit(0)).cast("double").alias("current_sales"),
        F.col("change").cast("double"),
    )


USUAL_DISCOUNTS = ("0", "0.25")


def discount_audit(t: SalesTables) -> DataFrame:
    """Per product and order year: sales lines without a discount or with an
    unusual one, and the value they carry.

    A line without a discount has no net amount and is missing from every
    report; ``gross_sales`` (before discount) shows what is at stake.
    """
    low, high = (F.lit(d).cast("decimal(4,3)") for d in USUAL_DISCOUNTS)
    missing = F.col("discount").isNull()
    flagged = t.order_details.where(missing | (F.col("discount") < low) | (F.col("discount") > high))
    per_order = flagged.groupBy("orderid", "productid").agg(
        F.count_if(missing).alias("missing"),
        F.count_if(~missing).alias("outside"),
        F.sum(net_amount()).alias("net"),
        F.sum(F.col("unitprice") * F.col("qty")).alias("gross"),
    )
    orders = orders_with_customers(t).select("orderid", F.year("orderdate").alias("year"))
    return (
        per_order.join(orders, "orderid")
        .groupBy("productid", F.col("year").cast("int").alias("year"))
        .agg(
            F.sum("missing").alias("missing_lines"),
            F.sum("outside").alias("outside_lines"),
            F.sum("net").cast("double").alias("net_sales"),
            F.sum("gross").cast("double").alias("gross_sales"),
        )
    )


def shared_customer_names(t: SalesTables) -> DataFrame:
    """Company names held by two or more customer ids, with the ids ascending."""
    return shared_values(t.customers, "companyname", "custid", "customer_count", "custids")


def shared_employee_names(t: SalesTables) -> DataFrame:
    """Display names held by two or more employees, with the ids ascending."""
    named = t.employees.select("empid", display_name().alias("employee_name"))
    return shared_values(named, "employee_name", "empid", "employee_count", "empids")
