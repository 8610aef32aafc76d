"""Management summaries: subtotals, segments, classes and typical values.

Each starts from one row per order or less, never from order lines that met a
customer, so hot customers and products are added up inside each task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.expressions import canonical_country, net_amount, to_double
from ledgerline.operators.browse import number_rows
from ledgerline.plans.facts import order_totals, orders_with_customers
from ledgerline.session import new_work_dir, reliable_checkpoint
from ledgerline.sinks.files import write_table
from ledgerline.sources.tables import SalesTables


def sold_orders(t: SalesTables) -> DataFrame:
    """Orders with lines and a known customer, with ``net``, their exact total."""
    orders = orders_with_customers(t).select("orderid", "custid", "companyname", "country", "empid", "orderdate")
    return order_totals(t.order_details).join(orders, "orderid")


def sales_with_subtotals(t: SalesTables) -> DataFrame:
    """Orders, buyers and sales by country, employee and year, and by every smaller
    selection of these; ``grouped_by`` tells a subtotal from a group of nulls.

    Orders are added up per customer first, so the eight groupings multiply
    those few rows.
    """
    keys = ["country", "empid", "year"]
    buyers = sold_orders(t).withColumn("year", F.year("orderdate")).groupBy(*keys, "custid")
    buyers = buyers.agg(F.count(F.lit(1)).alias("orders"), F.sum("net").alias("net"))
    names = F.concat_ws(",", *(F.when(F.grouping(k) == 0, k) for k in keys))
    totals = buyers.cube(*keys).agg(
        names.alias("grouped_by"), F.sum("orders").alias("orders"), F.count_distinct("custid").alias("customers"), F.sum("net").alias("net")
    )
    return totals.select("grouped_by", *keys, "orders", "customers", to_double("net").alias("sales"))


def _with_score(customers: DataFrame, measure: str, score: str, everyone: int) -> DataFrame:
    """``customers`` with a score from 1 to 5 by the share that is strictly worse."""
    placed = number_rows(customers.select(measure), [F.asc(measure)], "place")
    worse = placed.groupBy(measure).agg((F.min("place") - 1).alias("worse"))
    points = (1 + F.floor(5 * F.col("worse") / F.lit(everyone))).cast("int")
    return customers.join(worse.select(measure, points.alias(score)), measure)


def customer_segments(t: SalesTables) -> DataFrame:
    """Every buying customer scored by how recently, how often and for how much
    they buy.  Customers equal in a measure score the same in it."""
    customers = sold_orders(t).groupBy("custid", "companyname").agg(
        F.max("orderdate").alias("last_order"), F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("net"), F.lit(0)).alias("net")
    )
    customers = reliable_checkpoint(customers)
    everyone = customers.count()
    for measure, score in (("last_order", "recency_score"), ("orders", "frequency_score"), ("net", "value_score")):
        customers = _with_score(customers, measure, score, everyone)
    return customers.select(
        "custid", "companyname", "last_order", "orders", to_double("net").alias("sales"), "recency_score", "frequency_score", "value_score"
    )


def product_abc_classes(t: SalesTables, year: int = 2023) -> DataFrame:
    """Products by their part in the year's sales: ``A`` for those that bring the
    first 80%, ``B`` up to 95%, ``C`` for the rest and for what did not sell.

    The windows see one row per product of the catalogue.
    """
    orders = orders_with_customers(t).where(F.year("orderdate") == year).select("orderid")
    sold = t.order_details.join(orders, "orderid").groupBy("productid").agg(F.sum(net_amount()).alias("net"))
    products = t.products.select("productid", "productname", "discontinued").join(sold, "productid", "left")
    products = products.withColumn("net", F.coalesce("net", F.lit(0))).withColumn("gain", F.greatest("net", F.lit(0)).cast("decimal(34,7)"))
    products = products.withColumn("all", F.sum("gain").over(Window.partitionBy()))
    # Up to and with equal sales, less those equal ones.
    above = F.sum("gain").over(Window.orderBy(F.desc("net"))) - F.sum("gain").over(Window.partitionBy("net"))
    products = products.withColumn("above", above)
    return products.select(
        "productid", "productname", "discontinued", to_double("net").alias("sales"),
        F.when(F.col("gain") > 0, to_double("gain") / to_double("all")).otherwise(0.0).alias("share"),
        F.when(F.col("all") > 0, to_double("above") / to_double("all")).otherwise(0.0).alias("share_above"),
        F.when(F.col("gain") <= 0, "C")
        .when(F.col("above") * 100 < F.col("all") * 80, "A")
        .when(F.col("above") * 100 < F.col("all") * 95, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def order_value_percentiles(t: SalesTables, shares=(0.1, 0.5, 0.9, 0.99)) -> DataFrame:
    """Typical and extreme order values per country, from quantile sketches that
    tasks build and Spark merges; a figure's rank is off by 1 in 10,000 at most."""
    orders = sold_orders(t).where("net is not null").select(canonical_country().alias("customer_country"), to_double("net").alias("value"))
    found = orders.groupBy("customer_country").agg(
        F.count(F.lit(1)).alias("orders"), F.percentile_approx("value", list(shares), 10_000).alias("at")
    )
    return found.select("customer_country", "orders", *(F.col("at")[k].alias(f"p{round(100 * s)}") for k, s in enumerate(shares)))


def monthly_buyers(t: SalesTables) -> DataFrame:
    """``(month, buyers)``: a sketch of 4 KB of the different customers of each month."""
    orders = t.sales_orders.join(t.customers.select("custid"), "custid", "left_semi")
    return orders.groupBy(F.trunc("orderdate", "month").alias("month")).agg(F.hll_sketch_agg("custid", 12).alias("buyers"))


def customers_between(summaries: DataFrame) -> DataFrame:
    """About how many different customers bought from any month to any later one,
    from ``monthly_buyers`` alone.  Estimates are off by 1.6% as a rule."""
    months = F.array_sort(F.lit([r["month"] for r in summaries.select("month").collect()]).cast("array<date>"))  # a calendar's months
    spans = summaries.withColumn("from_month", F.explode(F.filter(months, lambda m: m <= F.col("month"))))
    spans = spans.withColumn("to_month", F.explode(F.filter(months, lambda m: m >= F.col("month"))))
    return spans.groupBy("from_month", "to_month").agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers"))


def customers_in_period(t: SalesTables) -> DataFrame:
    """Stores the monthly summaries and answers every span of months from them."""
    stored = write_table(monthly_buyers(t), new_work_dir(t.sales_orders.sparkSession, "monthly-buyers"))
    return customers_between(stored)
