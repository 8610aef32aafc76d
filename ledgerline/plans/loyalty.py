"""Whether customers keep buying, and what they buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.facts import customer_year_totals, known_product_lines
from ledgerline.session import reliable_checkpoint
from ledgerline.sources.tables import SalesTables


def customer_retention(t: SalesTables) -> DataFrame:
    """Customers by the year they first bought, followed through later years.

    Lines are reduced to one row per customer and year first, so finding a
    customer's first year looks at a handful of rows.
    """
    years = customer_year_totals(t).select("custid", "year", "net")
    first = F.min("year").over(Window.partitionBy("custid"))
    cohorts = years.withColumn("first_year", first).groupBy("first_year", "year").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("net").alias("net")
    )
    # In its first year every customer of a cohort is active.
    size = F.max(F.when(F.col("year") == F.col("first_year"), F.col("active_customers"))).over(
        Window.partitionBy("first_year")
    )
    return cohorts.withColumn("cohort_customers", size).select(
        F.col("first_year").cast("int"),
        F.col("year").cast("int"),
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
        F.col("net").cast("double").alias("sales"),
    )


def lapsed_customers(t: SalesTables) -> DataFrame:
    """Customers silent for longer than ever before between two orders.

    Orders are reduced to distinct days per customer inside each task, so a key
    account brings at most one row per day of the history.  The silence is
    counted up to the latest order of the whole table.
    """
    today = t.sales_orders.select(F.max("orderdate")).scalar()
    days = t.sales_orders.select("custid", "orderdate").distinct()
    before = F.lag("orderdate").over(Window.partitionBy("custid").orderBy("orderdate"))
    silent = (
        days.withColumn("gap", F.date_diff("orderdate", before))
        .groupBy("custid")
        .agg(F.max("orderdate").alias("last_order"), F.max("gap").alias("longest_gap"))
        .withColumn("days_silent", F.date_diff(today, "last_order"))
        .where("days_silent > longest_gap")
    )
    sales = customer_year_totals(t).groupBy("custid").agg(F.sum("net").alias("net"))
    return (
        silent.join(t.customers.select("custid", "companyname"), "custid")
        .join(sales, "custid", "left")
        .select(
            "custid", "companyname", "last_order", "days_silent", "longest_gap",
            F.coalesce("net", F.lit(0)).cast("double").alias("total_sales"),
        )
    )


def products_bought_together(t: SalesTables) -> DataFrame:
    """How often two products share an order, and how much more often than chance.

    An order's distinct known products are its basket, which can't outgrow the
    catalogue.  Pairs are made from one basket at a time and counted in the same
    task, so the shuffle carries pairs of products, not pairs of lines.
    """
    baskets = known_product_lines(t.order_details, t.products).groupBy("orderid").agg(
        F.sort_array(F.collect_set("productid")).alias("basket")
    )
    firsts = baskets.select("basket", F.posexplode("basket").alias("place", "product_a"))
    # Each product also meets itself: that counts its orders, and the first ones of all baskets count the baskets.
    pairs = firsts.select(
        "place", "product_a", F.explode(F.slice("basket", F.col("place") + 1, F.size("basket"))).alias("product_b")
    )
    counts = pairs.groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("place") == 0).alias("leading")
    )
    counts = reliable_checkpoint(counts)
    alone = counts.where("product_a = product_b")
    total = alone.select(F.sum("leading").cast("double")).scalar()
    products = alone.select(F.col("product_a").alias("productid"), "orders").join(
        t.products.select("productid", "productname"), "productid"
    )

    def side(s: str) -> DataFrame:
        return products.toDF(f"product_{s}", f"orders_{s}", f"name_{s}")

    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        counts.where("product_a < product_b")
        .join(side("a"), "product_a")
        .join(side("b"), "product_b")
        .select(
            "product_a", "product_b", "name_a", "name_b", F.col("orders").alias("orders_together"),
            "orders_a", "orders_b", (F.col("orders") * total / by_chance).alias("lift"),
        )
    )
