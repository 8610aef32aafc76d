"""Customer records that mean the same company, or may do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.expressions import to_double, trim_space
from ledgerline.plans.facts import order_totals
from ledgerline.session import new_work_dir
from ledgerline.sinks.files import write_table
from ledgerline.sources.tables import SalesTables


def _full_country(country: Column) -> Column:
    """The country without outer white space; UK and USA, in any case, spelled out."""
    plain = trim_space(country)
    return F.when(F.lower(plain) == "uk", "United Kingdom").when(F.lower(plain) == "usa", "United States").otherwise(plain)


def master_ids(customers: DataFrame) -> DataFrame:
    """``customers`` with ``master_id``, the smallest id of the same company: equal
    name and country but for case, outer white space and the short forms of UK
    and USA.  A customer without a name is a company of its own."""
    name = F.lower(trim_space("companyname"))
    keyed = customers.select(
        "*", name.alias("name"), F.lower(_full_country(F.col("country"))).alias("place"),
        F.when(F.coalesce(name, F.lit("")) == "", F.col("custid")).alias("alone"),
    )
    least = keyed.groupBy("name", "place", "alone").agg(F.min("custid").alias("master_id"))
    same = [F.equal_null(keyed[c], least[c]) for c in ("name", "place", "alone")]
    return keyed.join(least, same).select(*(keyed[c] for c in customers.columns), "master_id")


def customer_master(t: SalesTables) -> DataFrame:
    """One record per company with the orders and sales of all its customer ids.

    Which id belongs to which company is written as a table of its own, and the
    companies are made from that.
    """
    ids = t.customers.select("custid", "companyname", "contactname", "country")
    ids = write_table(master_ids(ids), new_work_dir(t.customers.sparkSession, "customer-master"))
    orders = t.sales_orders.select("orderid", "custid").join(order_totals(t.order_details), "orderid", "left")
    orders = orders.groupBy("custid").agg(F.count(F.lit(1)).alias("orders"), F.sum("net").alias("net"))
    companies = ids.join(orders, "custid", "left").groupBy("master_id").agg(
        F.min(F.struct("custid", "companyname", "country")).alias("first"),
        F.min(F.when(F.col("contactname").isNotNull(), F.struct("custid", "contactname"))).alias("contact"),
        F.count(F.lit(1)).alias("customer_ids"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.coalesce(F.sum("net"), F.lit(0)).alias("net"),
    )
    return companies.select(
        "master_id", trim_space("first.companyname").alias("companyname"), "contact.contactname",
        _full_country(F.col("first.country")).alias("country"), "customer_ids", "orders", to_double("net").alias("sales"),
    )


def alike_customer_names(customers: DataFrame) -> DataFrame:
    """Pairs of names that one typing error turns into each other: a character
    added, left out or replaced, or two neighbours swapped.

    Such names become equal when one character is left out of one or both, so
    they meet on what is left.  Where the character stood tells a typing error
    from names that only look alike without it.
    """
    names = customers.select(F.lower(trim_space("companyname")).alias("name")).where("name <> ''")
    names = names.groupBy("name").agg(F.count(F.lit(1)).alias("customers"))
    cut = names.select("name", "customers", F.explode(F.sequence(F.lit(0), F.length("name"))).alias("at"))

    def rest(name: Column, at: Column) -> Column:  # place 0 leaves the name whole
        return F.when(at == 0, name).otherwise(F.concat(F.substr(name, F.lit(1), at - 1), F.substr(name, at + 1)))

    # Long names have many such rests, so only their hashes are shuffled.
    cut = cut.withColumn("gone", F.substr("name", F.col("at"), F.lit(1))).withColumn("met", F.xxhash64(rest(F.col("name"), F.col("at"))))
    a, b = (cut.select("met", *(F.col(c).alias(f"{c}_{side}") for c in ("name", "customers", "at", "gone"))) for side in "ab")
    one_cut = (F.col("at_a") == 0) | (F.col("at_b") == 0)
    replaced = F.col("at_a") == F.col("at_b")
    swapped = (F.abs(F.col("at_a") - F.col("at_b")) == 1) & (F.col("gone_a") == F.col("gone_b"))
    pairs = a.join(b, "met").where((F.col("name_a") < F.col("name_b")) & (one_cut | replaced | swapped))
    pairs = pairs.where(rest(F.col("name_a"), F.col("at_a")) == rest(F.col("name_b"), F.col("at_b")))
    return pairs.select("name_a", "name_b", "customers_a", "customers_b").distinct()
