"""Batch jobs: each reads the sales tables from a folder and returns one result.

Every job has the signature ``job(spark, tables_dir) -> DataFrame`` where
``tables_dir`` holds ``<table>.parquet`` for each input table.  Parameters
(years, top-n size, page, filters) are the report defaults; the functions in
``ledgerline.plans`` take them as arguments for other settings.  The four
report jobs also publish their feed (see ``_published``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.expressions import canonical_country, display_name, net_amount
from ledgerline.operators.browse import filter_rows
from ledgerline.operators.quality import null_audit, repeated_rows, require_no_nulls
from ledgerline.plans import activity, audits, companies, facts, forecast, history, loyalty, reorder, reports, summaries, views
from ledgerline.schema import (
    CUSTOMER_SALES_DDL,
    ORDERS_REPORT_DDL,
    SALES_BY_COUNTRY_DDL,
    TOP_PERFORMERS_DDL,
)
from ledgerline.session import checkpoint_root
from ledgerline.sinks.publish import publish_report
from ledgerline.sources.flags import read_flag_lookup as parse_flag_lookup
from ledgerline.sources.tables import SalesTables, load_tables, read_flag_documents, table_row_counts

log = logging.getLogger(__name__)


def publish_root(spark: SparkSession) -> str:
    """Folder of published report versions: ``ledgerline.publish.dir`` when set,
    else under the shared checkpoint folder."""
    configured = spark.conf.get("ledgerline.publish.dir", None)
    return configured.rstrip("/") if configured else f"{checkpoint_root(spark)}/ledgerline/published"


ALL_YEARS = (2020, 2021, 2022, 2023, 2024)


def tables(spark: SparkSession, tables_dir: str) -> SalesTables:
    return load_tables(spark, tables_dir)


def flag_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_flag_lookup(read_flag_documents(spark, tables_dir))


# The four reports: each is published as a JSON Lines feed (a new version
# under the publish folder) and the published rows are returned.  An empty
# report publishes nothing and is reported as no data.

def _published(spark: SparkSession, name: str, df: DataFrame, schema: str, order=None) -> DataFrame:
    back = publish_report(spark, name, df, publish_root(spark), schema)
    if back is None:
        log.info("%s: no data", name)
        return spark.createDataFrame([], schema)
    return back.orderBy(*order) if order else back


def orders_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = reports.orders_report(tables(spark, tables_dir))
    return _published(spark, "orders_report", report, ORDERS_REPORT_DDL)


def customer_sales_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales = reports.customer_sales_by_year(tables(spark, tables_dir))
    order = [F.desc_nulls_last("sales_2023"), F.asc_nulls_first("customer_name")]
    return _published(spark, "customer_sales_by_year", sales, CUSTOMER_SALES_DDL, order)


def top_performers(spark: SparkSession, tables_dir: str) -> DataFrame:
    # One ordered file: the table has one row per list position.
    table = reports.top_performers(tables(spark, tables_dir)).coalesce(1)
    return _published(spark, "top_performers", table, TOP_PERFORMERS_DDL)


def sales_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales = reports.sales_by_country(tables(spark, tables_dir))
    order = [F.desc_nulls_last("sales_2023"), F.asc_nulls_first("country")]
    return _published(spark, "sales_by_country", sales, SALES_BY_COUNTRY_DDL, order)


# Wider and longer forms of the reports.

def sales_by_country_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_by_country_by_year(tables(spark, tables_dir))


def customer_sales_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_sales_by_year(tables(spark, tables_dir), ALL_YEARS)


def customer_trends_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.customer_sales_trends(tables(spark, tables_dir), ALL_YEARS)


def top_customers_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_customers_per_year(tables(spark, tables_dir), ALL_YEARS)


def top_performers_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_performers_long(tables(spark, tables_dir))


def top_performers_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_performers_by_year(tables(spark, tables_dir), ALL_YEARS)


# The steps inside the reports.

def sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.sales_lines(tables(spark, tables_dir))


def order_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.order_star(tables(spark, tables_dir))


def known_product_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return facts.known_product_lines(t.order_details, t.products)


def order_line_net_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return t.order_details.select("orderid", "productid", net_amount().alias("net"))


def customer_country_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return t.customers.select("custid", "country", canonical_country("country").alias("canonical_country"))


def employee_display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return t.employees.select("empid", display_name().alias("employee_name"))


def top_customers_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_customers_with_ties(tables(spark, tables_dir))


def top_customer_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_customer_orders(tables(spark, tables_dir))


def employee_customer_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.employee_customer_tenure(tables(spark, tables_dir))


def employee_customer_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.employee_customer_pairs(tables(spark, tables_dir))


# Viewer: trends, text, flags, grid.

def customer_sales_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.customer_sales_trends(tables(spark, tables_dir))


def customer_sales_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.customer_sales_growth(tables(spark, tables_dir), ALL_YEARS)


def declining_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.declining_customers(tables(spark, tables_dir))


def customer_trend_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.customer_trend_text(tables(spark, tables_dir))


def orders_report_money_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.orders_report_money_text(tables(spark, tables_dir))


def sales_map_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.sales_map_series(tables(spark, tables_dir))


def read_flag_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flag_lookup(spark, tables_dir)


def orders_grid_with_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = reports.orders_report(tables(spark, tables_dir))
    return views.orders_grid_with_flags(report, flag_lookup(spark, tables_dir))


def orders_with_known_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = reports.orders_report(tables(spark, tables_dir))
    return views.orders_with_known_flag(report, flag_lookup(spark, tables_dir))


def countries_without_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = reports.orders_report(tables(spark, tables_dir))
    return views.countries_without_flag(report, flag_lookup(spark, tables_dir))


def filter_orders_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = reports.orders_report(tables(spark, tables_dir))
    return filter_rows(report, {"customer_country": [("contains", "united")], "billable_value": [("gt", 1000)]})


def filter_customer_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales = reports.customer_sales_by_year(tables(spark, tables_dir))
    return filter_rows(
        sales,
        {
            "customer_name": [("starts_with", "hol"), ("contains", "trading")],
            "sales_2023": [("in_range", (1000, 5000000))],
        },
    )


def sort_orders_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.sort_orders_report(reports.orders_report(tables(spark, tables_dir)))


def orders_report_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.orders_report_page(reports.orders_report(tables(spark, tables_dir)), page=3, size=20)


def customer_sales_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.customer_sales_page(reports.customer_sales_by_year(tables(spark, tables_dir)), page=2, size=10)


def top_performers_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.top_performers_page(reports.top_performers_numbered(tables(spark, tables_dir)), page=1, size=10)


# Audits and quarantines.

def dropped_rows_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.dropped_rows_audit(tables(spark, tables_dir))


def orders_without_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return facts.orders_without_lines(t.sales_orders, t.order_details)


def merged_order_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.merged_order_groups(tables(spark, tables_dir))


def reconcile_year_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.reconcile_year_totals(tables(spark, tables_dir))


def late_loaded_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.late_loaded_lines(tables(spark, tables_dir))


def restated_customer_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.restated_customer_sales(tables(spark, tables_dir))


def discount_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.discount_audit(tables(spark, tables_dir))


def shared_customer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.shared_customer_names(tables(spark, tables_dir))


def shared_employee_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.shared_employee_names(tables(spark, tables_dir))


def repeated_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_rows(tables(spark, tables_dir).order_details)


def orders_report_null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_audit(reports.orders_report(tables(spark, tables_dir)))


def conform_orders_report_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the orders report only when no cell is null; otherwise fail
    with an error naming a column that holds a null, publishing nothing."""
    checked = require_no_nulls(reports.orders_report(tables(spark, tables_dir)))
    return _published(spark, "orders_report", checked, ORDERS_REPORT_DDL)


def load_tables_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the six tables with declared types, checking the footer of every
    file of every table; one row count per table."""
    return table_row_counts(spark, load_tables(spark, tables_dir, mergeSchema="true"))


# Yearly activity behind the reports.

def employee_sales_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.employee_sales_by_year(tables(spark, tables_dir))


def product_sales_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.product_sales_by_year(tables(spark, tables_dir))


def shipper_freight_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.shipper_freight_by_year(tables(spark, tables_dir))


# Customers, baskets and the year ahead.

def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loyalty.customer_retention(tables(spark, tables_dir))


def lapsed_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loyalty.lapsed_customers(tables(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loyalty.products_bought_together(tables(spark, tables_dir))


def sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.sales_forecast(tables(spark, tables_dir))


def reorder_chances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reorder.reorder_chances(tables(spark, tables_dir))


# Summaries, history and customer records.

def sales_with_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.sales_with_subtotals(tables(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.customer_segments(tables(spark, tables_dir))


def product_abc_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.product_abc_classes(tables(spark, tables_dir))


def order_value_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.order_value_percentiles(tables(spark, tables_dir))


def customers_in_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.customers_in_period(tables(spark, tables_dir))


def open_orders_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.open_orders_by_day(tables(spark, tables_dir))


def last_price_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.last_price_paid(tables(spark, tables_dir))


def customer_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.customer_master(tables(spark, tables_dir))


def alike_customer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.alike_customer_names(tables(spark, tables_dir).customers)
