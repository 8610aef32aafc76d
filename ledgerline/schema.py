"""Declared schemas of the sales tables and of the published reports.

Input columns are declared with the types the reports compute with: ids are
bigint, quantities int, money exact decimals, dates dates.  Output fields are
declared nullable; the strict publish check (``operators.quality``) is where a
null is rejected, not the schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
DISCOUNT = T.DecimalType(4, 3)
# Exact net amount of one line, price * qty * (1 - discount), and of any sum of them.
NET = T.DecimalType(38, 7)

SALES_TABLES = ("customers", "employees", "shippers", "products", "sales_orders", "order_details")

TABLE_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "customers": [
        ("custid", T.LongType()),
        ("companyname", T.StringType()),
        ("contactname", T.StringType()),
        ("country", T.StringType()),
    ],
    "employees": [
        ("empid", T.LongType()),
        ("lastname", T.StringType()),
        ("firstname", T.StringType()),
        ("title", T.StringType()),
    ],
    "shippers": [
        ("shipperid", T.LongType()),
        ("companyname", T.StringType()),
    ],
    "products": [
        ("productid", T.LongType()),
        ("productname", T.StringType()),
        ("discontinued", T.BooleanType()),
    ],
    "sales_orders": [
        ("orderid", T.LongType()),
        ("custid", T.LongType()),
        ("empid", T.LongType()),
        ("shipperid", T.LongType()),
        ("shipname", T.StringType()),
        ("orderdate", T.DateType()),
        ("requireddate", T.DateType()),
        ("freight", MONEY),
        ("loaded_at", T.TimestampNTZType()),
    ],
    "order_details": [
        ("orderid", T.LongType()),
        ("productid", T.LongType()),
        ("unitprice", MONEY),
        ("qty", T.IntegerType()),
        ("discount", DISCOUNT),
        ("loaded_at", T.TimestampNTZType()),
    ],
    "flag_documents": [
        ("doc_name", T.StringType()),
        ("fetched_at", T.TimestampNTZType()),
        ("body", T.StringType()),
    ],
}


def table_schema(name: str) -> T.StructType:
    """The declared ``StructType`` of one input table, every field nullable."""
    return T.StructType([T.StructField(c, t, True) for c, t in TABLE_COLUMNS[name]])


# Output schemas as DDL strings (``StructType.fromDDL`` or ``DataFrame.to``).
ORDERS_REPORT_DDL = (
    "customer_name string, customer_contact_name string, customer_country string, "
    "employee_name string, employee_title string, shipper_name string, ship_name string, "
    "order_date string, delivery_date string, freight_value double, order_value double, "
    "billable_value double"
)

CUSTOMER_SALES_DDL = "customer_name string, sales_2021 double, sales_2022 double, sales_2023 double"

SALES_BY_COUNTRY_DDL = "country string, sales_2023 double"

TOP_PERFORMERS_DDL = (
    "customer_aldmere_provisions string, customer_brenholt_trading string, "
    "customer_corvane_foods string, customer_dellwick_imports string, "
    "customer_elstraad_markets string, customer_farrowgate_supply string, "
    "customer_gilvane_co string, customer_hollisk_handel string, "
    "customer_istrova_delikatessen string, customer_jorvath_wholesale string"
)

ORDER_DETAILS_DDL = (
    "orderid bigint, productid bigint, unitprice decimal(19,4), qty int, "
    "discount decimal(4,3), loaded_at timestamp_ntz"
)
