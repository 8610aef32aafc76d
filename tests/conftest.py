from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ledgerline.schema import table_schema
from ledgerline.sources.tables import SalesTables, conform_table


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def frame(spark, name: str, rows):
    return conform_table(spark.createDataFrame(rows, table_schema(name)), name)


T0 = dt.datetime(2024, 1, 1)


def edge_tables(spark, firstname_2="Yan", order_details=True) -> SalesTables:
    """Ten orders worked out by hand: merging groups, unknown keys, ties, NULLs.

    All names and amounts are made up for the tests.
    """
    customers = [
        (1, "Acme", "Ann", "UK"),
        (2, "Bolt", "Bob", "USA"),
        (3, "Core", "Cy", "France"),
        (4, "Acme", "Ann", "United Kingdom"),
        (5, "Dorm", "Eve", "Atlantis"),
        (6, "Idle", "Fay", "Spain"),
    ]
    employees = [
        (1, "Adams", "Zoe", "Rep"),
        (2, "Baker", firstname_2, "Manager"),
        (3, "Adams", "Zoe", "Lead"),
        (4, "Clark", "Xi", "Rep"),
    ]
    shippers = [(1, "Fast")]
    products = [(1, "Tea", False), (2, None, True)]

    def order(oid, cust, emp, ship, name, od, rd, freight):
        return (oid, cust, emp, ship, name, dt.date.fromisoformat(od), dt.date.fromisoformat(rd), D(freight), T0)

    orders = [
        order(101, 1, 1, 1, "A", "2023-01-01", "2023-01-29", "10"),
        order(102, 1, 1, 1, "A", "2023-01-01", "2023-01-29", "4"),
        order(103, 1, 2, 1, "A", "2022-12-31", "2023-01-28", "5"),
        order(104, 1, 3, 1, "A", "2021-06-01", "2021-06-29", "1"),
        order(105, 2, 2, 1, "B", "2023-12-31", "2024-01-28", "7"),
        order(106, 2, 4, 1, "B", "2023-05-05", "2023-06-02", "3"),
        order(107, 3, 1, 9, "C", "2023-03-03", "2023-03-31", "2"),
        order(108, 4, 1, 1, "A", "2023-01-01", "2023-01-29", "6"),
        order(109, 5, 4, 1, "E", "2020-02-29", "2020-03-28", "8"),
        order(110, None, 1, 1, "F", "2023-07-07", "2023-08-04", "9"),
    ]

    def line(oid, pid, price, qty, disc):
        return (oid, pid, D(price), qty, D(disc), T0)

    lines = [
        line(101, 1, "10", 10, "0.1"),
        line(101, 2, "20", 1, "0"),
        line(102, 1, "10", 4, "0"),
        line(103, 1, "100", 4, "0.25"),
        line(104, 2, "30", 1, "0"),
        line(105, 1, "25", 2, "0"),
        line(105, 99, "10", 3, "0"),
        line(107, 1, "40", 2, "0"),
        line(108, 2, "5", 2, "0"),
        line(109, 1, "12.5", 2, "0"),
        line(110, 1, "100", 1, "0"),
    ]
    return SalesTables(
        customers=frame(spark, "customers", customers),
        employees=frame(spark, "employees", employees),
        shippers=frame(spark, "shippers", shippers),
        products=frame(spark, "products", products),
        sales_orders=frame(spark, "sales_orders", orders),
        order_details=frame(spark, "order_details", lines if order_details else []),
    )


# Made-up flag document for the tests: a name padded with a tab and a space,
# a repeated name whose later entry wins, and a country no customer has.
FLAGS_BODY = (
    '[{"name": "\\tUnited Kingdom ", "image": "gb.svg"},'
    ' {"name": "United States", "image": "old.svg"},'
    ' {"name": "United States", "image": "us.svg"},'
    ' {"name": "France", "image": "fr.svg"}]'
)


def flag_documents(spark, body=FLAGS_BODY):
    return spark.createDataFrame([("country_flags.json", T0, body)], table_schema("flag_documents"))


def rows(df):
    return [tuple(r) for r in df.collect()]


def bag(df):
    from collections import Counter

    return Counter(rows(df))


__all__ = ["StructType", "edge_tables", "flag_documents", "rows", "bag", "frame"]
