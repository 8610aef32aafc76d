"""Reading the six sales tables from a relational database over JDBC.

The address, table names and credentials come from configuration (session
settings ``ledgerline.jdbc.*``) or arguments, never from code.  The two order
tables are read in parallel, split on their order id: Spark's partitioned
JDBC read puts ids below the first stride and nulls into the first
partition and ids above the last stride into the last one, so no row is lost
or read twice whatever the ids are.  Column types are fixed with
``customSchema`` so decimals keep their precision and scale.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.tables import SalesTables, conform_table

PARTITION_COLUMNS = {"sales_orders": "orderid", "order_details": "orderid"}


def jdbc_settings(spark: SparkSession) -> dict[str, str]:
    """Connection settings from the session: ``ledgerline.jdbc.url``, ``.user``,
    ``.password``, ``.driver`` (those that are set)."""
    keys = ("url", "user", "password", "driver")
    return {k: v for k in keys if (v := spark.conf.get(f"ledgerline.jdbc.{k}", None))}


def read_jdbc_table(
    spark: SparkSession,
    name: str,
    dbtable: str,
    settings: Mapping[str, str],
    partitions: int = 1,
) -> DataFrame:
    reader = spark.read.format("jdbc").options(**settings).option("dbtable", dbtable)
    # Types stay as stored: ``conform_table`` refuses those that would lose digits.
    reader = reader.option("preferTimestampNTZ", "true")
    column = PARTITION_COLUMNS.get(name)
    if column and partitions > 1:
        bounds = (
            spark.read.format("jdbc")
            .options(**settings)
            .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {dbtable}")
            .load()
            .first()
        )
        if bounds["lo"] is not None and bounds["hi"] > bounds["lo"]:
            reader = (
                reader.option("partitionColumn", column)
                .option("lowerBound", str(bounds["lo"]))
                .option("upperBound", str(bounds["hi"]))
                .option("numPartitions", str(partitions))
            )
    return conform_table(reader.load(), name)


def load_tables_jdbc(
    spark: SparkSession,
    settings: Mapping[str, str] | None = None,
    tables: Mapping[str, str] | None = None,
    partitions: int = 8,
) -> SalesTables:
    """Read the six sales tables over JDBC with their declared types.

    ``settings`` holds the JDBC options (url, user, password, driver), by
    default from the session; ``tables`` maps each table to its database
    name (by default the same name).  ``sales_orders`` and ``order_details``
    are read with ``partitions`` parallel range reads on ``orderid``.
    """
    settings = dict(settings or jdbc_settings(spark))
    if "url" not in settings:
        raise ValueError("no JDBC url: set ledgerline.jdbc.url or pass settings")
    tables = tables or {}
    return SalesTables(lambda name: read_jdbc_table(spark, name, tables.get(name, name), settings, partitions))
