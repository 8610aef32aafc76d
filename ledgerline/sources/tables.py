"""Reading the six sales tables with their declared types.

The check of a file's schema against the declared one happens on metadata
only (the Parquet footer Spark infers the schema from), so a wrong file fails
the job before any task runs, with an error that names table and column.
Columns are cast to the declared type only where the cast is lossless.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from ledgerline.schema import SALES_TABLES, TABLE_COLUMNS


class TableSchemaError(ValueError):
    """A table lacks a declared column, or holds it in a type that would lose data."""


class SalesTables:
    """The six sales tables as DataFrames with declared column types.

    Every report is a function of one ``SalesTables``; reading the tables once
    and passing the bundle around makes all reports of a run see one state.
    Tables given as DataFrames are used as they are; the others are read on
    first use through ``loader`` (so a job reads only the tables it needs).
    ``customer_year`` optionally holds precomputed exact sales per (customer,
    year), shared by the yearly, country and top-customer reports.
    """

    def __init__(self, loader=None, customer_year: DataFrame | None = None, **frames: DataFrame):
        unknown = set(frames) - set(SALES_TABLES)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        self._frames = dict(frames)
        self._loader = loader
        self.customer_year = customer_year

    def __getattr__(self, name: str) -> DataFrame:
        if name in SALES_TABLES:
            frames = self.__dict__["_frames"]
            if name not in frames:
                loader = self.__dict__["_loader"]
                if loader is None:
                    raise AttributeError(f"table {name} was not given")
                frames[name] = loader(name)
            return frames[name]
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        return [(name, self.table(name)) for name in SALES_TABLES]

    def with_customer_year(self, customer_year: DataFrame) -> SalesTables:
        return SalesTables(self._loader, customer_year, **self._frames)


_INTEGRAL_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 20}
_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def lossless(source: T.DataType, target: T.DataType) -> bool:
    """Whether every value of ``source`` converts to ``target`` unchanged."""
    if source == target:
        return True
    s, t = type(source), type(target)
    if s in _INTEGRAL_RANK and t in _INTEGRAL_RANK:
        return _INTEGRAL_RANK[s] <= _INTEGRAL_RANK[t]
    if isinstance(target, T.DecimalType):
        if isinstance(source, T.DecimalType):
            return source.scale <= target.scale and (
                source.precision - source.scale <= target.precision - target.scale
            )
        if s in _INTEGRAL_DIGITS:
            return _INTEGRAL_DIGITS[s] <= target.precision - target.scale
        return False
    if isinstance(source, T.DecimalType) and t in _INTEGRAL_DIGITS:
        return source.scale == 0 and source.precision < _INTEGRAL_DIGITS[t]
    if isinstance(target, T.TimestampNTZType):
        # A zoned timestamp reads as wall-clock time in the session time zone.
        return isinstance(source, (T.TimestampType, T.DateType))
    if isinstance(target, T.StringType):
        return isinstance(source, (T.StringType, T.VarcharType, T.CharType))
    return False


def conform_table(df: DataFrame, name: str, columns=None) -> DataFrame:
    """Select the declared columns of table ``name`` from ``df``, cast to their types.

    Raises ``TableSchemaError`` naming the table and column when a declared
    column is missing or its stored type cannot take the declared one
    without loss.  Extra columns are dropped; rows are never touched.
    """
    columns = columns or TABLE_COLUMNS[name]
    stored = {f.name.lower(): f for f in df.schema.fields}
    out = []
    for col_name, dtype in columns:
        field = stored.get(col_name.lower())
        if field is None:
            raise TableSchemaError(f"table {name}: missing column {col_name}")
        if not lossless(field.dataType, dtype):
            raise TableSchemaError(
                f"table {name}: column {col_name} is {field.dataType.simpleString()}, "
                f"which cannot be read as {dtype.simpleString()} without loss"
            )
        c = F.col(f"`{field.name}`")
        out.append((c if field.dataType == dtype else c.cast(dtype)).alias(col_name))
    return df.select(*out)


def table_paths(location: str | Mapping[str, str], fmt: str = "parquet") -> dict[str, str]:
    """Map each sales table to its path: ``{location}/{name}.{fmt}`` or an explicit mapping."""
    if isinstance(location, Mapping):
        return {name: location[name] for name in SALES_TABLES}
    base = location.rstrip("/")
    return {name: f"{base}/{name}.{fmt}" for name in SALES_TABLES}


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read one table from files and conform it to its declared schema.

    With ``mergeSchema`` set, every file's footer is read (Spark does this in a
    distributed job) so a file whose column type differs from the others
    fails here too, with the table named.
    """
    try:
        raw = spark.read.format(fmt).options(**options).load(path)
    except (AnalysisException, Py4JJavaError) as err:
        detail = err.java_exception.getMessage() if isinstance(err, Py4JJavaError) else str(err)
        raise TableSchemaError(f"table {name}: {' '.join(detail.split())[:500]}") from err
    return conform_table(raw, name)


def load_tables(
    spark: SparkSession,
    location: str | Mapping[str, str],
    fmt: str = "parquet",
    **options,
) -> SalesTables:
    """Read the six sales tables from files, each with its declared types.

    ``location`` is a folder holding ``<table>.<fmt>`` entries or a mapping of
    table name to path.  Any Spark file format works; Parquet and ORC keep
    filter push-down and column pruning for every report downstream.
    """
    paths = table_paths(location, fmt)
    return SalesTables(lambda name: read_table(spark, paths[name], name, fmt, **options))


def read_flag_documents(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Read the fetched lookup documents (``doc_name``, ``fetched_at``, ``body``)."""
    path = f"{location.rstrip('/')}/flag_documents.{fmt}"
    return conform_table(spark.read.format(fmt).load(path), "flag_documents")


def table_row_counts(spark: SparkSession, tables: SalesTables) -> DataFrame:
    """One row per table: ``table_name`` and the number of rows read.

    Each count is its own small job (a Parquet count reads footers and row
    groups only); the six results form a six-row DataFrame.
    """
    rows = [(name, df.count()) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
