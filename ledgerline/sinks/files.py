"""Writing reports out: JSON Lines feeds, CSV exports and quarantine tables.

Writers never overwrite or delete a folder they did not create in the same
call: every write goes to a new folder (``errorifexists``), and replacing a
published copy is done by publishing a new version (see ``publish``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# What a null cell reads back as before it becomes null: no exported text holds it.
_CSV_NULL_READ = "\x00"

# Rows per CSV file: stays under the row limit of common spreadsheet programs.
CSV_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_json_lines(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write one JSON object per row, every field present (nulls as ``null``)."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path, compression=compression)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).json(path)


def export_csv(df: DataFrame, path: str, rows_per_file: int = CSV_ROWS_PER_FILE) -> None:
    """Write ``df`` as a folder of CSV files, each with a header line.

    Fields holding the delimiter, a quote or a line break are quoted with
    inner quotes doubled; outer spaces are kept; empty text is written ``""``
    and null as nothing; doubles in their shortest exact form.
    """
    (
        df.write.mode("errorifexists")
        .options(**_CSV_OPTIONS, nullValue="", emptyValue='""')
        .option("maxRecordsPerFile", rows_per_file)
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a folder written by ``export_csv`` back with its declared schema."""
    options = {**_CSV_OPTIONS, "nullValue": _CSV_NULL_READ, "emptyValue": "", "multiLine": "true"}
    return spark.read.schema(schema).options(**options).csv(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at a new ``path`` and return the stored rows."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and the path object.  A store that
    can't be reached is an error, never an empty one."""
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(sc._jsc.hadoopConfiguration()), hpath


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created earlier in the same call."""
    fs, hpath = _filesystem(spark, path)
    fs.delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _filesystem(spark, path)
    return bool(fs.exists(hpath))
