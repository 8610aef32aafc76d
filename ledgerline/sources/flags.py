"""The country-flag lookup, read from the fetched JSON document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.expressions import trim_space

FLAG_DOCUMENT = "country_flags.json"


def lookup_from_json(documents: DataFrame, key: str = "name", value: str = "image", body: str = "body") -> DataFrame:
    """Turn JSON array documents into a lookup: one row per trimmed ``key``
    with its ``value``.

    Each body is parsed whole as one JSON array.  Keys lose all outer white
    space (Unicode spaces and line breaks too) but keep inner spaces and case.
    For a key repeated after trimming, the entry latest in the array wins,
    even when its value is null.  Entries whose key is missing or not a JSON
    string are skipped; other fields are ignored.
    """
    entries = documents.select(F.posexplode(F.from_json(body, "array<variant>")).alias("pos", "entry"))
    raw_key = F.variant_get("entry", f"$.{key}", "variant")
    named = entries.where(F.schema_of_variant(raw_key) == "STRING").select(
        "pos",
        trim_space(F.variant_get("entry", f"$.{key}", "string")).alias(key),
        F.try_variant_get("entry", f"$.{value}", "string").alias(value),
    )
    latest = named.groupBy(key).agg(F.max_by(F.struct(value), "pos").alias("entry"))
    return latest.select(key, F.col(f"entry.{value}").alias(value))


def read_flag_lookup(flag_documents: DataFrame, doc_name: str = FLAG_DOCUMENT) -> DataFrame:
    """The country-flag lookup (``name``, ``image``) from the fetched document
    named ``doc_name`` in the ``flag_documents`` table."""
    return lookup_from_json(flag_documents.where(F.col("doc_name") == doc_name), "name", "image")


def read_lookup(spark: SparkSession, path: str, key: str = "name", value: str = "image") -> DataFrame:
    """A lookup from a JSON array file (or folder of them), each file read whole."""
    documents = spark.read.text(path, wholetext=True).withColumnRenamed("value", "body")
    return lookup_from_json(documents, key, value)
