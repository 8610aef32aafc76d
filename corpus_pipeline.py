"""From raw documents to training tokens, in five stages.

``run(spark, tables_dir)`` takes the ``documents`` table through ``STAGES``.  Each
stage is written before the next one reads it, so a stage never repeats the
work of those before.  Every stage but the last returns the columns it was
given.  Ids are expected to be unique: where rows share one, the stages that
decide by id treat them alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.exact_copies import exact_copies
from ledgerline.llm.language import identify_language, train_language_model
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.piece_encoding import encode_pieces
from ledgerline.llm.queries import table, tokenizer_file
from ledgerline.llm.simhash import simhash_groups
from ledgerline.session import new_work_dir
from ledgerline.sinks.files import write_table

# The columns that stages read.
READ = ("doc_id", "text", "lang", "source")


def packed(docs: DataFrame) -> DataFrame:
    """The columns that stages read, and all others in one, so that no name of
    theirs clashes with those an operator uses."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in READ]
    return docs.select(*READ, F.struct(*others or [F.lit(0)]).alias("others"))


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows that ``packed`` made."""
    return rows.select(*(F.col(c) if c in READ else F.col("others").getField(c).alias(c) for c in docs.columns))


def in_a_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without any language: no text, or none with a letter.  Those
    that stay without a label get the language of their text."""
    model = train_language_model(docs)
    if not model.languages:  # no document is labelled, so only letters can tell
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Any text with a letter scores above zero.
    found = identify_language(packed(docs), model).where("score > 0")
    return unpacked(found.withColumn("lang", F.coalesce("lang", "lang_pred")), docs)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text stays, the one with the smallest id."""
    return unpacked(exact_copies(packed(docs)).where("kept"), docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of similar fingerprints stays, the one with the
    smallest id; documents without an id stay."""
    groups = simhash_groups(docs, shingle_words=3, max_bits=2)
    gone = groups.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("stays")).where("not stays")
    return unpacked(packed(docs).join(gone, "doc_id", "left_anti"), docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, which may be never."""
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("copies"))
    taken = packed(docs).join(copies.where("copies > 0"), F.equal_null("doc_id", "mixed_id"))
    return unpacked(taken.withColumn("time", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))), docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language identification", in_a_language),
    ("exact copies", without_copies),
    ("near copies by fingerprint", without_near_copies),
    ("source mixture", mixed_by_source),
    ("token ids", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of the ``documents`` table after all stages."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), new_work_dir(spark, "corpus"))
    return docs
