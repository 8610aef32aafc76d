"""Corpus jobs over a folder of tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.embedding_links import embedding_links
from ledgerline.llm.exact_copies import exact_copies
from ledgerline.llm.language import identify_language, train_language_model
from ledgerline.llm.license_scan import scan_licenses
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.piece_encoding import encode_pieces
from ledgerline.llm.private_data import KINDS, private_data
from ledgerline.llm.resampling import resample_like
from ledgerline.llm.simhash import simhash_groups
from ledgerline.llm.token_files import read_token_files, write_token_files
from ledgerline.llm.url_rules import UrlRule, filter_urls
from ledgerline.llm.vector_codes import compress_vectors
from ledgerline.session import new_work_dir

URL_RULES = (
    UrlRule("com/", "allow"),
    UrlRule("example.com/en/", "block"),
    UrlRule("www.example.com/en/", "allow"),
    UrlRule("net/es/", "block"),
    UrlRule("net/fr/", "block"),
)
# For hosts that no rule names, by category: words that block a host anywhere in its
# name, and words that also occur inside harmless ones, so must stand alone.
BLOCKED_HOST_WORDS = {
    "adult": (("porn", "hentai"), ("adult", "sex", "xxx", "escorts")),
    "gambling": (("casino", "gambling", "jackpot"), ("bet", "bets", "betting", "poker", "slots")),
    "ads": (("adserv", "doubleclick"), ("ads", "adtrack", "popads")),
    "pharmacy": (("viagra",), ("cialis", "pills", "meds", "pharmacy")),
    "spam": (("spam",), ()),
}


def host_globs(anywhere: Sequence[str], alone: Sequence[str]) -> list[str]:
    """Globs for hosts with such words, with or without a path."""
    hosts = [f"*{word}*" for word in anywhere]
    hosts += [f"{before}{word}{after}" for word in alone for before in ("", "*.", "*-") for after in (".*", "-*")]
    return [host + path for host in hosts for path in ("", "/**")]


BLOCKED_GLOBS = tuple(glob for words in BLOCKED_HOST_WORDS.values() for glob in host_globs(*words))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_copies(table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, never learnt from, to measure a model on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, predicted by a model of the labelled ones."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(documents.where(~is_held_out(F.col("doc_id"))))
    found = identify_language(documents.drop("lang"), model)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many copies of each document a mix by source weights takes."""
    return mix_sources(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings within each label."""
    return embedding_links(table(spark, tables_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints are at most two bits apart."""
    return simhash_groups(table(spark, tables_dir, "documents"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL may be used, and by which rule."""
    return filter_urls(table(spark, tables_dir, "pages"), URL_RULES, BLOCKED_GLOBS)


def piece_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of what they decode to."""
    encoded = encode_pieces(table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents to token files; what reading these gives per document."""
    documents = table(spark, tables_dir, "documents")
    files = write_token_files(documents, tokenizer_file("byte_bpe_50k.json", tokenizers), new_work_dir(spark, "token-files"))
    return read_token_files(files).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32")
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    found = private_data(table(spark, tables_dir, "documents"))
    formed = F.filter("spans", lambda s: ~s["learnt"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform(formed, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(formed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Under which licenses each document says to stand, by phrases and by notices."""
    found = scan_licenses(table(spark, tables_dir, "documents"))
    labels = F.array_union("phrase_labels", F.transform("blocks", lambda b: b["label"]))
    share = F.array_max(F.transform("blocks", lambda b: b["share"]))
    return found.select(
        "doc_id", "n_words", F.col("n_places").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.col("n_places") > 0, 1.0).otherwise(F.coalesce(share, F.lit(0.0))).alias("score"),
    )


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn towards those that read like the benchmark."""
    drawn = resample_like(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 16-byte code for every embedding, with what it loses."""
    coded, books = compress_vectors(table(spark, tables_dir, "embeddings"))
    digest = F.lit(books and books.digest()).cast("string")
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", digest.alias("codebooks_sha256"))
