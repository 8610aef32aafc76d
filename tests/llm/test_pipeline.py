"""The pipeline's stages on a few made-up documents."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from made_tables import ODD_TEXTS, document_rows, write_tables
from sentencepiece import SentencePieceProcessor


def test_stages_keep_columns_and_take_effect(spark):
    rng = random.Random(1)
    words = {"en": "the water and this house with other".split(), "de": "der das nicht schön über wasser zeit".split()}
    texts = [" ".join(rng.choices(words[lang], k=40)) for lang in ("en", "de") for _ in range(40)]
    rows = [(i, t, ("en", "de")[i // 40], f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    rows += [(90, texts[0], None, None, None), (91, None, "en", "s0", 0), (92, "12 34", None, "s1", 5), (93, texts[5] + "\n", "en", "s2", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(80))
    mixed = corpus_pipeline.mixed_by_source(spark, kept, "")
    assert mixed.columns == docs.columns
    count = mixed.groupBy("doc_id").count().collect()
    assert {r["count"] for r in count} <= {1, 2} and mixed.count() > 80
    tokens = corpus_pipeline.encoded(spark, mixed, "")
    assert {(r["doc_id"], r["decoded"]) for r in tokens.collect()} <= {(i, t) for i, t, *_ in rows}


def test_stages_keep_columns_with_names_of_their_own(spark):
    names = ["lang_pred", "kept", "keep_id", "_row", "component_id", "copies", "mixed_id", "time", "others", "a.b"]
    rows = [(i, f"the water of house {i} and others", "en", "s", *names) for i in range(20)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    for _, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        assert {tuple(r)[4:] for r in found.collect()} == {tuple(names)}


def test_stages_on_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0


def test_documents_without_labels_stay(spark):
    texts = ["the water and this house", "über wasser", "12 34", "", None]
    for label in (None, "und"):
        docs = spark.createDataFrame([(i, t, label, "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
        found = corpus_pipeline.in_a_language(spark, docs, "")
        assert found.columns == docs.columns
        assert {r["doc_id"] for r in found.collect()} == {0, 1}


def test_missing_labels_are_filled_from_the_text(spark):
    rng = random.Random(4)
    words = {"en": "the water and this house with other".split(), "de": "der das nicht schön über wasser zeit".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang if i % 5 else None) for i, lang in enumerate(["en", "de"] * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'s' as source")
    found = {r["doc_id"]: r["lang"] for r in corpus_pipeline.in_a_language(spark, docs, "").collect()}
    assert found == {i: ("en", "de")[i % 2] for i in range(100)}


def test_run_takes_documents_to_tokens(spark, tmp_path):
    texts = [*ODD_TEXTS, *(f"number {i} of the houses by the water, and {'this ' * i}" for i in range(30))]
    found = corpus_pipeline.run(spark, write_tables(spark, tmp_path, documents=document_rows(texts)))
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    by_id = {row[0]: row[1] for row in document_rows(texts)}
    rows = found.collect()
    assert rows and all(r["ids"] == library.encode(by_id[r["doc_id"]]) + [library.eos_id()] for r in rows)
    assert all(any(map(str.isalpha, by_id[r["doc_id"]])) for r in rows)
