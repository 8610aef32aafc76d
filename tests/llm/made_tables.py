"""Small tables for the tests of corpus jobs; all texts are made up."""

from __future__ import annotations

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}

# What goes wrong in real texts.
ODD_TEXTS = [
    None, "", " \t\n", "x", "...", "İstanbul K ſ Å ΑΣ", "a b c\x0bd\x1fe", "日本語のテキスト、区切りなし", "tab\tand\r\nline  breaks\n\n",
    "same text", "same text", "SAME  Text", "word " * 3000, "é é", "\U0001f600 ok \U0001f600", "12 34 5.6", "\x00\x01 a",
]


def write_tables(spark, folder, **tables) -> str:
    """Writes rows as tables in ``folder`` and returns it."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def document_rows(texts, langs=("en",), sources=("a", "b", None)):
    """Rows of the documents table; ids are far apart and not in order."""
    return [(k * 37 % 1009, t, langs[k % len(langs)], sources[k % len(sources)], None if t is None else len(t)) for k, t in enumerate(texts)]
