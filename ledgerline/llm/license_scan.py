"""Finding license notices in texts, by exact phrases and by the words of notices.

A text is cut into overlapping blocks of words, and a block matches a notice if
it contains enough of its different words.  This is an exact set-similarity
join: words are ordered from rare to common over all documents, and since a
matching block can lack only a few words of the notice, it shares one of the
notice's few rarest.  Blocks and notices meet on these alone, pairs whose sizes
or places in the order rule a match out are dropped, and the rest is compared
word by word.  Everything runs as DataFrame expressions and joins.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import new_work_dir
from ledgerline.sinks.files import write_table

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

_CC = "this work is licensed under a creative commons attribution{} 4.0 international license"
_GNU = "licensed under the gnu {}general public license version {}"
_GNU_HEADER = (
    "you can redistribute it and/or modify it under the terms of the gnu {}general public license "
    "as published by the free software foundation, either version {} of the license, or any later version"
)
# What licenses ask to be written above a work, by label.
NOTICES = {
    "mit": (
        "permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    ),
    "apache-2": (
        "licensed under the apache license, version 2.0",
        "you may not use this file except in compliance with the license. you may obtain a copy of the license at",
    ),
    "bsd": (
        "redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "isc": (
        "permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    "mpl-2": ("this source code form is subject to the terms of the mozilla public license, v. 2.0",),
    "boost": ("distributed under the boost software license, version 1.0",),
    "unlicense": ("this is free and unencumbered software released into the public domain",),
    "gpl-2": (_GNU.format("", 2), _GNU_HEADER.format("", 2)),
    "gpl-3": (_GNU.format("", 3), _GNU_HEADER.format("", 3)),
    "lgpl-2.1": (_GNU.format("lesser ", 2.1), _GNU_HEADER.format("lesser ", 2.1)),
    "lgpl-3": (_GNU.format("lesser ", 3), _GNU_HEADER.format("lesser ", 3)),
    "agpl-3": (_GNU.format("affero ", 3), _GNU_HEADER.format("affero ", 3)),
    "cc-by": (_CC.format(""),),
    "cc-by-sa": (_CC.format("-sharealike"),),
    "cc-by-nc": (_CC.format("-noncommercial"),),
    "cc-by-nd": (_CC.format("-noderivatives"),),
    "cc-by-nc-sa": (_CC.format("-noncommercial-sharealike"),),
    "cc-by-nc-nd": (_CC.format("-noncommercial-noderivatives"),),
    "cc0": ("to the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",),
}

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # of lower-cased text
_INDEX = "array<struct<word string, place int, notice int, family int, label string, needed int, words array<string>>>"


def _plain_words(text: str) -> list[str]:
    lowered = text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    return [word for word in re.split(_BETWEEN_WORDS, lowered) if word]


def words_of(text: Column) -> Column:
    """Runs of letters, digits and all non-ASCII characters, A to Z in lower case;
    null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def _literal(words: Sequence[str]) -> Column:
    return F.split(F.lit(" ".join(words)), " ")


def _places(joined: Column, phrase: str) -> Column:
    """``(count, first, after)``: how often the words of a phrase stand in a text of
    words with a space around each, how many words come before the first place,
    and how many there are from the word after the start of the last."""
    first, *more = _plain_words(phrase)
    # Only the first word is taken, so that places may overlap.
    gaps = F.split(joined, f" {first}(?={''.join(f' {word}' for word in more)} )", -1)

    def words(gap: Column) -> Column:
        return F.length(gap) - F.length(F.replace(gap, F.lit(" "), F.lit("")))

    # As the only element of an array, the gaps are found once.
    found = F.transform(F.array(gaps), lambda g: F.struct(
        (F.size(g) - 1).alias("count"), words(F.element_at(g, 1)).alias("first"), (words(F.element_at(g, -1)) - 1).alias("after")
    ))[0]
    return F.when(F.contains(joined, F.lit(f" {' '.join([first, *more])} ")), found)


def _families(notices: Sequence[set[str]], threshold: float) -> list[int]:
    """A number for each notice, equal where one could be taken for the other."""
    family = list(range(len(notices)))
    for a, b in combinations(range(len(notices)), 2):
        if len(notices[a] & notices[b]) >= threshold * min(len(notices[a]), len(notices[b])):
            family = [family[a] if f == family[b] else f for f in family]
    return family


def _notice_index(spark: SparkSession, notices: Sequence[tuple[str, set[str]]], order: Mapping[str, int], threshold: float) -> DataFrame:
    """One row for each of the rarest words of each notice, of which any match has
    at least one."""
    families, index = _families([words for _, words in notices], threshold), []
    for number, (label, words) in enumerate(notices):
        ordered = sorted(words, key=order.__getitem__)
        needed = math.ceil(threshold * len(ordered) - 1e-9)
        for place, word in enumerate(ordered[: len(ordered) - needed + 1]):
            index.append({"word": word, "place": place, "notice": number, "family": families[number], "label": label, "needed": needed, "words": ordered})
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(index)), _INDEX)))


def _matching_blocks(blocks: DataFrame, index: DataFrame) -> DataFrame:
    """``(row, block, label, share)`` for ``blocks(row, block, words)`` and the notices
    that fit them, ``share`` being the part of the notice's words found.

    Where notices are much alike, only the one that fits best in a block and
    those it overlaps stays.
    """
    at = blocks.select("row", "block", F.col("words").alias("held"), F.posexplode("words").alias("at", "word"))
    # The index grows with the notices given, not with the documents.
    met = at.join(F.broadcast(index), "word")
    left = F.least(F.size("words") - F.col("place"), F.size("held") - F.col("at"))
    common = F.array_intersect("words", "held")
    # Counted from the first word in common, no more than the rest can follow.
    met = met.where(left >= F.col("needed")).withColumn("common", common)
    met = met.where((F.col("common")[0] == F.col("word")) & (F.size("common") >= F.col("needed")))
    fit = F.struct((F.size("common") / F.size("words")).alias("share"), F.size("words").alias("size"))
    near = Window.partitionBy("row", "family").orderBy("block").rangeBetween(-1, 1)  # a part of one text
    best = met.withColumn("fit", fit).withColumn("best", F.max("fit").over(near))
    return best.where("fit = best").select("row", "block", "label", "fit.share")


def scan_licenses(
    df: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``df``: its id, ``n_words``; for the exact ``phrases``
    (text to label) ``n_places``, ``first_word``, ``last_word`` (their smallest and
    largest start, words counted from 0) and ``phrase_labels``; and for the
    ``notices`` (label to texts) ``blocks``: ``(first_word, label, share)`` of every
    block with at least ``threshold`` of a notice's different words.

    Blocks are twice as long as the longest notice and start one such length
    apart, so each notice lies wholly in one.  The order of words in a block
    isn't looked at.  A null or empty text has no words and matches nothing;
    rows that share an id are kept apart; an empty table gives an empty result;
    other columns are not read.
    """
    spark = df.sparkSession
    known = [(label, set(_plain_words(text))) for label, texts in notices.items() for text in texts]
    step = max(len(_plain_words(text)) for texts in notices.values() for text in texts)
    vocabulary = sorted(set().union(*(words for _, words in known)))
    texts = df.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("all_words"))

    seen = texts.select(F.explode(F.array_intersect(_literal(vocabulary), F.col("all_words"))).alias("word")).groupBy("word").count()
    documents = dict(seen.collect())  # one row per word of the notices at most
    ordered = sorted(vocabulary, key=lambda word: (documents.get(word, 0), word))
    index = _notice_index(spark, known, {word: k for k, word in enumerate(ordered)}, threshold)
    rarest = sorted({r["word"] for r in index.select("word").collect()})

    words, n = F.col("all_words"), F.size("all_words")
    starts = F.sequence(F.lit(0), F.floor((n - 1) / step).cast("int"))
    blocks = F.transform(starts, lambda b: F.struct(b.alias("block"), F.array_intersect(_literal(ordered), F.slice(words, b * step + 1, 2 * step)).alias("words")))
    blocks = F.when(F.arrays_overlap(words, _literal(rarest)), F.filter(blocks, lambda b: F.arrays_overlap(b["words"], _literal(rarest))))
    joined = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    rows = texts.select(
        F.monotonically_increasing_id().alias("row"), "id", n.cast("long").alias("n_words"), blocks.alias("blocks"),
        F.transform(F.array(joined), lambda j: F.array(*(_places(j, phrase) for phrase in phrases)))[0].alias("places"),
    )
    rows = write_table(rows, new_work_dir(spark, "license-scan"))

    matches = _matching_blocks(rows.select("row", F.inline("blocks")), index)
    match = F.struct((F.col("block") * step).cast("long").alias("first_word"), "label", "share")
    matches = matches.groupBy("row").agg(F.sort_array(F.collect_set(match)).alias("found"))  # bounded by the row's text
    labels = F.filter(F.transform(F.arrays_zip(F.col("places").alias("p"), F.array(*map(F.lit, phrases.values())).alias("label")), lambda z: F.when(z["p"].isNotNull(), z["label"])), lambda x: x.isNotNull())
    last = F.array_max(F.transform("places", lambda p: F.col("n_words") - 1 - p["after"]))
    none = F.array().cast("array<struct<first_word:bigint,label:string,share:double>>")
    return rows.join(matches, "row", "left").select(
        F.col("id").alias(id_col), "n_words",
        F.aggregate("places", F.lit(0).cast("long"), lambda s, p: s + F.coalesce(p["count"], F.lit(0))).alias("n_places"),
        F.array_min(F.transform("places", lambda p: p["first"].cast("long"))).alias("first_word"), last.cast("long").alias("last_word"),
        F.array_sort(F.array_distinct(labels)).alias("phrase_labels"), F.coalesce("found", none).alias("blocks"),
    )
