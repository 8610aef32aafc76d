"""License phrases and notices, against plain Python over every block."""

from __future__ import annotations

import math
import random
import re

from conftest import rows
from made_tables import ODD_TEXTS, document_rows, write_tables
from ledgerline.llm import queries
from ledgerline.llm.license_scan import NOTICES, scan_licenses

PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def phrases_by_hand(text):
    found, held = [], words(text)
    for label, phrase in PHRASES.items():
        phrase = phrase.split()
        found += [(k, label) for k in range(len(held)) if held[k : k + len(phrase)] == phrase]
    starts = [k for k, _ in found]
    return len(held), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found}))


def blocks_by_hand(text, notices, threshold):
    """Every block and notice that match, without regard to better ones."""
    step, held = max(len(words(t)) for texts in notices.values() for t in texts), words(text)
    for start in range(0, len(held), step):
        block = set(held[start : start + 2 * step])
        for label, texts in notices.items():
            for notice in map(set, map(words, texts)):
                if len(notice & block) >= math.ceil(threshold * len(notice) - 1e-9):
                    yield start, label, len(notice & block) / len(notice)


def made_texts():
    """Made-up prose with license notices, whole and worn, and their words out of place."""
    rng = random.Random(2)
    prose = "the of and license version software work under public free terms to in a permission notice".split()
    notices = [text for texts in NOTICES.values() for text in texts]
    texts = [
        "Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "Licensed under CC BY-NC 4.0. cc by nc", "xunder the mit license",
        "under the mit licenses", "cc by nc sa cc by\nNC", "This work is licensed under the GNU General Public License, version 3.",
    ]
    for k in range(150):
        notice = rng.choice(notices).split()
        for _ in range(k % 4):
            notice[rng.randrange(len(notice))] = rng.choice(prose)
        before, after = (rng.choices(prose + [f"w{i}" for i in range(100)], k=rng.randrange(150)) for _ in range(2))
        texts.append(" ".join([*before, *notice, *after]).upper() if k % 5 == 0 else " ".join([*before, *notice, *after]))
    return texts


def test_query_finds_phrases_and_more(spark, tmp_path):
    docs = document_rows(ODD_TEXTS + made_texts())
    found = {r[0]: r[1:] for r in rows(queries.license_notices(spark, write_tables(spark, tmp_path, documents=docs)))}
    assert len(found) == len(docs)
    for doc_id, text, *_ in docs:
        *base, labels, score = found[doc_id]
        assert tuple(base) == phrases_by_hand(text)
        assert set(filter(None, base[4].split(","))) <= set(labels.split(",")) and 0 <= score <= 1
        assert bool(labels) == (score > 0)
    by_text = {text: found[i] for i, text, *_ in docs}
    assert by_text["This work is licensed under the GNU General Public License, version 3."][5:] == ("gpl-3", 1.0)
    assert by_text["Released under the MIT License."][5] == "mit"


def test_blocks_are_all_that_hold_enough_of_a_notice(spark):
    texts = ODD_TEXTS + made_texts()
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for threshold in (0.9, 0.6):
        found = {r["doc_id"]: {tuple(b) for b in r["blocks"]} for r in scan_licenses(df, threshold=threshold).collect()}
        step = max(len(words(t)) for notice in NOTICES.values() for t in notice)
        count = 0
        for k, text in enumerate(texts):
            every = set(blocks_by_hand(text, NOTICES, threshold))
            assert found[k] <= every
            for start, _, share in every - found[k]:  # only where another one close by fits as well or better
                assert any(abs(other - start) <= step and better >= share for other, _, better in found[k])
            count += len(every)
        assert count > 100


def test_the_closest_of_similar_notices_wins(spark):
    texts = [
        "licensed under the GNU Lesser General Public License version 3", "licensed under the GNU General Public License version 2",
        "x " * 30 + "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [{b["label"] for b in r["blocks"]} for r in found] == [{"lgpl-3"}, {"gpl-2"}, {"cc-by-nc-sa"}]


def test_an_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
