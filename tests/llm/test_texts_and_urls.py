"""Languages, source mixing, URL rules, tool calls and personal data.
All texts, identifiers and chat turns are made up for the tests."""

from __future__ import annotations

import fnmatch
import json
import random
import re

import pytest

from pyspark.sql import functions as F

from ledgerline.llm.language import identify_language, train_language_model
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.private_data import _matches, private_data
from ledgerline.llm.queries import BLOCKED_GLOBS
from ledgerline.llm.tool_calls import canonical_json, format_chats, ordered_calls, schema_error
from ledgerline.llm.url_rules import GlobAutomaton, UrlRule, filter_urls

WORDS = {
    "en": "the of and with that this thing other which from nation water house".split(),
    "de": "der die und nicht eine schön straße über wasser haus ungewiss zeit".split(),
    "fr": "le la des être avec une élève maison où très beaucoup peut eau".split(),
}


def prose(language: str, rng: random.Random, words: int) -> str:
    return " ".join(rng.choices(WORDS[language], k=words))


def test_language_model_on_texts_it_has_not_seen(spark):
    rng = random.Random(1)
    docs = [(i, prose(lang, rng, rng.randint(5, 60)), lang) for i in range(600) for lang in [list(WORDS)[i % 3]]]
    odd = [(1000, None, "en"), (1001, "", None), (1002, "123 ... !", "de"), (1003, prose("de", rng, 40_000), None)]
    df = spark.createDataFrame(docs + odd, "doc_id long, text string, lang string")
    model = train_language_model(df.where("doc_id % 4 <> 2"), sample_documents=300)
    found = {r["doc_id"]: r for r in identify_language(df, model).collect()}
    held = [(i, lang) for i, _, lang in docs if i % 4 == 2]
    assert sum(found[i]["lang_pred"] == lang for i, lang in held) >= 0.97 * len(held)
    assert all(0 <= r["score"] <= 1 for r in found.values()) and len(found) == len(docs) + len(odd)
    assert [found[i]["lang_pred"] for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "de"]
    untaught = train_language_model(df.where("lang is null"))
    assert {r["lang_pred"] for r in identify_language(df, untaught).collect()} == {"und"}


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * min(int(rng.paretovariate(1.1) * 5), 3000), "abcde"[min(i % 12, 4)]) for i in range(1500)]
    rows += [(5000, None, "a"), (5001, "one two", None), (5002, " ", "z"), (5003, "copy of it", "a"), (5003, "copy of it", "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(df).collect()
    assert len(found) == len(rows)
    size, taken, target = {}, {}, {}
    source = {i: s for i, _, s in rows}
    for r in found:
        s = source[r["doc_id"]]
        size[s], taken[s], target[s] = size.get(s, 0) + r["size"], taken.get(s, 0) + r["taken"], r["target"]
        assert r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for s in size:
        assert target[s] <= 2 * size[s] * (1 + 1e-9)
        assert abs(taken[s] - target[s]) <= max(5, 0.01 * target[s]), s
    assert sorted(mix_sources(df.repartition(7)).collect(), key=str) == sorted(found, key=str)
    assert mix_sources(df.limit(0)).collect() == []


def test_automaton_matches_like_one_glob_at_a_time():
    rng = random.Random(3)
    globs = ["".join(rng.choices(["a", "b", "?", "**", ".", "é"], k=rng.randint(1, 9))) for _ in range(60)]
    texts = ["".join(rng.choices("ab.é/😀", k=rng.randint(0, 14))) for _ in range(400)] + ["a" * 5000]
    found = GlobAutomaton(globs).matches(texts)
    for k, glob in enumerate(globs):
        for i, text in enumerate(texts[:-1]):
            assert found[i, k] == fnmatch.fnmatchcase(text, glob), (glob, text)
    assert GlobAutomaton(["*.a/**"]).matches(["x.a/b", "x/y.a/b", ".a/"]).ravel().tolist() == [True, False, True]


def test_longest_rule_decides(spark):
    rules = [UrlRule("com/", "allow"), UrlRule("shop.com/en/", "block"), UrlRule("net/es/", "block")]
    urls = {
        "http://COM/": "com/", "https://www.Shop.com/en/x?y": "shop.com/en/", "https://shop.com/EN/": "com/", "http://eshop.com/en/": "com/",
        "http://a.net/es/#z": "net/es/", "http://com?x": None, "com/en/": None, "": None, None: None, "x://a.org/u://b.com/": None,
    }
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r for r in filter_urls(df, rules, ["*.org/u**"]).collect()}
    assert [found[i]["rule"] for i in range(len(urls))] == list(urls.values())
    assert [found[i]["verdict"] for i in range(len(urls))] == ["allow", "block", "allow", "allow", "block", "allow", "allow", "allow", "allow", "block"]
    assert filter_urls(df.limit(0), rules).collect() == []


TOOLS = {"find": {"type": "object", "properties": {"n": {"type": "integer", "minimum": 1}}, "required": ["n"], "additionalProperties": False}}


def test_unwanted_hosts_are_blocked_with_and_without_a_path():
    # All hosts are made up for the test.
    blocked = ["best-casino.example", "m.poker.example", "ads.example", "x.ads-net.example", "my-pills.example", "sex.example", "nospam4u.example"]
    allowed = ["uploads.example", "essex.example", "specialist.example", "alphabet.example", "news.example"]
    automaton = GlobAutomaton(BLOCKED_GLOBS)
    for path in ("", "/", "/a/b.html"):
        assert automaton.matches([host + path for host in blocked]).any(axis=1).all()
        assert not automaton.matches([host + path for host in allowed]).any()
    assert not automaton.matches(["news.example/casino/ads.html"]).any()


def test_calls_follow_the_results_they_use():
    late = {"id": "a", "name": "find", "arguments": {"n": {"$result": "b"}}}
    found = ordered_calls(json.dumps([late, {"id": "b", "name": "find", "arguments": '{"n": 2}'}]), TOOLS)
    assert [(c["id"], c["error"]) for c in found] == [("b", None), ("a", None)]
    assert found[0]["arguments"] == '{"n":2}'
    loop = ordered_calls(json.dumps([late, {"id": "b", "name": "find", "arguments": {"n": {"$result": "a"}}}]), TOOLS)
    assert all("wait" in c["error"] for c in loop)
    assert ordered_calls("[1", TOOLS)[0]["error"].startswith("calls:")
    assert ordered_calls('[{"name": "other"}]', TOOLS)[0]["error"] == "name: unknown tool"
    for value, error in (({"n": 0}, "out of range"), ({"n": True}, "type"), ({}, "missing"), ({"n": 1, "m": 1}, "unknown")):
        assert error in schema_error(value, TOOLS["find"])
    assert canonical_json({"b": "é", "a": [1.5, None]}) == '{"a":[1.5,null],"b":"é"}'


def test_ids_that_start_again_each_turn(spark):
    call = '[{"id":"call_0","name":"find","arguments":{"n":1}}]'
    both = '[{"id":"call_0","name":"find","arguments":{"n":1}},{"name":"find","arguments":{"n":1}}]'
    # Made-up chat turns.
    given = [
        (1, 0, "assistant", "first", call, None), (1, 1, "tool", "one", None, "call_0"), (1, 2, "assistant", "second", call, None),
        (1, 3, "tool", "two", None, "call_0"), (1, 4, "assistant", "third", call, None), (2, 0, "assistant", "no id", both, None), (2, 1, "tool", "x", None, "call_0"),
    ]
    df = spark.createDataFrame(given, "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string")
    found = {(r["conv_id"], json.loads(r["message"])["content"]): (r["turn"], r["status"]) for r in format_chats(df, TOOLS).collect()}
    assert found == {
        (1, "first"): (0, "ok"), (1, "one"): (0, "ok"), (1, "second"): (2, "ok"), (1, "two"): (2, "ok"), (1, "third"): (4, "no result"),
        (2, "no id"): (0, "no result"), (2, "x"): (0, "ok"),
    }


def test_chats_link_calls_and_results(spark):
    calls = '[{"id":"c1","name":"find","arguments":{"n":1}},{"id":"c2","name":"find","arguments":{"n":2}}]'
    rows = [
        (1, 0, "user", "hi", None, None), (1, 1, "assistant", None, calls, None), (1, 2, "user", "and?", None, None),
        (1, 3, "tool", "two", None, "c2"), (1, 4, "tool", "one", None, "c1"), (1, 5, "tool", "again", None, "c1"),
        (1, 6, "tool", "lost", None, "c9"), (2, 0, "tool", "other chat", None, "c1"), (2, 1, "assistant", "x", '[{"id":"q","name":"find","arguments":{"n":1}}]', None),
        (None, None, None, None, None, None), (None, 3, "tool", "x", None, None),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string")
    found = format_chats(df, TOOLS).collect()
    assert len(found) == len(rows)
    first = sorted((r for r in found if r["conv_id"] == 1), key=lambda r: (r["turn"], r["part"]))
    assert [(r["turn"], r["part"], r["status"], json.loads(r["message"])["content"]) for r in first] == [
        (0, 0, "ok", "hi"), (1, 0, "ok", ""), (1, 1, "ok", "one"), (1, 2, "ok", "two"), (2, 0, "ok", "and?"), (5, 0, "repeated", "again"), (6, 0, "no call", "lost")
    ]
    assert {(r["turn"], r["status"]) for r in found if r["conv_id"] == 2} == {(0, "no call"), (1, "no result")}
    assert format_chats(df.limit(0), TOOLS).collect() == []


def test_personal_data_by_form_and_by_context(spark):
    seeds = [(i, f"é please write to user{i}@mail.example now") for i in range(12)]
    rows = seeds + [
        (100, "Please  write to agent007 now"), (101, None), (102, ""), (103, "room agent008 is free"),
        (104, "x@y.z_a@b.c 1.2.3.4.5 999.1.1.1, 4111 1111 1111 1111 +1 (222) 333-4444."), (105, "a" * 200_000 + " " + "1 " * 60_000),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"], s["learnt"]) for s in r["spans"]] for r in private_data(df).collect()}
    assert len(found) == len(rows)
    assert found[3] == [("email", 18, 36, False)]
    assert found[100] == [("email", 17, 25, True)]
    assert found[101] == found[102] == found[103] == found[105] == []
    assert found[104] == [("email", 0, 5, False), ("email", 5, 11, False), ("ip", 12, 19, False), ("card", 33, 52, False), ("phone", 53, 70, False)]
    assert private_data(df.limit(0)).collect() == []


def test_contexts_lead_to_whole_identifiers(spark):
    # All addresses and numbers are made up for the test.
    texts = [f"please write to user{i}@mail.example or call me at +44 20 7946 {1000 + i} today" for i in range(20)]
    new = {
        "please write to jane.doe@localhost.": ("email", "jane.doe@localhost"),
        "you can call me at 020 7946 0958, thanks": ("phone", "020 7946 0958"),
        "you can call me at (020) 7946-0959 or later": ("phone", "(020) 7946-0959"),
        "room 12b, call me at 020 7946 0960": ("phone", "020 7946 0960"),
        "a well-known house of 12 30 rooms": None,
    }
    df = spark.createDataFrame(list(enumerate([*texts, *new])), "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in private_data(df).collect()}
    for i, (text, expected) in enumerate(new.items(), len(texts)):
        assert [(s["kind"], text[s["start"] : s["end"]]) for s in found[i] if s["learnt"]] == [expected] * (expected is not None)


def test_contexts_reach_over_earlier_matches(spark):
    # All addresses are made up for the test.
    texts = [f"from a{i}@mail.example to b{i}@mail.example" for i in range(3)] + ["1a 2b c3 d4 " * 20_000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(_matches(F.col("text")).alias("forms")).collect()
    for text, row in zip(texts, rows):
        for form in row["forms"]:
            end = 0
            for match in form["matches"] or []:
                start = end + match["gap"]
                end = start + len(match["found"])
                words = re.findall(r"[^\W_]+", text[max(0, start - 100) : start])[-2:]
                assert match["context"] == (" ".join(words) if len(words) == 2 else "") and match["found"] == text[start:end]


def test_contexts_are_whole_words_however_long(spark):
    # Made-up addresses after a word longer than a line.
    word = "w" * 200
    rows = [(i, f"the {word} is jane{i}@example.org") for i in range(6)] + [(9, f"The {word} is: ab-12-zz9 now")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {r["doc_id"]: r["spans"] for r in private_data(df, least_trust=0.5).collect()}
    assert [tuple(s) for s in spans[9]] == [("email", 209, 218, True)]
    other = spark.createDataFrame([*rows[:6], (9, f"The x{word} is: ab-12-zz9 now")], "doc_id long, text string")
    assert {r["doc_id"]: r["spans"] for r in private_data(other, least_trust=0.5).collect()}[9] == []
