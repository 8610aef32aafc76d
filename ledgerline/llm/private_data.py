"""Personal data in texts, by patterns that are found and patterns that are learnt.

E-mail addresses, IP addresses, card and phone numbers are recognised by their
form.  These seed a bootstrapped search for identifiers that no form covers: the
words before a seed are a context, a context is trusted as far as what follows
it is known to be personal, and what follows trusted contexts becomes known in
turn.  Everything runs as DataFrame expressions, joins and aggregations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import new_work_dir, reliable_checkpoint
from ledgerline.sinks.files import write_table

KINDS = ("email", "ip", "card", "phone")

# Repetitions are possessive and start only where a run of their characters
# starts (or the match before ended), which changes no match and keeps long runs
# of letters or digits from being scanned over and over.
_FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # What a learnt context may point to: groups of digits, or else a word with a
    # digit or with signs inside.
    "other": r"(?<![\p{L}0-9])(?:"
    r"[+(]{0,2}+[0-9]++(?![\p{L}@_])(?:(?:[./-]|[\x20()]{1,3}+)[0-9]++(?![\p{L}@_]))++"
    r"|(?:\p{L}*+[0-9][\p{L}0-9]*+|\p{L}++(?=[@._%+-]++[\p{L}0-9]))(?:[@._%+-]++[\p{L}0-9]++)*+)",
}
# A quick look that spares most texts the search.
_SIGNS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+"}
_LETTERS = r"\p{L}\p{M}\p{N}"
_LAST_WORDS = f"^[^{_LETTERS}]*+([{_LETTERS}]++[^{_LETTERS}]++[{_LETTERS}]++)"


def _luhn(digits: Column) -> Column:
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(2 * d.cast("int")))
    return F.aggregate(places, F.lit(0), lambda s, d: s + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _is_sound(kind: Column, found: Column) -> Column:
    """Whether a match of a form is one of its kind."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (
        F.when(kind == "ip", found.rlike(rf"^{octet}(?:\.{octet}){{3}}$"))
        .when(kind == "card", F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )


def _context(pairs: Column, pair: Column, place: Column) -> Column:
    """The last two words before a match, whole, in lower case.

    Every match holds a word, so no more than two earlier matches are needed and
    all contexts of a text together take time in proportion to its length.  The
    text is read backwards, which finds its last words at once.
    """
    one_back, two_back = F.get(pairs, place - 1), F.get(pairs, place - 2)
    before = F.reverse(F.concat_ws("", two_back["hit"], one_back["gap"], one_back["hit"], pair["gap"]))
    return F.regexp_replace(F.lower(F.reverse(F.regexp_extract(before, _LAST_WORDS, 1))), f"[^{_LETTERS}]+", " ")


def _matches(text: Column) -> Column:
    """All matches of all forms, each with the length of the gap and the words before it."""
    found = []
    for kind, form in _FORMS.items():
        gaps, hits = F.split(text, form, -1), F.regexp_extract_all(text, F.lit(form), F.lit(0))
        pairs = F.filter(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")), lambda p: p["hit"].isNotNull())
        # As the only element of an array, the pairs are found once and not for each match.
        part = F.transform(
            F.array(pairs),
            lambda every: F.transform(
                every, lambda p, i: F.struct(F.length(p["gap"]).alias("gap"), _context(every, p, i).alias("context"), p["hit"].alias("found"))
            ),
        )[0]
        part = F.when(text.rlike(_SIGNS[kind]), part) if kind in _SIGNS else part
        found.append(F.struct(F.lit(kind).alias("kind"), part.alias("matches")))
    return F.array(*found)


def _learn(seeds: DataFrame, others: DataFrame, rounds: int, least_seeds: int) -> DataFrame:
    """``(found, kind, trust)`` of what the contexts of seeds lead to.

    Context and identifier pairs count once however often they occur.  A
    context is trusted by the share of its identifiers that are known, if these
    are at least ``least_seeds``; an identifier by the chance that not all its
    contexts are wrong.
    """
    pairs = reliable_checkpoint(seeds.select("context", "found").union(others.select("context", "found")).where("context <> ''").distinct())
    sizes = pairs.groupBy("context").agg(F.count(F.lit(1)).alias("size"))
    given = seeds.select("found", "kind", F.lit(1.0).alias("trust")).distinct()
    known = given
    for _ in range(rounds):
        contexts = pairs.join(known, "found").groupBy("context", "kind").agg(F.sum("trust").alias("known"))
        contexts = contexts.where(F.col("known") >= least_seeds).join(sizes, "context")
        contexts = contexts.select("context", "kind", (F.col("known") / (F.col("size") + 1)).alias("trust"))
        led_to = pairs.join(contexts, "context").groupBy("found", "kind").agg((1 - F.exp(F.sum(F.log1p(-F.col("trust"))))).alias("trust"))
        learnt = reliable_checkpoint(led_to.join(given, ["found", "kind"], "left_anti"))
        known = given.union(learnt)
    return learnt


def private_data(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 2, least_seeds: int = 3, least_trust: float = 0.75
) -> DataFrame:
    """One row per row of ``df``: its id and ``spans``, an array of ``(kind, start,
    end, learnt)`` in the order of ``KINDS``, then start.

    Places count characters, the end is exclusive.  Forms give each kind's
    leftmost matches that don't overlap; learnt spans have the kind of the seeds
    they were learnt from and overlap no span given by form.  A null or empty
    text has none.  Rows that share an id are kept apart; an empty table gives
    an empty result; other columns are not read.
    """
    rows = df.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), _matches(F.col(text_col)).alias("forms"))
    rows = write_table(rows, new_work_dir(df.sparkSession, "private-data"))
    # With the kind taken out first, a match's row doesn't carry all its text's matches.
    hits = rows.select("row", F.inline("forms")).select("row", "kind", F.posexplode("matches").alias("place", "m"))
    upto = F.sum(F.col("m.gap") + F.length("m.found")).over(Window.partitionBy("row", "kind").orderBy("place"))
    hits = hits.withColumn("end", upto).select(
        "row", "kind", (F.col("end") - F.length("m.found")).alias("start"), "end", F.lower("m.found").alias("found"), "m.context",
    )
    hits = reliable_checkpoint(hits.where(_is_sound(F.col("kind"), F.col("found"))))
    # In order of start, a match meets a seed if one before it ends later than it
    # starts, or one after it starts sooner than it ends.
    is_seed, every = F.col("kind") != "other", Window.partitionBy("row")
    until = F.max(F.when(is_seed, F.col("end"))).over(every.orderBy("start"))
    # Backwards, as a running window: one up to the last row starts anew at every row.
    since = F.min(F.when(is_seed, F.col("start"))).over(every.orderBy(F.desc("start")))
    free = F.coalesce(until <= F.col("start"), F.lit(True)) & F.coalesce(since >= F.col("end"), F.lit(True))
    seeds = hits.where(is_seed)
    others = reliable_checkpoint(hits.withColumn("free", free).where(~is_seed & F.col("free")).drop("free"))

    learnt = _learn(seeds, others, rounds, least_seeds).where(F.col("trust") >= least_trust)
    learnt = learnt.groupBy("found").agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind"))
    more = others.drop("kind").join(learnt, "found")
    rank = reduce(lambda c, k: c.when(F.col("kind") == k[1], k[0]), enumerate(KINDS), F).alias("rank")
    span = F.struct(rank, F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"), "kind", "learnt")
    spans = seeds.withColumn("learnt", F.lit(False)).unionByName(more.withColumn("learnt", F.lit(True)))
    spans = spans.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("spans"))  # bounded by the row's text
    ordered = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["learnt"].alias("learnt")))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,learnt:boolean>>")
    return rows.select("row", "id").join(spans, "row", "left").select(F.col("id").alias(id_col), F.coalesce(ordered, none).alias("spans"))
