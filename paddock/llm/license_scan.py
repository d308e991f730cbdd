"""License scan: ordered signature rules over whole texts, overlaps resolved.

A first test tells texts with any license wording from all others.  In those, a
rule's pattern runs only if its keyword is there.  A detection is dropped if one of
the same or a higher priority covers it: "Apache License, Version 2.0" is
apache-2.0, and no bare apache besides.  All of it is one projection, so nothing is
shuffled and a row's result depends on that row alone.

Rows: a null text has no words and no license; equal rows get equal results; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .common import BETWEEN_WORDS, WORD, lower_ascii, read_table
from .license_rules import OPENERS, PRIORITIES, rules

# Confidence of a detection by priority.
CONFIDENCE = (1.0, 0.9, 0.7, 0.3)
PIECE = 256


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def _gathered(items: Column, state: Column, kind: str, step: Callable[[Column, Column], Column]) -> Column:
    """Fold an array of any length and gather what ``step`` appends to found.

    Appending copies what was found before.  Within pieces of PIECE items these copies
    are short, so that a text with very many license names takes no longer for each.
    """
    # As the item of an array, whatever is used more than once is computed once.
    pieces = F.transform(F.array(items), lambda whole: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(whole) - 1, F.lit(0)), F.lit(PIECE)),
        lambda at: F.slice(whole, at + 1, PIECE)))[0]
    nothing = F.array().cast(f"array<{kind}>").alias("found")

    def fold(so_far: Column, piece: Column) -> Column:
        folded = F.aggregate(piece, F.struct(so_far["state"].alias("state"), nothing), step)
        return F.transform(F.array(folded), lambda f: F.struct(
            f["state"].alias("state"), F.concat(so_far["found"], F.array(f["found"])).alias("found")))[0]

    start = F.struct(state.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("found"))
    return F.flatten(F.aggregate(pieces, start, fold)["found"])


def _places(words: Column, rule: Column) -> Column:
    """Where a rule matches: first word, end, and what the rule says."""
    pattern = F.concat(F.lit("(?<= )(?:"), rule["pattern"], F.lit(")(?= )"))
    found = F.regexp_extract_all(words, pattern, F.lit(0))
    # Each match comes after a piece of text without one; blanks count the words before.
    pairs = F.arrays_zip(F.split(words, pattern).alias("before"), found.alias("match"))

    def step(so_far: Column, pair: Column) -> Column:
        first = so_far["state"] + _blanks(pair["before"])
        end = first + _blanks(pair["match"]) + 1
        return F.when(pair["match"].isNull(), so_far).otherwise(F.struct(
            (end - 1).alias("state"),
            F.concat(so_far["found"], F.array(F.struct(first.alias("first"), end.alias("end")))).alias("found")))

    return F.when(F.size(found) == 0, F.array().cast("array<struct<first:int,reach:int,priority:int,label:string,phrase:boolean>>")).otherwise(
        F.transform(_gathered(pairs, F.lit(-1), "struct<first:int,end:int>", step), lambda p: F.struct(
            p["first"].alias("first"), (-p["end"]).alias("reach"), rule["priority"].alias("priority"),
            rule["label"].alias("label"), rule["phrase"].alias("phrase"))))


def _uncovered(places: Column) -> Column:
    """Detections that no other of their own or a higher priority covers.

    In order of first word, longest first, whatever covers a detection comes before
    it; so the furthest end of each priority so far tells.
    """
    ends = [f"end{p}" for p in range(1, PRIORITIES + 1)]

    def step(so_far: Column, place: Column) -> Column:
        end, reached = -place["reach"], so_far["state"]
        covered = F.lit(False)
        for p, name in enumerate(ends, 1):
            covered = covered | ((place["priority"] >= p) & (reached[name] >= end))
        one = F.struct(place["label"].alias("label"), place["first"].alias("first_word"),
                       end.alias("end_word"), place["priority"].alias("priority"))
        return F.struct(
            F.struct(*[F.when(place["priority"] == p, F.greatest(reached[name], end)).otherwise(reached[name]).alias(name)
                       for p, name in enumerate(ends, 1)]).alias("state"),
            F.when(covered, so_far["found"]).otherwise(F.concat(so_far["found"], F.array(one))).alias("found"))

    return _gathered(F.sort_array(places), F.struct(*[F.lit(-1).alias(e) for e in ends]),
                     "struct<label:string,first_word:int,end_word:int,priority:int>", step)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, detections (label, words, priority) and places of the counted phrases."""
    table = F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in rule._asdict().items()])
                      for rule in rules()])
    text = docs["text"]
    # Upper-case letters are words too, so words can be counted before lower-casing.
    n_words = F.coalesce(F.regexp_count(text, F.lit(WORD.replace("a-z", "A-Za-z"))), F.lit(0))
    lower = F.lower(text)
    wording = lower.rlike("cc[^0-9a-z]+by")
    for opener in OPENERS:
        wording = wording | F.contains(lower, F.lit(opener))
    words = F.when(wording, F.concat(
        F.lit(" "), F.trim(F.regexp_replace(lower_ascii(text), BETWEEN_WORDS, " ")), F.lit(" ")))
    rows = docs.select("doc_id", n_words.cast("long").alias("n_words"), words.alias("words"))
    with_keyword = F.filter(table, lambda rule: F.contains(F.col("words"), rule["keyword"]))
    places = F.when(F.col("words").isNotNull(), F.flatten(
        F.transform(with_keyword, lambda rule: _places(F.col("words"), rule))))
    found = rows.select("doc_id", "n_words", places.alias("places"))
    return found.select(
        "doc_id", "n_words",
        F.coalesce(_uncovered(F.col("places")), F.array()).alias("detections"),
        F.coalesce(F.filter("places", lambda p: p["phrase"]), F.array()).alias("phrases"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Labels, counted phrases and confidence for every document."""
    found = scan_licenses(read_table(spark, folder, "documents"))
    names = lambda column: F.array_distinct(F.transform(column, lambda d: d["label"]))
    joined = lambda labels: F.array_join(F.sort_array(labels), ",")
    confidence = F.array(*map(F.lit, CONFIDENCE))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.transform("phrases", lambda p: p["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform("phrases", lambda p: p["first"])).cast("long").alias("last_word"),
        joined(names("phrases")).alias("base_labels"),
        joined(F.array_union(names("phrases"), names("detections"))).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: F.element_at(confidence, d["priority"]))),
                   F.lit(0.0)).alias("score"))
