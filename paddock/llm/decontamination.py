"""Benchmark passages in training documents, found with a positional inverted index.

The test items are cut into windows of ``window`` words.  Counts over all documents
tell which terms of each window are rarest, and only those terms' postings are
stored: term, document and position.  A posting less the term's offset in the window
is where the window would start; the lists of the two rarest terms are intersected on
that start, and the documents that are left confirm the phrase.
With ``slop`` words of play between the two lists, the result also has passages
that hold both terms near each other without the exact phrase.

A document is told by its id and a hash of its text, so equal rows share postings.

Rows: a null text has no words; items without words have no window; a shorter item
is one window; a null id is an id of its own; an empty benchmark contaminates nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .common import read_table, small_side, staged, text_hash, words_of

WINDOW = 10
# No word is empty, so this term marks the one posting that every document has.
HEADER = ""


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows as arrays of words, each with a number and the items that have it."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (words.select("item_id", F.explode(F.transform(
        starts, lambda at: F.slice("words", at, window))).alias("phrase"))
        .groupBy("phrase").agg(F.collect_set("item_id").alias("items"))
        .withColumn("window", F.monotonically_increasing_id()))


def rarest_terms(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """The two rarest terms of each window that could occur: first, second and their offsets.

    A window with a term that no document has cannot occur and is left out.
    """
    terms = windows.select("window", F.posexplode("phrase").alias("offset", "term"))
    vocabulary = staged(terms.select("term").distinct(), "benchmark-terms")
    counts = (docs.select(F.explode(words_of(F.col("text"))).alias("term"))
              .join(small_side(vocabulary), "term").groupBy("term").agg(F.count("*").alias("n")))
    ranked = terms.join(counts, "term", "left").groupBy("window").agg(
        F.sort_array(F.collect_list(F.struct("n", "offset", "term"))).alias("ranked"))
    # Nulls sort first, so a term without documents shows there.
    return ranked.where(F.col("ranked")[0]["n"].isNotNull()).select(
        "window", F.col("ranked")[0]["term"].alias("first"), F.col("ranked")[0]["offset"].alias("first_at"),
        F.get("ranked", F.lit(1))["term"].alias("second"), F.get("ranked", F.lit(1))["offset"].alias("second_at"))


def store_postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The inverted index: postings of ``terms``, and a header posting for each document."""
    words = docs.select("doc_id", text_hash(F.col("text")).alias("tie"), words_of(F.col("text")).alias("words"))
    # The array stays behind when it is exploded; else each of its words would carry all.
    lines = words.select("doc_id", "tie", F.size("words").alias("n_words"),
                         F.concat(F.array(F.lit(HEADER)), F.col("words")).alias("line"))
    placed = lines.select("doc_id", "tie", "n_words", F.posexplode("line").alias("at", "term"))
    return staged(placed.join(small_side(terms), "term").select(
        "term", "doc_id", "tie", (F.col("at") - 1).alias("place"), "n_words"), "postings")


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                  slop: int = 0) -> tuple[DataFrame, DataFrame]:
    """Documents (doc_id, tie, n_words), one for each row, and matches of item windows in them.

    A match has doc_id, tie, start, length, items and exact; it is exact if the whole
    phrase stands at ``start``.
    """
    windows = staged(item_windows(items, window), "windows")
    rarest = staged(rarest_terms(docs, windows), "rarest-terms")
    terms = staged(rarest.select(F.explode(F.array("first", "second")).alias("term")).where("term is not null")
                   .distinct().union(docs.sparkSession.createDataFrame([(HEADER,)], "term string")), "index-terms")
    postings = store_postings(docs, terms)
    documents = postings.where(F.col("term") == HEADER).select("doc_id", "tie", "n_words")

    lists, wanted = postings.where(F.col("term") != HEADER), small_side(rarest)
    one = (lists.join(wanted, lists["term"] == wanted["first"])
           .select("window", "doc_id", "tie", "second", (F.col("place") - F.col("first_at")).alias("start")))
    two = (lists.join(wanted, lists["term"] == wanted["second"])
           .select("window", "doc_id", "tie", (F.col("place") - F.col("second_at")).alias("other")))
    # Starts are compared in cells as wide as the play, each with its neighbours.
    cells = F.floor(F.col("start") / (slop + 1))
    near = F.explode(F.array(*[cells + i for i in ((-1, 0, 1) if slop else (0,))]))
    both = one.where("second is not null").withColumn("cell", near).alias("a").join(
        two.withColumn("cell", F.floor(F.col("other") / (slop + 1))).alias("b"),
        F.expr("a.window = b.window and a.doc_id <=> b.doc_id and a.tie = b.tie and a.cell = b.cell")
        & (F.abs(F.col("start") - F.col("other")) <= slop))
    found = both.select("a.window", "a.doc_id", "a.tie", "start").union(
        one.where("second is null").select("window", "doc_id", "tie", "start"))
    candidates = staged(found.join(small_side(windows.select("window", "phrase")), "window").groupBy("doc_id", "tie").agg(
        F.collect_set(F.struct("phrase", "start")).alias("found"))
        .withColumnsRenamed({"doc_id": "found_id", "tie": "found_tie"}), "candidates")

    # Only keys are sent to every task: the phrases to confirm grow with the documents, and
    # meet the texts of the documents that are left.
    same = F.expr("doc_id <=> found_id and tie = found_tie")
    texts = (docs.select("doc_id", text_hash(F.col("text")).alias("tie"), "text")
             .join(small_side(candidates.select("found_id", "found_tie")), same, "left_semi").join(candidates, same))
    checked = texts.select("doc_id", "tie", "found", words_of(F.col("text")).alias("words")).select(
        "doc_id", "tie", F.explode(F.transform("found", lambda c: F.struct(
            c["phrase"].alias("phrase"), c["start"].alias("start"),
            ((c["start"] >= 0) & (F.slice("words", F.greatest(c["start"], F.lit(0)) + 1, F.size(c["phrase"]))
                                  == c["phrase"])).alias("exact")))).alias("match")).select("doc_id", "tie", "match.*")
    matches = (checked if slop else checked.where("exact")).join(small_side(windows), "phrase").select(
        "doc_id", "tie", "start", F.size("phrase").alias("length"), "items", "exact")
    return documents, matches


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each document row its words, those inside benchmark windows, and the items found."""
    documents, matches = find_passages(docs, items, window)
    matches = staged(matches, "matches")
    # Words under several windows count once: each window adds what reaches past those before.
    before = Window.partitionBy("doc_id", "tie").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    spans = matches.groupBy("doc_id", "tie", "start").agg(F.max(F.col("start") + F.col("length")).alias("end"))
    hits = (spans.withColumn("reached", F.coalesce(F.max("end").over(before), F.lit(0)))
            .groupBy("doc_id", "tie").agg(F.sum(F.greatest(
                F.col("end") - F.greatest("start", "reached"), F.lit(0))).alias("n_hit")))
    items = (matches.select("doc_id", "tie", F.explode("items").alias("item")).groupBy("doc_id", "tie")
             .agg(F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("item_ids")))
    same = "d.doc_id <=> h.doc_id and d.tie = h.tie"
    found = staged(hits.alias("d").join(items.alias("h"), F.expr(same), "left")
                   .select("d.doc_id", "d.tie", "n_hit", F.coalesce("item_ids", F.array()).alias("item_ids")), "hits")
    return documents.alias("d").join(found.alias("h"), F.expr(same), "left").select(
        "d.doc_id", "d.tie", F.col("n_words").cast("long"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that 10-word windows of benchmark items cover."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def without_benchmark(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no window of a benchmark item, with all their columns."""
    dirty = staged(contamination(docs, items, window).where("n_hit > 0").select(
        F.col("doc_id").alias("dirty_id"), F.col("tie").alias("dirty_tie")).distinct(), "contaminated")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       docs["doc_id"].alias("id"), text_hash(docs["text"]).alias("tie"))
    return rows.join(small_side(dirty), F.expr("id <=> dirty_id and tie = dirty_tie"), "left_anti").select("row.*")
