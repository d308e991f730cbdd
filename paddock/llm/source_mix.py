"""Mix sources to target weights by weighted fair queueing.

Every source gets a target number of words.  Its documents, in shuffled order
and repeated up to ``most_repeats`` times, queue up; a copy's virtual finish time
is the number of words its source has sent up to and including it, divided by
the source's target.  The mix is all copies in order of finish time, cut where
the total budget is used up.

A source's copies finish in the order of their shuffle keys, so the cut comes
down to one key per source and repeat.  Only (source, key, size) rows are sorted;
texts are never shuffled to decide what is taken.

Rows: a null text has no words; a null source is a source of its own, after all
others; equal rows are taken together; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from .common import TOKEN, read_table, small_side, staged, text_hash

ROWS_PER_BUCKET = 20_000


def _key(docs: DataFrame, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), docs["doc_id"], text_hash(docs["text"]))


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float,
                   most_repeats: int) -> DataFrame:
    """Words to take of each source (source, source_size), as ``target``.

    Weights go round over the sources in code-point order, null last.  No target
    exceeds ``most_repeats`` times its source's size; what is above is shared
    among the others by weight.  With sources sorted by size over weight, the
    common level is the highest that any source would get if those before it
    were held at their limits.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("place"))
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_fill.rowsBetween(0, Window.unboundedFollowing)
    ranked = sources.withColumns({
        "place": F.row_number().over(by_name) - 1,
        "most": F.col("source_size") * F.lit(float(most_repeats)),
    }).withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                         (F.col("place") % len(weights) + 1).cast("int")))
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share
              - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(onwards))
    return (ranked.withColumn("level", level)
            .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "n_docs", "target"))


def mix_cuts(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5,
             most_repeats: int = 2, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and for each source its target and cut keys.

    ``cuts`` holds, for each repeat, the largest shuffle key that is still taken.
    """
    sizes = staged(docs.select(
        "doc_id", "source", _key(docs, seed).alias("shuffle_key"),
        F.coalesce(F.regexp_count("text", F.lit(TOKEN)), F.lit(0)).cast("long").alias("size")),
        "mix-sizes")
    sources = staged(source_targets(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs")),
        weights, share, most_repeats), "mix-sources")

    # Words sent before each document: totals of earlier buckets of the source's
    # key range, then a running sum inside the bucket.  A large source has many buckets.
    place = F.shiftrightunsigned(F.col("shuffle_key"), 11) / F.lit(float(1 << 53))
    lined = (sizes.alias("d").join(small_side(sources).alias("s"), F.expr("d.source <=> s.source"))
             .select("d.source", "shuffle_key", "size", "source_size", "target",
                     F.floor(place * F.ceil(F.col("n_docs") / ROWS_PER_BUCKET)).alias("bucket")))
    # Keys are signed; placed as unsigned numbers they must also be sorted that way.
    lined = lined.withColumn("turn", F.shiftrightunsigned("shuffle_key", 1))
    totals = lined.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    totals = staged(totals.withColumn("sent", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
                    .select("source", "bucket", "sent"), "mix-buckets")
    running = Window.partitionBy("source", "bucket").orderBy("turn")
    finish = ((F.col("repeat") * F.col("source_size") + F.col("sent") + F.col("inside"))
              / F.col("target"))
    copies = staged(
        lined.withColumn("inside", F.sum("size").over(running)).alias("l")
        .join(small_side(totals).alias("t"), F.expr("l.source <=> t.source and l.bucket = t.bucket"))
        .select("l.source", "turn", "size", "source_size", "target", "sent", "inside",
                F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))).alias("repeat"))
        .where("target > 0").select("source", "repeat", "turn", "size", finish.alias("finish")),
        "mix-copies")
    taken = copies.where(_before_cut(copies, sources))
    cuts = (taken.groupBy("source", "repeat").agg(F.max("turn").alias("last"))
            .groupBy("source").agg(F.collect_list("last").alias("cuts")))
    cuts = (sources.alias("s").join(cuts.alias("c"), F.expr("s.source <=> c.source"), "left")
            .select("s.source", "source_size", "target",
                    F.coalesce("cuts", F.array().cast("array<bigint>")).alias("cuts")))
    return sizes, staged(cuts, "mix-cuts")


def _before_cut(copies: DataFrame, sources: DataFrame) -> Column:
    """Whether a copy comes before the point of the finish order where the budget ends.

    Sums over equal ranges of finish time find the range that holds the cut; only
    that range is sorted.
    """
    budget = sources.agg(F.sum("target")).first()[0] or 0.0
    n_ranges = max(1, copies.count() // ROWS_PER_BUCKET)
    span = F.floor(F.col("finish") * n_ranges)
    ranges = copies.groupBy(span.alias("span")).agg(F.sum("size").alias("words"))
    ranges = ranges.withColumn("upto", F.sum("words").over(Window.orderBy("span")))
    # Half a word of slack: targets are fractions, and a full budget must fit.
    crossing = (ranges.where(F.col("upto") > budget + 0.5)
                .orderBy("span").select("span", F.col("upto") - F.col("words")).first())
    if crossing is None:
        return F.lit(True)
    order = ("finish", "source", "repeat", "turn")
    last = (copies.where(span == crossing[0])
            .withColumn("upto", F.sum("size").over(Window.orderBy(*order)) + F.lit(crossing[1]))
            .where(F.col("upto") <= budget + 0.5).agg(F.max("finish")).first()[0])
    return span < crossing[0] if last is None else F.col("finish") <= last


def repeats(key: Column, cuts: Column) -> Column:
    """How many copies of a document with this shuffle key the mix takes."""
    return F.size(F.filter(cuts, lambda last: F.shiftrightunsigned(key, 1) <= last))


def mix_sizes(docs: DataFrame, **options) -> DataFrame:
    """For each document its size, its source's size and target, and the words taken."""
    sizes, cuts = mix_cuts(docs, **options)
    return (sizes.alias("d").join(small_side(cuts).alias("s"), F.expr("d.source <=> s.source"))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * repeats(F.col("shuffle_key"), F.col("cuts"))).alias("taken"),
                    "d.source"))


def mixed_documents(docs: DataFrame, seed: int = 42, **options) -> DataFrame:
    """The documents of the mix with all their columns; one taken twice comes twice."""
    _, cuts = mix_cuts(docs, seed=seed, **options)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       docs["source"].alias("from"), _key(docs, seed).alias("key"))
    return (rows.join(small_side(cuts), F.expr("`from` <=> source"))
            .select("row", F.explode(F.array_repeat(F.lit(0), repeats(F.col("key"), F.col("cuts")))))
            .select("row.*"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents at 150 % of their words, sources weighing 3, 1, 2 in turn."""
    return mix_sizes(read_table(spark, folder, "documents"))
