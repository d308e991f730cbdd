"""Near-duplicate documents by SimHash, found with multi-index hashing.

A document's fingerprint has a bit set where more than half of the 64-bit hashes
of its shingles have it.  Two fingerprints within ``max_bits`` bits agree up to
``max_bits // segments`` bits in at least one segment.  So every fingerprint is
stored once for each segment under that segment's bits, and looks up all keys in
a small Hamming ball around its own; the complete distance decides.

Equal fingerprints are one entry, so a group of copies of any size costs one row,
and a fingerprint has at most as many links as there are numbers within
``max_bits`` bits of it, however many documents there are.

Rows: a null or blank text has fingerprint zero, which links like any other; a
null id is no candidate for a component's id unless all its ids are null; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh64_digest as digest

from .common import read_table, staged, text_hash
from .components import components

SEGMENT_BITS = 32
HASHES_AT_ONCE = 1 << 16


def simhash(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """Fingerprint of a text whose words stand between ASCII blanks."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.frombuffer(b"".join([digest(b" ".join(run), seed) for run in runs]), ">u8").astype("<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        some = hashes[at:at + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, tie (tells apart texts that share an id) and fingerprint as a signed long."""
    @pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.fromiter((simhash(t, shingle) for t in texts), dtype=np.uint64, count=len(texts))
            yield pd.Series(found.view(np.int64))

    return docs.select(F.col("doc_id"), text_hash(F.col("text")).alias("tie"),
                       prints(F.col("text").cast("binary")).alias("fingerprint"))


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a, b) of different fingerprints at most ``max_bits`` (3 or fewer) bits apart.

    With two segments, one of them differs in one bit at most.  Of two keys one
    bit apart, one has that bit clear, so balls need only set clear bits.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two segments with balls of one bit reach three bits")
    segment = F.explode(F.array(
        F.struct(F.lit(0).alias("segment"), F.col("fingerprint").bitwiseAND(0xFFFFFFFF).alias("key")),
        F.struct(F.lit(1).alias("segment"),
                 F.shiftrightunsigned("fingerprint", SEGMENT_BITS).alias("key"))))
    table = prints.select("fingerprint", segment.alias("at")).select("fingerprint", "at.*")
    bits = F.array(*[F.lit(1 << i) for i in range(SEGMENT_BITS)])
    ball = F.concat(F.array(F.lit(0).cast("long")),
                    F.filter(bits.cast("array<bigint>"), lambda b: F.col("key").bitwiseAND(b) == 0))
    probes = (table.select("fingerprint", "segment", "key", F.explode(ball).alias("bit"))
              .select(F.col("fingerprint").alias("a"), "segment",
                      F.col("key").bitwiseOR(F.col("bit")).alias("key"), "bit"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("fingerprint")))
    return (probes.join(table, ["segment", "key"])
            .where((near <= max_bits) & ((F.col("bit") > 0) | (F.col("a") < F.col("fingerprint"))))
            .select("a", F.col("fingerprint").alias("b")))


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Each document's fingerprint and component: the smallest doc_id it is linked to.

    Where ids repeat, two components can share one; ``group`` tells them apart.
    """
    found = staged(fingerprints(docs, shingle), "fingerprints")
    prints = staged(found.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-prints")
    linked = components(near_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    group = F.coalesce("component", "fingerprint")
    grouped = prints.join(linked, "fingerprint", "left").select("fingerprint", "least", group.alias("group"))
    ids = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    names = staged(grouped.join(ids, "group").select("fingerprint", "group", "component_id"), "print-groups")
    return found.join(names, "fingerprint").select("doc_id", "tie", "fingerprint", "group", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without near-duplicates: the one with the smallest id of each group stays."""
    groups = simhash_groups(docs, shingle, max_bits)
    first = F.min(F.struct("doc_id", "tie"))
    kept = staged(groups.groupBy("group").agg(first.alias("kept"))
                  .select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.tie").alias("kept_tie")), "kept")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       docs["doc_id"].alias("id"), text_hash(docs["text"]).alias("tie"))
    stay = rows.join(kept, F.expr("id <=> kept_id and tie = kept_tie"), "left_semi")
    # Equal rows pass together; only where ids repeat is there something to drop.
    again = staged(groups.groupBy("doc_id", "tie").count().where("count > 1")
                   .select(F.col("doc_id").alias("again_id"), F.col("tie").alias("again_tie")), "repeated")
    same = F.expr("id <=> again_id and tie = again_tie")
    one = stay.join(again, same, "left_semi").dropDuplicates(["id", "tie"])
    return stay.join(again, same, "left_anti").union(one).select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose 3-word SimHash fingerprints link at 3 bits or fewer."""
    return simhash_groups(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
