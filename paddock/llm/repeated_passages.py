"""Passages that repeat in several documents, exactly or with small changes.

Shingles of five words are hashed by several functions.  For one function, the
shingle with the smallest hash stands for every subsequence around it in which no
smaller one occurs: these *compact windows* are the nodes of the Cartesian tree over
the hashes.  All windows of at least ``least_words`` words are indexed under their
smallest hash, joined once with the shingle a little before and once with the one a
little further on, so that a common phrase alone groups nothing; one of the two always
lies inside the passage.  Within a group every window is compared with one
representative, never with all others.  Where a group has more texts, two of them may
share a longer passage than each does with the representative; so all stretches of
``least_words`` words around the common shingle are grouped again, by all their words and
by their first and last ones, each group with its own representative.  From the common shingle on, the equal shingles
of both texts are followed in either direction, past changed, inserted and missing words.

A passage counts where the equal shingles are at least 8 of 9 of those that the two
texts have there on average, which is a similarity of 0.8 of the two sets.

Equal texts are one text to the index, and all their documents get its passages.

Rows: null, blank and short texts have no passages; a null id is reported like any
other; equal rows are copies of each other; repeats inside one text don't count.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from xxhash import xxh64_intdigest

from .common import read_table, small_side, staged, text_hash

SHINGLE = 5
# The second shingle of a signature starts this many words before or after the first.
APART = 12
FUNCTIONS = 4
WORDS_AT_ONCE = 1 << 17
CACHED_WORDS = 300_000
# Share of windows read to find frequent signatures.
SAMPLE = 0.01
FACTORS = np.random.default_rng(5).integers(1 << 62, size=SHINGLE + FUNCTIONS, dtype=np.uint64) * 2 + 1


class WordHashes(dict):
    """64-bit hashes of words; recent ones are remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        return self.setdefault(word, xxh64_intdigest(word))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over their range."""
    x = (x ^ (x >> np.uint64(31))) * FACTORS[0]
    return x ^ (x >> np.uint64(29))


def compact_windows(keys: np.ndarray, bits: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First, smallest and last place of each compact window of ``least`` places or more.

    The lowest ``bits`` bits of a key are its place, so keys are distinct.  The smallest keys of all runs of ``least`` places are the
    tree nodes that are wide enough; minima over runs of doubling lengths then tell
    how far each one reaches.
    """
    minima = [keys]
    while 2 << (len(minima) - 1) <= len(keys):
        half, last = 1 << (len(minima) - 1), minima[-1]
        minima.append(np.minimum(last[:-half], last[half:]))
    level = least.bit_length() - 1
    runs = np.minimum(minima[level][:len(keys) - least + 1], minima[level][least - (1 << level):])
    wide = np.zeros(len(keys), dtype=bool)
    wide[(runs & np.uint64((1 << bits) - 1)).astype(np.int64)] = True
    smallest = np.flatnonzero(wide)
    first, last = smallest.copy(), smallest + 1
    for level in range(len(minima) - 1, -1, -1):
        size, table = 1 << level, minima[level]
        ok = (first >= size) & (table[np.clip(first - size, 0, len(table) - 1)] > keys[smallest])
        first = np.where(ok, first - size, first)
        ok = (last + size <= len(keys)) & (table[np.minimum(last, len(table) - 1)] > keys[smallest])
        last = np.where(ok, last + size, last)
    return first, smallest, last - 1


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """One hash for each run of five words."""
    n = len(words) - SHINGLE + 1
    return mixed(sum(words[i:i + n] * FACTORS[i] for i in range(SHINGLE)))


def _signatures(texts: list[list[bytes]], hashes: WordHashes, least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For many texts at once: text number, signature and place of the smallest shingle of each window."""
    words = np.fromiter(map(hashes.__getitem__, chain.from_iterable(texts)), dtype=np.uint64)
    ends = np.cumsum([len(text) for text in texts])
    starts = np.concatenate([[0], ends[:-1]])
    shingles = shingle_hashes(words)
    n = len(shingles)
    # Shingles that run into the next text are smaller than all others, and so end every window.
    across = (ends[:-1, None] - np.arange(1, SHINGLE)).ravel()
    places = np.arange(n, dtype=np.uint64)
    bits = max(n, 2).bit_length()
    for factor in FACTORS[SHINGLE:]:
        keys = mixed(shingles * factor) >> np.uint64(bits + 1) << np.uint64(bits) | places | np.uint64(1 << 63)
        keys[across] = places[across]
        first, at, last = compact_windows(keys, bits, least)
        real = keys[at] >= np.uint64(1 << 63)
        for apart in (-APART, APART):
            inside = real & (first <= at + apart) & (at + apart <= last)
            place = at[inside]
            text = np.searchsorted(ends, place, side="right")
            signature = mixed(shingles[place] * factor + mixed(shingles[place + apart] + np.uint64(APART + apart)))
            yield text, signature.view(np.int64), place - starts[text]


def index_windows(docs: DataFrame, least_words: int) -> DataFrame:
    """signature, tie (the text) and place of the smallest shingle of all compact windows."""
    least = least_words - SHINGLE + 1

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            texts, ties, size = [], [], 0
            for i, (text, tie) in enumerate(zip(batch["text"], batch["tie"].to_pylist())):
                words = (text.as_py() or b"").lower().split()
                if len(words) >= least_words:
                    texts.append(words)
                    ties.append(tie)
                    size += len(words)
                if texts and (size >= WORDS_AT_ONCE or i == batch.num_rows - 1):
                    for text_no, signature, at in _signatures(texts, hashes, least):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.array(ties)[text_no]), pa.array(signature), pa.array(at.astype(np.int32))],
                            names=["tie", "signature", "at"])
                    texts, ties, size = [], [], 0

    return docs.select(text_hash(F.col("text")).alias("tie"), F.col("text").cast("binary")).mapInArrow(
        windows, "tie long, signature long, at int")


class Shingles:
    """The shingles of a text, in order and sorted."""

    def __init__(self, text: bytes, hashes: WordHashes):
        words = text.lower().split()
        self.all = shingle_hashes(np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words)))
        self.order = np.argsort(self.all, kind="stable")
        self.sorted = self.all[self.order]


def index_stretches(crowded: DataFrame, least_words: int) -> DataFrame:
    """signature, tie and place of all stretches of ``least_words`` words that hold one of ``places``."""
    least = least_words - SHINGLE + 1

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for tie, text, places in zip(batch["tie"], batch["text"], batch["places"]):
                shingles = Shingles(text.as_py(), hashes).all
                near = np.zeros(len(shingles) + 1, dtype=np.int64)
                at = places.values.to_numpy()
                np.add.at(near, np.maximum(at - least + 1, 0), 1)
                np.add.at(near, at + 1, -1)
                starts = np.flatnonzero(np.cumsum(near)[:len(shingles) - least + 1])
                ends = mixed(shingles[starts] + mixed(shingles[starts + least - 1]))
                whole = ends
                for apart in range(SHINGLE, least - 1, SHINGLE):
                    whole = mixed(whole + shingles[starts + apart])
                for signature in (ends, whole):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(starts), tie.as_py())), pa.array(signature.view(np.int64)),
                         pa.array(starts.astype(np.int32))], names=["tie", "signature", "at"])

    return crowded.select("tie", "text", "places").mapInArrow(stretches, "tie long, signature long, at int")


def longest_run(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """First and last of the longest run of equal shingles that is similar enough.

    ``a`` and ``b`` are their places in two texts, rising in both.  Nine times the equal
    shingles must reach four times all shingles that both texts have in the run.
    """
    gain = 9 * np.arange(len(a)) - 4 * (a + b)
    # For each end, the earliest start whose gain is not larger.
    start = np.searchsorted(-np.minimum.accumulate(gain), -gain - 1)
    last = int(np.argmax(np.minimum(a - a[start], b - b[start])))
    return int(start[last]), last


def similar_runs(a: np.ndarray, b: np.ndarray, least: int) -> list[tuple[int, int]]:
    """All separate runs of at least ``least`` shingles, each the longest in what the others leave."""
    runs, open_ = [], [(0, len(a))]
    while open_:
        low, high = open_.pop()
        if high == low or min(a[high - 1] - a[low], b[high - 1] - b[low]) + 1 < least:
            continue
        first, last = (low + k for k in longest_run(a[low:high], b[low:high]))
        if min(a[last] - a[first], b[last] - b[first]) + 1 >= least:
            runs.append((first, last))
            open_ += [(low, first), (last + 1, high)]
    return runs


def longest_rising(values: np.ndarray) -> np.ndarray:
    """Places of the longest strictly rising subsequence."""
    if (np.diff(values) > 0).all():
        return np.arange(len(values))
    # The part before the first fall is rising as it stands.
    rising = int(np.argmax(np.diff(values) <= 0)) + 1
    ends, places, before = values[:rising].tolist(), list(range(rising)), list(range(-1, rising - 1))
    for k, value in enumerate(values[rising:].tolist(), rising):
        if value > ends[-1]:
            before.append(places[-1])
            ends.append(value)
            places.append(k)
        else:
            at = bisect_left(ends, value)
            before.append(places[at - 1] if at else -1)
            ends[at], places[at] = value, k
    kept = [places[-1]]
    while before[kept[-1]] >= 0:
        kept.append(before[kept[-1]])
    return np.array(kept[::-1])


def near_seed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which equal shingles may lie in one passage with the seed; ``a`` and ``b`` are their distances from it.

    A passage has at most a quarter as many unequal shingles as equal ones, so its shift
    cannot change by more.
    """
    fits, shift = np.flatnonzero(np.sign(a) == np.sign(b)), abs(a - b)
    while True:
        close = fits[4 * shift[fits] <= len(fits)]
        if len(close) == len(fits):
            return fits
        fits = close


def matches(a: Shingles, b: Shingles, seeds: np.ndarray, least: int) -> set[tuple[int, int, int, int, float]]:
    """Start and words in ``a``, the same in ``b``, and share of equal shingles of each common passage.

    ``seeds`` are sorted places of equal shingles in both; each passage holds one of them.
    Those inside a passage already found, in both texts, are repeats within it.
    """
    low, high = (np.searchsorted(b.sorted, a.all, side=side) for side in ("left", "right"))
    common = np.flatnonzero(low < high)
    low, high = low[common], high[common]
    several = np.flatnonzero(high - low > 1)
    size = len(b.all) + 1
    if len(several):
        # Sorted by shingle, then by place.
        keys = np.searchsorted(b.sorted, b.sorted) * size + b.order
    found = set()
    # Different shingles may, if very rarely, share a signature.
    seeds = seeds[a.all[seeds[:, 0]] == b.all[seeds[:, 1]]]
    while len(seeds):
        at, source_at = seeds[0]
        places = b.order[low]
        if len(several):
            # Of equal shingles, the one nearest to where the seed's shift leads.
            wanted = np.clip(common[several] - at + source_at, 0, size - 1)
            after = np.searchsorted(keys, low[several] * size + wanted)
            right = b.order[np.minimum(after, high[several] - 1)]
            left = b.order[np.maximum(after - 1, low[several])]
            places[several] = np.where(abs(left - wanted) < abs(right - wanted), left, right)
        fits = near_seed(common - at, places - source_at)
        fits = fits[longest_rising(places[fits])]
        ours, theirs = common[fits], places[fits]
        held = np.minimum(np.searchsorted(ours, seeds[:, 0]), len(ours) - 1)
        on_way = (ours[held] == seeds[:, 0]) & (theirs[held] == seeds[:, 1])
        passed = on_way.copy()
        for first, last in similar_runs(ours, theirs, least):
            inside = ((ours[first] <= seeds[:, 0]) & (seeds[:, 0] <= ours[last])
                      & (theirs[first] <= seeds[:, 1]) & (seeds[:, 1] <= theirs[last]))
            if (inside & on_way).any():
                passed |= inside
                sizes = [int(x[last] - x[first]) + 1 for x in (ours, theirs)]
                found.add((int(ours[first]), sizes[0] + SHINGLE - 1, int(theirs[first]), sizes[1] + SHINGLE - 1,
                           2 * (last - first + 1) / sum(sizes)))
        seeds = seeds[~passed]
    return found


def frequent_signatures(windows: DataFrame) -> DataFrame:
    """Signatures that make up over a ten-thousandth of a sample of the windows: fewer than ten thousand.

    They only decide how a signature's windows are brought together, not what comes out.
    """
    drawn = staged(windows.select("signature").sample(SAMPLE, seed=1).groupBy("signature").count(), "drawn")
    total = drawn.agg(F.sum("count")).first()[0] or 0
    return drawn.where(F.col("count") > max(total / 10_000, 20)).select("signature")


def same_signature(windows: DataFrame) -> DataFrame:
    """Windows with the one that stands for their signature: tie, source, and both places as one seed.

    Windows are shuffled a single time and compared where they meet.  Those of frequent
    signatures get their representative sent beforehand and are spread over all tasks.
    """
    first = F.min(F.struct("tie", "at"))
    known = windows.join(F.broadcast(frequent_signatures(windows)), "signature", "left_semi")
    known = known.groupBy("signature").agg(first.alias("known"))
    apart = F.when(F.col("known").isNotNull(), F.hash("tie", "at"))
    meeting = first.over(Window.partitionBy("signature", apart))
    seed = F.shiftleft(F.col("at").cast("long"), 32) + F.col("rep.at")
    return (windows.join(F.broadcast(known), "signature", "left").withColumn("rep", F.coalesce("known", meeting))
            .where(F.col("tie") != F.col("rep.tie"))
            .select("signature", "tie", "at", F.col("rep.tie").alias("source"), seed.alias("seed")))


def repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """doc_id, first_word, n_words, source_id and share of equal shingles of every repeated passage.

    ``source_id`` is the document that stands for all that share the passage; it has a
    row of its own, with itself as the source.
    """
    windows = staged(index_windows(docs, least_words), "windows")
    links = staged(same_signature(windows), "links")
    named = docs.select("doc_id", text_hash(F.col("text")).alias("tie"), F.col("text").cast("binary"))
    linked = staged(links.select("tie").union(links.select("source")).distinct(), "linked-texts")
    texts = staged(named.join(small_side(linked), "tie").dropDuplicates(["tie"]).select("tie", "text"), "texts")

    crowded = staged(links.groupBy("signature").agg(F.min("tie").alias("one"), F.max("tie").alias("other"))
                     .where("one != other").select("signature"), "crowded")
    places = staged(links.join(small_side(crowded), "signature").groupBy("tie").agg(F.collect_set("at").alias("places")),
                    "places")
    stretches = staged(index_stretches(texts.join(places, "tie"), least_words), "stretches")
    links = staged(links.union(same_signature(stretches)).groupBy("tie", "source").agg(
        F.collect_set("seed").alias("seeds")), "pairs")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        shingles = lru_cache(maxsize=16)(lambda text: Shingles(text, hashes))
        for batch in batches:
            rows = []
            for tie, source, seeds, a, b in zip(*batch.columns):
                seeds = np.sort(seeds.values.to_numpy())
                found = matches(shingles(a.as_py()), shingles(b.as_py()),
                                np.stack([seeds >> 32, seeds & 0xFFFFFFFF], axis=1), least_words - SHINGLE + 1)
                rows += [(tie.as_py(), source.as_py(), *match) for match in found]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    schema = pa.schema([("tie", pa.int64()), ("source", pa.int64()), ("first_word", pa.int32()), ("n_words", pa.int32()),
                        ("source_word", pa.int32()), ("source_words", pa.int32()), ("equal", pa.float64())])
    # The last join leaves the pairs of one text together, so that it is split once.
    found = (links.join(texts.select(F.col("tie").alias("source"), F.col("text").alias("b")), "source")
             .join(texts.withColumnRenamed("text", "a"), "tie")
             .select("tie", "source", "seeds", "a", "b").mapInArrow(
        verify, "tie long, source long, first_word int, n_words int, source_word int, source_words int, equal double"))
    found = staged(found, "passages")
    own = found.groupBy("source", F.col("source_word").alias("first_word")).agg(
        F.max("source_words").alias("n_words")).select(
        F.col("source").alias("tie"), "source", "first_word", "n_words", F.lit(1.0).alias("equal"))
    passages = found.select("tie", "source", "first_word", "n_words", "equal").union(own)

    # Back from texts to documents; whole texts that several documents share are passages too.
    ids = staged(named.select("doc_id", "tie", F.size(F.split(F.trim(F.col("text").cast("string")), r"[\x20\x09-\x0D]+"))
                              .alias("size")), "document-texts")
    # Written first, so that Spark can split a source that very many passages share.
    least = staged(ids.groupBy("tie").agg(F.min("doc_id").alias("source_id"), F.count("*").alias("copies")), "sources")
    copies = (ids.join(least.where("copies > 1"), "tie").where(F.col("size") >= least_words)
              .select("doc_id", F.lit(0).alias("first_word"), F.col("size").alias("n_words"), "source_id",
                      F.lit(1.0).alias("equal")))
    sources = least.select(F.col("tie").alias("source"), "source_id")
    return (passages.join(small_side(sources), "source").join(ids, "tie")
            .select("doc_id", "first_word", "n_words", "source_id", "equal").union(copies))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All passages of 50 words or more that several documents share."""
    return repeated_passages(read_table(spark, folder, "documents"))
