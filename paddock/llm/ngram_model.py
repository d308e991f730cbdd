"""A language model over blank-separated tokens, held in Elias-Fano n-gram tries.

All n-grams of the corpus are kept, up to ``ORDER`` tokens.  They are dealt by their
words to as many tries as the corpus needs, each built by one task.  In a trie a node's
children are its successors in that trie, sorted, in one array for each level; where they
start is a monotone sequence of pointers in Elias-Fano code.  A lookup searches each word
among the successors of its context.  A leaf keeps the smoothed share of its n-gram in the
corpus, rounded to a 1024th of an octave; those of single tokens are kept exactly.

Texts are cut into batches.  A batch sends each of its different n-grams once, with its
count, to the trie that holds it, and gets its share back; so a frequent n-gram is no hot
key.  The successors of frequent contexts are spread over all tries.  Each probability is
interpolated: a context seen n times weighs n against ``PRIOR`` for the next shorter one,
down to smoothed single tokens.

Rows: a null or blank text has only the end token; a null id trains; equal rows all
count and are all scored; without training rows every token has the same chance.  Lost
tasks are run again, so ``docs`` must give its rows in the same order each time, as a
stored table does.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from .common import lower_ascii, pieces, read_table, staged

END = b""
ORDER = 3
PRIOR = 4.0
# Words with at least this share of all tokens get short numbers; all others are told by their hashes.
SHORT_SHARE = 1e-6
RARE = 1 << 61
BATCH_BYTES = 1 << 22
# Different n-grams of all batches that one trie answers, about.
TRIE_NGRAMS = 1 << 21
STEPS = 1024
FACTOR = np.uint64(0x9E3779B97F4A7C15)
# For each byte, the places of its ones from the left, then those of its zeros.
PLACES = np.argsort(1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1), axis=1, kind="stable")


class EliasFano:
    """A monotone sequence: low bytes in an array, high parts in unary in a bitmap."""

    def __init__(self, low: np.ndarray, high: np.ndarray, ones: np.ndarray):
        self.low, self.high, self.ones = low, high, ones

    @classmethod
    def build(cls, values: np.ndarray) -> EliasFano:
        mean_gap = int(values[-1]) // len(values) + 1
        width = next(w for w in (1, 2, 4) if mean_gap < 1 << 8 * w)
        places = (values >> 8 * width) + np.arange(len(values))
        bits = np.zeros((int(places[-1]) // 64 + 1) * 64, dtype=np.uint8)
        bits[places] = 1
        ones = np.concatenate([[0], np.cumsum(bits.reshape(-1, 64).sum(axis=1, dtype=np.int64))])
        return cls((values & ((1 << 8 * width) - 1)).astype(f"<u{width}"),
                   np.packbits(bits).reshape(-1, 8), ones)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """The values at several places: find each one's bit, and count the zeros before it."""
        cell = np.searchsorted(self.ones, at, side="right") - 1
        cells, rest = self.high[cell], at - self.ones[cell]
        upto = np.cumsum(np.bitwise_count(cells), axis=1, dtype=np.int8)
        part = (upto <= rest[:, None]).sum(axis=1)
        rows = np.arange(len(at))
        rest -= np.where(part > 0, upto[rows, part - 1], 0)
        inside = 8 * part + PLACES[cells[rows, part], rest]
        return (cell * 64 + inside - at << 8 * self.low.dtype.itemsize) | self.low[at]


def mapped(arrays: list[np.ndarray]) -> list[np.ndarray]:
    """The same arrays in one memory-mapped file, which goes when they do."""
    with tempfile.TemporaryFile() as file:
        places = []
        for array in arrays:
            file.write(b"\0" * (-file.tell() % 64 or 64))
            places.append(file.tell())
            file.write(array.tobytes())
        file.flush()
        view = np.asarray(np.memmap(file, mode="r"))
    return [view[at:at + a.nbytes].view(a.dtype).reshape(a.shape) for at, a in zip(places, arrays)]


class Trie:
    """N-grams of equal length, one level for each word, with a value at each leaf."""

    def __init__(self, ngrams: np.ndarray, values: np.ndarray):
        """``ngrams`` has one row for each word; columns are sorted and differ."""
        new = np.zeros(ngrams.shape[1], dtype=bool)
        new[:1] = True
        arrays, above = [], None
        for column in ngrams:
            new[1:] |= column[1:] != column[:-1]
            nodes = np.flatnonzero(new)
            if above is not None:
                pointers = EliasFano.build(np.append(np.searchsorted(nodes, above), len(nodes)))
                arrays += [pointers.low, pointers.high, pointers.ones]
            arrays.append(column[nodes])
            above = nodes
        first, *others, self.values = mapped([*arrays, values])
        self.roots = first
        self.levels = [(EliasFano(*others[i:i + 3]), others[i + 3]) for i in range(0, len(others), 4)]

    def find(self, ngrams: np.ndarray) -> np.ndarray:
        """The leaf of each n-gram, or -1; ``ngrams`` are sorted too, so that each beginning is searched once."""
        new = np.diff(ngrams[0], prepend=-1) != 0
        wanted = ngrams[0, new]
        nodes = np.searchsorted(self.roots, wanted)
        nodes[self.roots[np.minimum(nodes, len(self.roots) - 1)] != wanted] = -1
        for (pointers, words), column in zip(self.levels, ngrams[1:]):
            above, new = np.cumsum(new) - 1, new | (np.diff(column, prepend=-1) != 0)
            above, wanted = above[new], column[new]
            low, end = pointers[np.maximum(nodes, 0)][above], pointers[np.maximum(nodes, 0) + 1][above]
            end = np.where(nodes[above] < 0, low, end)
            high, open_ = end.copy(), np.flatnonzero(low < end)
            while len(open_):
                middle = (low[open_] + high[open_]) >> 1
                less = words[middle] < wanted[open_]
                low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
                open_ = open_[low[open_] < high[open_]]
            nodes = np.where((low < end) & (words[np.minimum(low, len(words) - 1)] == wanted), low, -1)
        return nodes[np.cumsum(new) - 1]


def pack(columns: np.ndarray) -> bytes:
    """Whole numbers as compressed byte planes, column by column."""
    columns = np.ascontiguousarray(columns, dtype="<i8")
    return zstandard.compress(columns.view(np.uint8).reshape(*columns.shape, 8).transpose(0, 2, 1).tobytes(), 1)


def unpack(content: bytes, n_columns: int = 1) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(content), np.uint8).reshape(n_columns, 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i8")[:, :, 0]


def pack_ngrams(ngrams: np.ndarray) -> bytes:
    """Sorted n-grams with counts in the last row; first words rise, so their steps take little room."""
    return pack(np.concatenate([np.diff(ngrams[:1], prepend=0), ngrams[1:]]))


def unpack_ngrams(content: bytes) -> np.ndarray:
    rows = unpack(content, ORDER + 1)
    return np.concatenate([np.cumsum(rows[:1], axis=1), rows[1:]])


class Numbers(dict):
    """The number of each common word; others are told by their hashes."""

    def __missing__(self, word: bytes) -> int:
        return RARE | xxh64_intdigest(word) >> 3


class Ngrams:
    """The different n-grams of a batch of texts, and where they end."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, n_tries: int, n_frequent: int):
        words, at = np.unique(ids, return_inverse=True)
        # In longer n-grams 32 bits of a hash are enough to tell rare words apart.
        short = np.where(words < RARE, words, 1 << 32 | words & 0xFFFFFFFF) + 1
        first_words = np.cumsum(sizes) - sizes
        parts, rows, self.ends = [words[None] + 1], short[None], [at.astype(np.int32)]
        for _ in range(1, ORDER):
            before = np.roll(self.ends[-1], 1)
            before[first_words] = -1
            has = np.flatnonzero(before >= 0)
            keys, found = np.unique(before[has].astype(np.int64) << 32 | at[has], return_inverse=True)
            ends = np.full(len(ids), -1, dtype=np.int32)
            ends[has] = found
            self.ends.append(ends)
            rows = np.concatenate([rows[:, keys >> 32], short[None, keys & 0xFFFFFFFF]])
            parts.append(rows)
        self.first = np.cumsum([0] + [part.shape[1] for part in parts])
        self.rows = np.zeros((ORDER, self.first[-1]), dtype=np.int64)
        for part, low, high in zip(parts, self.first, self.first[1:]):
            self.rows[-len(part):, low:high] = part
        # A trie holds all successors of a context, unless all its words are frequent.
        *context, last = self.rows.view(np.uint64)
        mix = np.where(np.max(context, axis=0) <= n_frequent, last, 0)
        for column in context:
            mix = (mix ^ column) * FACTOR
            mix ^= mix >> np.uint64(29)
        trie = ((mix * FACTOR >> np.uint64(32)) % np.uint64(n_tries)).astype(np.int32)
        self.order = np.argsort(trie, kind="stable")
        self.cuts = np.searchsorted(trie[self.order], np.arange(n_tries + 1))

    def counts(self, trains: np.ndarray) -> np.ndarray:
        """How often each n-gram ends at one of the marked tokens."""
        return np.concatenate([np.bincount(ends[trains & (ends >= 0)], minlength=high - low)
                               for ends, low, high in zip(self.ends, self.first, self.first[1:])])


def answer_ngrams(asked: list[np.ndarray]) -> list[np.ndarray]:
    """Build the trie of all n-grams that batches sent with their counts, and look up those of each batch.

    Single tokens get their count back, longer n-grams one more than the logarithm of theirs in steps, or 0.
    """
    cuts = np.cumsum([x.shape[1] for x in asked])[:-1]
    ngrams = np.concatenate(asked, axis=1)
    order = np.lexsort(ngrams[-2::-1])
    ngrams = ngrams[:, order]
    new = np.append(True, (ngrams[:-1, 1:] != ngrams[:-1, :-1]).any(axis=0))
    counts, ngrams = np.add.reduceat(ngrams[-1], np.flatnonzero(new)), ngrams[:-1, new]
    seen, found = counts > 0, np.zeros(len(counts), dtype=np.int64)
    if seen.any():
        trie = Trie(ngrams[:, seen], np.where(ngrams[-2, seen] == 0, counts[seen],
                                              np.rint(STEPS * np.log2(counts[seen])).astype(np.int64) + 1))
        for i in range(0, len(found), 1 << 16):
            leaves = trie.find(ngrams[:, i:i + (1 << 16)])
            found[i:i + (1 << 16)] = np.where(leaves >= 0, trie.values[leaves], 0)
    answers = np.empty(len(order), dtype=np.int64)
    answers[order] = found[np.cumsum(new) - 1]
    return np.split(answers, cuts)


def log_chances(ngrams: Ngrams, values: np.ndarray, total: int, distinct: int) -> tuple[np.ndarray, ...]:
    """For each token: whether it is known, log10 of its smoothed share, and log10 of its chance in its context."""
    levels = [values[low:high] for low, high in zip(ngrams.first, ngrams.first[1:])]
    counts = [levels[0], *(np.where(v > 0, np.exp2((v - 1) / STEPS), 0.0) for v in levels[1:])]
    seen = counts[0][ngrams.ends[0]]
    base = (seen + 0.5) / (total + 0.5 * (distinct + 1))
    chance, context = base, seen
    for n, ends in zip(counts[1:], ngrams.ends[1:]):
        has = np.flatnonzero(ends >= 0)
        longer = n[ends[has]]
        better = chance.copy()
        better[has] = (longer + PRIOR * chance[has]) / (np.maximum(context[has - 1], longer) + PRIOR)
        chance, context = better, np.zeros(len(ends))
        context[has] = longer
    return seen > 0, np.log10(base), np.log10(chance)


def score_documents(docs: DataFrame, trains: Column, trie_ngrams: int = TRIE_NGRAMS) -> DataFrame:
    """Log10 probability of each text, with that of its single tokens, learned where ``trains``."""
    tokens = F.concat(F.array_remove(F.split(F.coalesce(lower_ascii(F.col("text")), F.lit("")), r"[\x20\x09-\x0D]+"), ""),
                      F.array(F.lit("")))
    counts = staged(docs.where(trains).select(F.explode(tokens).alias("word")).groupBy("word")
                    .agg(F.count("*").alias("n")), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = (counts.where(F.col("n") >= max(2.0, SHORT_SHARE * total)).select(F.col("word").cast("binary"), "n").toPandas()
              .sort_values(["n", "word"], ascending=False))
    numbers = docs.sparkSession.sparkContext.broadcast(Numbers(zip(map(bytes, common["word"]), range(len(common)))))
    n_tries = 2 * total // trie_ngrams + 1
    n_frequent = int((common["n"] > trie_ngrams // 4).sum())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray, np.ndarray]]:
        number, part = numbers.value.__getitem__, TaskContext.get().partitionId() << 32
        for i, batch in enumerate(chain.from_iterable(pieces(b, size=BATCH_BYTES) for b in batches)):
            ids = []
            for text in batch["text"]:
                words = (text.as_py() or b"").lower().split() + [END]
                ids.append(np.fromiter(map(number, words), dtype=np.int64, count=len(words)))
            yield part | i, batch, np.concatenate(ids), np.array([len(x) for x in ids])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, batch, ids, sizes in encoded(batches):
            ngrams = Ngrams(ids, sizes, n_tries, n_frequent)
            counts = ngrams.counts(np.repeat(batch["trains"].to_numpy(False), sizes))
            for trie in np.flatnonzero(np.diff(ngrams.cuts)).tolist():
                mine = ngrams.order[ngrams.cuts[trie]:ngrams.cuts[trie + 1]]
                packed = pack_ngrams(np.concatenate([ngrams.rows[:, mine], counts[None, mine]]))
                yield pa.RecordBatch.from_pydict({"trie": [trie], "batch": [name], "content": [packed]})

    def answer(table: pa.Table) -> pa.Table:
        found = answer_ngrams([unpack_ngrams(x.as_py()) for x in table["content"]])
        return table.set_column(2, "content", pa.array([pack(x[None]) for x in found], pa.binary()))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The batches themselves, which wait for their answers."""
        for name, batch, ids, sizes in encoded(batches):
            words, at = np.unique(ids, return_inverse=True)
            rows = [{"doc_id": doc, "trains": kept, "size": size} for doc, kept, size in
                    zip(batch["doc_id"].to_pylist(), batch["trains"].to_pylist(), sizes.tolist())]
            yield pa.RecordBatch.from_pylist([{
                "trie": -1, "batch": name, "content": pack(at[None]), "words": pack(np.diff(words, prepend=0)[None]),
                "docs": rows}], schema)

    def combine(table: pa.Table) -> pa.Table:
        rows = {row["trie"]: row for row in table.to_pylist()}
        own = rows.pop(min(rows))
        sizes = np.array([doc["size"] for doc in own["docs"]])
        ids = np.cumsum(unpack(own["words"])[0])[unpack(own["content"])[0]]
        ngrams = Ngrams(ids, sizes, n_tries, n_frequent)
        values = np.zeros(ngrams.first[-1], dtype=np.int64)
        for k, row in rows.items():
            values[ngrams.order[ngrams.cuts[k]:ngrams.cuts[k + 1]]] = unpack(row["content"])[0]
        # Every text has an end token, so none is empty.
        known, base, chance = (np.add.reduceat(x, np.cumsum(sizes) - sizes, dtype=kind) for x, kind in zip(
            log_chances(ngrams, values, total, distinct), (np.int64, float, float)))
        return pa.table({"doc_id": pa.array([doc["doc_id"] for doc in own["docs"]], pa.int64()),
                         "held_out": [not doc["trains"] for doc in own["docs"]], "n_tokens": sizes, "n_known": known,
                         "train_tokens": np.full(len(sizes), total), "base_score": base, "score": chance})

    doc = pa.struct([("doc_id", pa.int64()), ("trains", pa.bool_()), ("size", pa.int64())])
    schema = pa.schema([("trie", pa.int64()), ("batch", pa.int64()), ("content", pa.binary()), ("words", pa.binary()),
                        ("docs", pa.list_(doc))])
    texts = docs.select(F.col("doc_id").cast("long"), trains.alias("trains"), F.col("text").cast("binary"))
    asked = "trie long, batch long, content binary"
    answers = texts.mapInArrow(ask, asked).groupBy("trie").applyInArrow(answer, asked)
    waiting = texts.mapInArrow(keep, f"{asked}, words binary, docs array<struct<doc_id:long,trains:boolean,size:long>>")
    return waiting.unionByName(answers, allowMissingColumns=True).groupBy("batch").applyInArrow(
        combine, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
                 "score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model of four fifths of them, told by a checksum of the id."""
    kept = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 1
    return score_documents(read_table(spark, folder, "documents"), F.coalesce(kept, F.lit(True)))
