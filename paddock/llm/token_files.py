"""Token ids of a corpus, in shard files of compressed byte planes.

A shard holds whole documents.  Its ids are cut into blocks of equal size; each
block is transposed into planes (all lowest bytes, then all second bytes, and so
on, or one plane for each bit), and every plane is compressed with zstandard.
Small ids leave the upper planes empty, and each plane has its own statistics.

Shard layout, little-endian::

    4 bytes  "PLN1"
    u32      ids in a block
    u32      planes in a block (4: bytes, 32: bits)
    u64      ids in the shard
    u32 * blocks * planes    compressed length of every plane: the chunk index
    ...                      the planes

Shards are rows of a Parquet table, so that Spark commits them as a whole, writes
them again after a lost executor, and can keep them in any store it reaches.

Rows: a null text counts as an empty one and has only the end id; a null id
comes first; equal rows are all written; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from .common import read_table, small_side, staged, text_hash

HEADER = struct.Struct("<4sIIQ")
MAGIC = b"PLN1"
BLOCK_IDS = 1 << 16
SHARD_IDS = 1 << 20
# A worker keeps these for its whole life: about 200 bytes each.
CACHED_WORDS = 200_000
SHARDS = ("part int, first long, n_ids long, doc_ids array<bigint>, lengths array<bigint>, "
          "content binary")


def pack(ids: np.ndarray, planes: int = 4, block: int = BLOCK_IDS, level: int = 3) -> bytes:
    """The shard file of an array of 32-bit ids."""
    compress = zstandard.ZstdCompressor(level=level).compress
    out = []
    for at in range(0, len(ids), block):
        raw = ids[at:at + block].astype("<u4").view(np.uint8).reshape(-1, 4)
        if planes == 32:
            bits = np.unpackbits(raw, axis=1, bitorder="little").T
            out += [compress(np.packbits(plane).tobytes()) for plane in bits]
        else:
            out += [compress(plane.tobytes()) for plane in raw.T]
    index = np.array([len(x) for x in out], dtype="<u4").tobytes()
    return b"".join([HEADER.pack(MAGIC, block, planes, len(ids)), index, *out])


def unpack(content: bytes) -> np.ndarray:
    """The ids of a shard file."""
    magic, block, planes, n_ids = HEADER.unpack_from(content)
    if magic != MAGIC:
        raise ValueError("not a shard of token ids")
    n_blocks = -(-n_ids // block)
    index = np.frombuffer(content, "<u4", n_blocks * planes, HEADER.size)
    ends = HEADER.size + index.nbytes + np.concatenate([[0], np.cumsum(index, dtype=np.int64)])
    decompress = zstandard.ZstdDecompressor().decompress
    ids = np.empty(n_ids, dtype="<u4")
    for b in range(n_blocks):
        n = min(block, n_ids - b * block)
        parts = [np.frombuffer(decompress(content[ends[i]:ends[i + 1]]), np.uint8)
                 for i in range(b * planes, (b + 1) * planes)]
        if planes == 32:
            raw = np.packbits(np.stack([np.unpackbits(p, count=n) for p in parts], axis=1),
                              axis=1, bitorder="little")
        else:
            raw = np.stack(parts, axis=1)
        ids[b * block:b * block + n] = np.ascontiguousarray(raw).view("<u4").ravel()
    return ids


class WordEncoder(dict):
    """Ids of a text as little-endian 32-bit integers, looked up word by word.

    The tokenizer never joins characters across blanks, so a text's ids are those
    of its words in a row.  Most words repeat, and each is encoded once.  Words of
    Latin letters, digits and common marks skip the tokenizer's general splitter:
    it cuts them into runs of letters, single digits and runs of marks.
    """

    PIECES = re.compile(r"[^\W\d_]+|\d|[\W_]+")

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        # An apostrophe can start a suffix, and "<" a special token.
        marks = [c for c in string.punctuation + string.digits if c not in "'<"]
        letters = [chr(i) for i in range(0x250) if chr(i).isalpha()]
        lowered = {c: self.tokenizer.normalizer.normalize_str(c) for c in letters + marks}
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {ord(c): spell(low)[0][0] for c, low in lowered.items() if len(low) == 1}
        self.simple = frozenset(map(chr, self.spelling))

    def __missing__(self, word: str) -> bytes:
        if self.simple.issuperset(word):
            pieces = (word,) if word.isalpha() else self.PIECES.findall(word)
            ids = [token.id for piece in pieces for token in self.model.tokenize(piece.translate(self.spelling))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        out = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < CACHED_WORDS:
            self[word] = out
        return out

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def word_encoder(tokenizer: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(tokenizer)


def write_shards(docs: DataFrame, tokenizer: str, end_id: int, planes: int = 4) -> DataFrame:
    """Encode all texts in ascending order of doc_id and store them as shards.

    ``part`` and ``first`` give a shard's place: its range of ids, and how many
    token ids come before it there.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_encoder(model.value), np.array([end_id], dtype="<u4").tobytes()
        part, first = TaskContext.get().partitionId(), 0
        doc_ids, texts, n = [], [], 0

        def shard():
            ids = np.frombuffer(b"".join(texts), "<u4")
            return pa.RecordBatch.from_pylist([{
                "part": part, "first": first, "n_ids": len(ids), "doc_ids": doc_ids,
                "lengths": [len(x) // 4 for x in texts], "content": pack(ids, planes)}], schema)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = words.ids(text.as_py() or "") + end
                doc_ids.append(doc_id)
                texts.append(ids)
                n += len(ids) // 4
                if n >= SHARD_IDS:
                    yield shard()
                    doc_ids, texts, first, n = [], [], first + n, 0
        if texts:
            yield shard()

    model = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                        ("content", pa.binary())])
    order = [F.col("doc_id").asc_nulls_first(), F.col("tie")]
    lined = (docs.select(F.col("doc_id").cast("long"), "text", text_hash(F.col("text")).alias("tie"))
             .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text"))
    return staged(lined.mapInArrow(encode, SHARDS), "token-shards")


def read_documents(shards: DataFrame) -> DataFrame:
    """Every document's ids, read from the shards: doc_id, start, ids (32-bit, as bytes)."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i].as_py() for name in batch.schema.names}
                ids = unpack(row["content"]).tobytes()
                ends = np.cumsum([0, *row["lengths"]])
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(ends[:-1] + row["start"], pa.int64()),
                    pa.array([ids[4 * a:4 * b] for a, b in zip(ends, ends[1:])], pa.binary()),
                ], names=["doc_id", "start", "ids"])

    # One row for each range, however many shards it has.
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    before, total = [], 0
    for part, n in parts:
        before.append((part, total))
        total += n
    places = shards.sparkSession.createDataFrame(before, "part int, before long")
    return (shards.join(small_side(places), "part")
            .select((F.col("before") + F.col("first")).alias("start"), "doc_ids", "lengths", "content")
            .mapInArrow(decode, "doc_id long, start long, ids binary"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as shards, read them back, and report each document's ids."""
    return written_documents(read_table(spark, folder, "documents"))


def written_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, number and checksum of each document's ids as the shards hold them."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
              encoding="utf-8") as file:
        shards = write_shards(docs, file.read(), end_id=2)
    return read_documents(shards).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
