"""Fill-in-the-middle training texts: prefix, suffix and middle in another order.

A text is cut into lines, and two cuts drawn from a hash of its id make three parts::

    psm    <P>prefix<S>suffix<M>middle
    spm    <S>suffix<P>prefix<M>middle

Texts are stored as frames: independent zstandard frames that end at line ends, then a
table of how many lines, code points and bytes come before each frame's end.  A cut
decompresses only the frame it falls into, and parts are copied frame by frame, so that
beside the text itself a task holds one frame.  The stored bytes are an ordinary
zstandard file: the table stands in a frame that other readers skip.

Rows: a null text counts as empty; empty texts and those that hold a marker stay plain;
a null id is hashed as empty text; repeated rows are all written; an empty table gives
an empty result; extra columns are ignored.
"""

from __future__ import annotations

import struct
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from .common import pieces, read_table

FRAME_BYTES = 1 << 16
SKIPPED = 0x184D2A5E  # a zstandard frame of this number is skipped by readers
ENTRY = struct.Struct("<4Q")  # lines, code points, bytes, stored bytes up to a frame's end
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
COMPRESSOR, DECOMPRESSOR = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()
FILLED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"


def store_frames(parts: Iterable[bytes], frame_bytes: int = FRAME_BYTES) -> bytes:
    """Frames of about ``frame_bytes`` of a text given in parts; a longer line is one frame."""
    frames, table, ends, waiting = [], [], (0, 0, 0, 0), b""

    def add(frame: bytes) -> None:
        nonlocal ends
        frames.append(COMPRESSOR.compress(frame))
        sizes = (frame.count(b"\n") + (frame[-1] != 10), len(frame.decode()), len(frame), len(frames[-1]))
        ends = tuple(map(sum, zip(ends, sizes)))
        table.append(ENTRY.pack(*ends))

    for part in parts:
        waiting, start = waiting + part, 0
        while len(waiting) - start > frame_bytes:
            end = waiting.rfind(b"\n", start, start + frame_bytes) + 1 or waiting.find(b"\n", start) + 1
            if not end:
                break
            add(waiting[start:end])
            start = end
        waiting = waiting[start:]
    if waiting:
        add(waiting)
    entries = b"".join(table)
    return b"".join([*frames, struct.pack("<II", SKIPPED, len(entries) + 4), entries, struct.pack("<I", len(table))])


class Frames:
    """Reads parts of a stored text."""

    def __init__(self, content: bytes):
        self.content = content
        n, = struct.unpack_from("<I", content, len(content) - 4)
        table = ENTRY.iter_unpack(content[len(content) - 4 - n * ENTRY.size:len(content) - 4])
        self.lines, self.chars, self.bytes, self.stored = ([0, *column] for column in zip(*table)) if n else [[0]] * 4

    def frame(self, i: int) -> bytes:
        return DECOMPRESSOR.decompress(self.content[self.stored[i]:self.stored[i + 1]])

    def cut(self, line: int) -> tuple[int, int]:
        """Bytes and code points before a line's start."""
        i = bisect_left(self.lines, line)
        if self.lines[i] == line:
            return self.bytes[i], self.chars[i]
        frame, at = self.frame(i - 1), 0
        for _ in range(line - self.lines[i - 1]):
            at = frame.index(b"\n", at) + 1
        return self.bytes[i - 1] + at, self.chars[i - 1] + len(frame[:at].decode())

    def read(self, start: int = 0, end: int | None = None) -> Iterator[bytes]:
        """The text between two places in bytes, frame by frame."""
        end = self.bytes[-1] if end is None else end
        i = max(bisect_left(self.bytes, start + 1) - 1, 0)
        while start < end:
            first = self.bytes[i]
            yield self.frame(i)[start - first:end - first]
            i += 1
            start = self.bytes[i]

    def find(self, markers: Iterable[bytes]) -> dict[bytes, int]:
        """Where each marker of three bytes first stands."""
        found, wanted, before, tail = {}, set(markers), 0, b""
        for frame in self.read():
            frame = tail + frame
            for marker in wanted - found.keys():
                if (at := frame.find(marker)) >= 0:
                    found[marker] = before + at
            tail = frame[-2:]
            before += len(frame) - len(tail)
        return found


def choose(doc_id: int | None, n_lines: int, seed: int, changed: int, suffix_first: int) -> tuple[str, int, int]:
    """Form of a text and the lines before its two cuts, from a hash of its id."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    form = "plain" if h3 % 100 >= changed else "spm" if h4 % 100 < suffix_first else "psm"
    return form, *sorted((h1 % (n_lines + 1), h2 % (n_lines + 1)))


def rearranged(text: Frames, form: str, first: int, second: int) -> Iterator[bytes]:
    """The output of a form whose middle lies between two places in bytes."""
    parts = {PREFIX: (0, first), MIDDLE: (first, second), SUFFIX: (second, None)}
    for marker in ORDERS[form]:
        yield marker
        yield from text.read(*parts[marker])


def restored(output: Frames, form: str) -> Iterator[bytes]:
    """The text that an output was made from."""
    if form == "plain":
        yield from output.read()
        return
    starts = output.find(ORDERS[form])
    ends = dict(zip(ORDERS[form], [*[starts[marker] for marker in ORDERS[form][1:]], output.bytes[-1]]))
    for marker in (PREFIX, MIDDLE, SUFFIX):
        yield from output.read(starts[marker] + len(marker), ends[marker])


def fill_batches(batches: Iterator[pa.RecordBatch], seed: int, changed: int,
                 suffix_first: int) -> Iterator[pa.RecordBatch]:
    """The columns of ``fill_in_middle`` for batches of doc_id and text."""
    for batch in (piece for whole in batches for piece in pieces(whole)):
        rows = []
        for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
            raw = value.as_buffer().to_pybytes() if value.is_valid else b""
            stored = store_frames([raw])
            text = Frames(stored)
            form, first, second = choose(doc_id, text.lines[-1], seed, changed, suffix_first)
            if not raw or any(marker in raw for marker in (PREFIX, SUFFIX, MIDDLE)):
                form = "plain"
            sizes = (None, None)
            if form != "plain":
                (first, before), (second, upto) = text.cut(first), text.cut(second)
                stored, sizes = store_frames(rearranged(text, form, first, second)), (before, upto - before)
            rows.append((doc_id, text.lines[-1], form, *sizes, stored))
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), (
            pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()))],
            [column.split()[0] for column in FILLED.split(", ")])


def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each output by its SHA-256 and that of the text restored from it."""
    def digest(parts: Iterator[bytes]) -> str:
        state = sha256()
        for part in parts:
            state.update(part)
        return state.hexdigest()

    for batch in batches:
        digests = []
        for value, form in zip(batch["output"], batch["form"].to_pylist()):
            output = Frames(value.as_py())
            digests.append((digest(output.read()), digest(restored(output, form))))
        outputs, texts = zip(*digests)
        yield (batch.drop_columns(["output"]).append_column("output_sha256", pa.array(outputs))
               .append_column("restored_sha256", pa.array(texts)))


def fill_in_middle(docs: DataFrame, seed: int = 7, changed: int = 100, suffix_first: int = 50) -> DataFrame:
    """Rearrange ``changed`` percent of all texts, ``suffix_first`` percent of these as spm.

    Columns: doc_id, n (lines), form, prefix_chars, middle_chars (null if plain), and
    output, the rearranged text as frames.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: fill_batches(batches, seed, changed, suffix_first), FILLED)


def infill_digests(docs: DataFrame, seed: int = 7, changed: int = 100, suffix_first: int = 50) -> DataFrame:
    """As ``fill_in_middle``, with output_sha256 and restored_sha256 in place of the output.

    Outputs never leave the Python worker that made them.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: digest_batches(fill_batches(batches, seed, changed, suffix_first)),
        FILLED.replace("output binary", "output_sha256 string, restored_sha256 string"))


def document_infills(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange all documents and report the digests of outputs and restored texts."""
    return infill_digests(read_table(spark, folder, "documents"))
