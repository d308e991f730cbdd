"""Web captures in WARC archives, and an index of them in order of address and time.

``write_archives`` stores one record for each capture, every record a gzip member of its
own.  Of captures with equal payloads one is stored; the others become revisit records
that refer to it.  ``capture_index`` reads archives back.  Each archive gives a run of
captures sorted by address and time; runs are dealt out by ranges of addresses, and
every range is merged by a loser tree.  So all captures of an address stand together,
the oldest first, with the place of their record.

Archives are rows of a Parquet table, so that Spark commits each as a whole, writes it
again after a lost executor, and can keep it in any store it reaches.  The content of a
row is a complete ``.warc.gz`` file.

Rows: a null payload counts as empty; a null address gives a record without one and
comes first in the index; a null time is written as 1970; rows with the same id and
payload are all stored, none refers to another; an empty table gives an empty result;
extra columns are ignored.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from hashlib import sha1
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from .common import pieces, staged

ARCHIVE_BYTES = 4 << 20
CAPTURES_PER_MERGE = 100_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVES = "archive string, n_records long, content binary"
INDEX = ("url_key string, captured_at string, record_id long, url string, record_type string, payload_bytes long, "
         "payload_digest string, refers_to long, archive string, offset long")
ORDER = ["url_key", "captured_at", "record_id", "archive", "offset"]


def record_name(record_id: int | None) -> str:
    """A record's id as WARC wants it: a URN that holds the number."""
    return f"<urn:uuid:{uuid.UUID(int=0 if record_id is None else (1 << 64) + record_id % (1 << 64))}>"


def record_number(name: str) -> int | None:
    number = uuid.UUID(name.strip("<>").rpartition(":")[2]).int
    return None if number == 0 else (number - (1 << 63)) % (1 << 64) - (1 << 63)


def url_key(url: str | None) -> str:
    """An address for sorting: host from its last part on, then path and query, no scheme or fragment."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:  # not an address
        return url or ""
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower() if url else ""


def warc_record(record_id: int | None, url: str | None, captured_at: dt.datetime | None, payload: bytes,
                digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One record, compressed.  A revisit has the headers of the answer but not its payload."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    moment = captured_at or dt.datetime(1970, 1, 1)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_name(record_id)}",
            f"WARC-Date: {moment:%Y-%m-%dT%H:%M:%S}Z", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {re.sub('[^!-~]', lambda m: quote(m[0]), url)}")
    if revisit:
        head += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: {record_name(refers_to)}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(head).encode() + block + b"\r\n\r\n", 5, mtime=0)


def read_records(content: bytes) -> Iterator[tuple[int, dict[str, str], dict[str, str], bytes]]:
    """Place, WARC headers, HTTP headers and payload of every record of an archive."""
    at = 0
    while at < len(content):
        member, parts, place = zlib.decompressobj(31), [], at
        while not member.eof:
            parts.append(member.decompress(content[at:at + (1 << 16)]))
            at += 1 << 16
        at = min(at, len(content)) - len(member.unused_data)
        stream = io.BytesIO(b"".join(parts))
        version, *lines = _lines(stream)
        if not version.startswith("WARC/"):
            raise ValueError("not a WARC record")
        head = dict(line.split(": ", 1) for line in lines)
        end = stream.tell() + int(head["Content-Length"])
        http = dict(line.split(": ", 1) for line in _lines(stream)[1:])
        yield place, head, http, stream.read(end - stream.tell())


def _lines(stream: io.BytesIO) -> list[str]:
    """Header lines up to an empty one."""
    return [line.decode().rstrip("\r\n") for line in iter(stream.readline, b"\r\n")]


def mark_revisits(captures: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add the payload's digest, and kept: the id of the capture that stores it, else null.

    Of equal payloads of at least ``least_bytes`` the largest id keeps it.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    marked = captures.select(F.col("record_id").cast("long"), "url", "captured_at", payload.alias("payload"),
                             F.sha1(payload).alias("digest"))
    repeated = staged(marked.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                      .agg(F.max("record_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"),
                      "repeated-payloads")
    return marked.join(repeated, "digest", "left")


def write_archives(captures: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Store captures (record_id, url, captured_at, payload) as WARC archives of a few megabytes."""
    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n, records, size = TaskContext.get().partitionId(), 0, [], 0

        def archive() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "archive": [f"{part:06}-{n:06}"], "n_records": [len(records)], "content": [b"".join(records)]})

        for batch in (piece for whole in batches for piece in pieces(whole, "payload")):
            for row in batch.to_pylist():
                revisit = row["kept"] is not None and row["kept"] != row["record_id"]
                records.append(warc_record(row["record_id"], row["url"], row["captured_at"], row["payload"],
                                           row["digest"], row["kept"], revisit))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield archive()
                    n, records, size = n + 1, [], 0
        if records:
            yield archive()

    marked = mark_revisits(captures, least_bytes).withColumn("captured_at", F.col("captured_at").cast("timestamp_ntz"))
    return staged(marked.mapInArrow(archives, ARCHIVES), "archives")


def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The captures of each archive, sorted; payloads are checked against their digests."""
    for batch in batches:
        for archive, content in zip(batch["archive"], batch["content"]):
            run = []
            for offset, head, http, payload in read_records(content.as_py()):
                digest, kind = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"]
                if kind == "response" and sha1(payload).hexdigest() != digest:
                    raise ValueError(f"a payload of archive {archive} differs from its digest")
                url, refers_to = head.get("WARC-Target-URI"), head.get("WARC-Refers-To")
                run.append((url_key(url), head["WARC-Date"], record_number(head["WARC-Record-ID"]), url, kind,
                            int(http["Content-Length"]), digest, refers_to and record_number(refers_to),
                            archive.as_py(), offset))
            run.sort(key=lambda row: (row[:2], row[2] is not None, row[2], row[9]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.string() if kind == "string" else pa.int64())
                 for column, (_, kind) in zip(zip(*run), (c.split() for c in INDEX.split(", ")))],
                [c.split()[0] for c in INDEX.split(", ")])


def merge_runs(keys: Sequence, starts: Sequence[int]) -> Iterator[int]:
    """Places of all keys in ascending order, where each run between two starts is sorted.

    A loser tree: every inner node keeps the run that lost there, so a run's next key
    meets one other key at each level.
    """
    n, at, ends = len(starts), list(starts), [*starts[1:], len(keys)]

    def head(run: int) -> tuple:
        return (0, keys[at[run]], run) if at[run] < ends[run] else (1,)

    losers, winner = [None] * n, (1,)
    for run in range(n):
        winner, node = head(run), (run + n) // 2
        while node and losers[node] is not None:
            losers[node], winner = max(losers[node], winner), min(losers[node], winner)
            node //= 2
        if node:
            losers[node] = winner
    while winner[0] == 0:
        run = winner[2]
        yield at[run]
        at[run] += 1
        winner, node = head(run), (run + n) // 2
        while node:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
            node //= 2


def merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge what all runs have in one range of addresses.

    Pieces of runs arrive one after another; wherever the order falls back, another begins.
    """
    table = pa.Table.from_batches(list(batches) or [pa.RecordBatch.from_pylist([], pa.schema([("x", pa.int64())]))])
    if table.num_rows:
        columns = [table[name].to_pylist() for name in ORDER]
        columns[2] = [(i is not None, i) for i in columns[2]]
        keys = list(zip(*columns))
        starts = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1])]
        order = pa.array(merge_runs(keys, starts), pa.int64())
        yield from table.take(order).combine_chunks().to_batches()


def capture_index(archives: DataFrame) -> DataFrame:
    """All captures in order of address and time, as their records have them.

    Columns: url_key, captured_at, record_id, url, record_type (response or revisit),
    payload_bytes, payload_digest, refers_to (the stored capture, for revisits), and
    archive and offset, where the record stands.
    """
    runs = staged(archives.mapInArrow(sorted_runs, INDEX), "capture-runs")
    total = archives.agg(F.sum("n_records")).first()[0] or 0
    ranges = max(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // CAPTURES_PER_MERGE)
    return runs.repartitionByRange(ranges, *ORDER).mapInArrow(merge_range, INDEX)
