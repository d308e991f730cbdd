"""Web archives: round trips, revisits and the order of the index."""

from __future__ import annotations

import datetime as dt
import gzip
import random
from collections import defaultdict
from hashlib import sha1

import pytest
from hypothesis import given, strategies as st

from paddock.llm.web_archive import (capture_index, merge_runs, read_records, record_name, record_number, url_key,
                                     write_archives)

CAPTURES = "record_id long, url string, captured_at timestamp, payload string, digest string, kept long"


@pytest.fixture(scope="module")
def captures(spark):
    """Made-up pages: few addresses, many times, equal payloads on both sides of 1000 bytes."""
    rng = random.Random(5)
    start = dt.datetime(2024, 5, 1)
    payloads = ["é" * 500, "x" * 999, "y" * 1000, "<p>WARC/1.1\r\n\r\n</p>" * 80, "", "large " * 200_000]
    rows = [(i, f"https://www.example.com/{rng.randrange(9)}?q=ä b", start + dt.timedelta(seconds=rng.randrange(50)),
             rng.choice(payloads) if i % 3 else f"page {i} " * rng.randrange(300)) for i in range(200)]
    rows += [(500, None, None, None), (501, "", start, "y" * 1000), (502, "http://[bad", start, "a\r\nb"),
             (503, "line\r\nWARC-Type: break", start, ""), (-1, "x:/", start, "negative"), (None, "a", start, "no id"),
             (504, "b", start, "z" * 2000), (504, "b", start, "z" * 2000), (505, "c", start, "w" * 2000),
             (505, "c", start, "w" * 2000), (3, "c", start, "w" * 2000)]
    return spark.createDataFrame([(*row, "d", 7) for row in rows], CAPTURES)


@pytest.fixture(scope="module")
def archives(captures):
    return write_archives(captures)


def test_records_are_what_was_captured(captures, archives):
    groups = defaultdict(list)
    for row in captures.collect():
        groups[(row.payload or "").encode()].append(row.record_id)
    wanted = []
    for payload, ids in groups.items():
        for i in ids:
            revisit = len(payload) >= 1000 and i != max(ids)
            wanted.append((i, len(payload), sha1(payload).hexdigest(), "revisit" if revisit else "response",
                           max(ids) if revisit else None))
    found = [(r.record_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
             for r in capture_index(archives).collect()]
    assert sorted(found, key=repr) == sorted(wanted, key=repr)


def test_histories_are_in_order_over_all_tasks(archives):
    rows = capture_index(archives).collect()  # in order of partitions
    keys = [(r.url_key, r.captured_at, r.record_id is not None, r.record_id) for r in rows]
    assert keys == sorted(keys) and rows[0].url is None


def test_the_index_finds_records(archives, captures):
    content = {r.archive: r.content for r in archives.collect()}
    payloads = {(r.record_id, (r.payload or "").encode()) for r in captures.collect()}
    for row in capture_index(archives).where("record_type = 'response'").collect():
        _, head, _, payload = next(read_records(content[row.archive][row.offset:]))
        assert record_number(head["WARC-Record-ID"]) == row.record_id and (row.record_id, payload) in payloads
    assert all(gzip.decompress(c).startswith(b"WARC/1.1\r\n") for c in content.values())


def test_no_captures_give_no_records(captures):
    assert capture_index(write_archives(captures.limit(0))).count() == 0


@given(st.lists(st.lists(st.integers(0, 20), min_size=1), max_size=9))
def test_loser_tree_merges_sorted_runs(runs):
    keys, starts = [], []
    for run in runs:
        starts.append(len(keys))
        keys += sorted(run)
    assert [keys[i] for i in merge_runs(keys, starts)] == sorted(keys)


def test_names_and_keys():
    assert [record_number(record_name(i)) for i in (None, 0, -1, 7, 2**63 - 1, -2**63)] == [
        None, 0, -1, 7, 2**63 - 1, -2**63]
    assert url_key("HTTPS://www.Blog.Example.com:80/A?b=C#top") == "com,example,blog)/a?b=c"
    assert url_key("http://example.com") == "com,example)/" and url_key(None) == ""
