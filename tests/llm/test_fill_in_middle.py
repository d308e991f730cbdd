"""Rearranged texts against a plain version that works on whole strings."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
import zstandard
from hypothesis import given, strategies as st

from paddock.llm.fill_in_middle import Frames, fill_in_middle, infill_digests, store_frames


def expected(doc_id, text):
    """The result for a text by string slices alone."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    first, second = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (lines[:first], lines[first:second], lines[second:]))
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def lined_docs(spark):
    """Texts of no, few and many lines, with markers, wide characters and odd line ends."""
    rng = random.Random(4)
    texts = ["".join(rng.choices(["a", "é", "\n", "𝄞", "\r", " "], k=rng.randrange(60))) for _ in range(80)]
    texts += [None, "", "\n", "\n\n", "no line end", "ends\n", "a <P> marker\nb", "<S>", "<M", "< P >\n",
              "long line " * 30_000 + "\nend", "".join(f"line {i} é\n" for i in range(40_000))]
    rows = [(i, text, 1, "x") for i, text in enumerate(texts)] + [(None, "a\nb\nc\n", 1, "x"), (3, texts[3], 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n long, output string")


def test_outputs_equal_string_slices(lined_docs):
    filled = fill_in_middle(lined_docs).collect()
    found = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, b"".join(Frames(r.output).read()).decode())
             for r in filled]
    wanted = [(r.doc_id, *expected(r.doc_id, r.text)) for r in lined_docs.collect()]
    assert sorted(found, key=repr) == sorted(wanted, key=repr)
    assert {r.form for r in filled} == {"plain", "psm", "spm"}


def test_texts_are_restored_from_outputs(lined_docs):
    hashed = lambda text: sha256((text or "").encode()).hexdigest()
    found = [(r.doc_id, r.restored_sha256, r.output_sha256) for r in infill_digests(lined_docs).collect()]
    wanted = [(r.doc_id, hashed(r.text), hashed(expected(r.doc_id, r.text)[-1])) for r in lined_docs.collect()]
    assert sorted(found, key=repr) == sorted(wanted, key=repr)


def test_shares_of_forms(lined_docs):
    assert {r.form for r in fill_in_middle(lined_docs, changed=0).collect()} == {"plain"}
    assert {r.form for r in fill_in_middle(lined_docs, suffix_first=0).collect()} == {"plain", "psm"}
    assert fill_in_middle(lined_docs.limit(0)).count() == 0


@given(st.text(alphabet="ab\né<PSM>", max_size=80), st.integers(1, 9), st.data())
def test_frames_give_any_part(text, size, data):
    raw = text.encode()
    half = len(text[:40].encode())
    frames, lines = Frames(store_frames([raw[:half], raw[half:]], size)), re.findall(r"[^\n]*\n|[^\n]+", text)
    start, end = sorted(data.draw(st.tuples(st.integers(0, len(raw)), st.integers(0, len(raw)))))
    assert b"".join(frames.read(start, end)) == raw[start:end]
    line = data.draw(st.integers(0, len(lines)))
    before = "".join(lines[:line])
    assert frames.cut(line) == (len(before.encode()), len(before)) and frames.lines[-1] == len(lines)
    assert frames.find([b"<P>", b"<S>"]) == {m: raw.find(m) for m in (b"<P>", b"<S>") if m in raw}


def test_stored_frames_are_an_ordinary_zstandard_file():
    raw = b"one\ntwo\nthree\n" * 100
    reader = zstandard.ZstdDecompressor().stream_reader(store_frames([raw], 64), read_across_frames=True)
    assert reader.read() == raw
