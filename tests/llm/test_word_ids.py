"""Remembered words: the same ids with and without them, in little memory."""

from __future__ import annotations

import tracemalloc
import zlib

import numpy as np
import pyarrow as pa

from contrail.llm import word_ids
from contrail.llm.word_ids import WordIds

SPECIAL = {"<a>": 1, "<a><b>": 2}


def ids_of(words: list[str]) -> list[bytes]:
    """One to three invented ids for each word."""
    return [np.array([zlib.crc32(w.encode()) + i for i in range(1 + len(w) % 3)], "<u4").tobytes() for w in words]


def test_ids_do_not_depend_on_remembered_words(monkeypatch):
    monkeypatch.setattr(word_ids, "REMEMBERED", 20)
    encoder = WordIds(ids_of, SPECIAL)
    long = "é" * 65
    for i in range(30):
        got, ends = encoder.encode(pa.array([f"w{i} w{i % 7} {long}", "", "<a>", f"w{i}<a><b><a> w1", "w1 w1"]))
        plain = [ids_of(text.split()) for text in (f"w {i} w {i % 7} {long}", "", "", f"w {i}", "w 1", "w 1 w 1")]
        first, _, _, before, after, last = (np.frombuffer(b"".join(x), "<u4").tolist() for x in plain)
        want = [first, [], [1], [*before, 2, 1, *after], last]
        assert [got[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)] == want
        assert long not in encoder.words.to_pylist()


def test_remembered_words_take_little_memory():
    encoder, n = WordIds(ids_of, {}), 200_000
    texts = pa.array([" ".join("".join(chr(97 + int(d)) for d in str(i)) for i in range(a, a + 1000)) for a in range(0, n, 1000)])
    encoder.encode(texts.slice(0, 1))
    tracemalloc.start()
    arrow = pa.total_allocated_bytes()
    encoder.encode(texts)
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    tracemalloc.stop()
    assert held < 60 * n
