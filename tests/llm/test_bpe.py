"""Byte-pair encoding against the tokenizers library, on random text and odd rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from contrail.llm import bpe

#: Letters with marks, letters that change when lower-cased, white space beyond ASCII, and control characters.
CHARACTERS = ["s", "t", "a", "J", "T", "W", "İ", "Σ", "ς", "é", "Å", "'", ".", ",", "1", " ", "\n", "|", "<", ">", "क़", "日", "😀", "̱",
              "̌", "̇", "　", "\u0085", "Ω", "ﬁ", "가", "\x1c", "\x00", "'RE", "<|endoftext|>", "<|ENDOFTEXT|>", "the"]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_texts_are_recoded_as_by_the_library(spark, vocabulary):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    texts = ["".join(rng.choice(CHARACTERS) for _ in range(rng.randrange(25))) for _ in range(4000)]
    texts += [None, "", " \n", "the same", "the same", "long" * 20_000, "é" * 3000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    tokenizer = Tokenizer.from_file(vocabulary)
    rows = bpe.recode_texts(docs, vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.recode_texts(docs.limit(0), vocabulary).count() == 0


def test_merges_take_the_lowest_rank_then_the_leftmost():
    ranks = bpe.PairRanks({"a": 0, "b": 1, "aa": 2, "ab": 3, "aab": 4}, [["a", "a"], ["a", "b"], ["aa", "b"]])
    merged = bpe.merge_symbols(np.array([[0, 0, 0, 1], [0, 0, 1, -1], [1, 0, 1, -1], [0, -1, -1, -1]]), ranks)
    assert merged.tolist() == [[2, -1, 3, -1], [4, -1, -1, -1], [1, 3, -1, -1], [0, -1, -1, -1]]
