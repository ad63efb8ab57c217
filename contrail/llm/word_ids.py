"""Token ids of whole texts from the ids of their words."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from contrail.llm.arrays import split_words, text_slices

#: Words that a worker remembers, and the longest of them in characters.
REMEMBERED, LONGEST = 800_000, 64


class WordIds:
    """Encodes texts word by word and remembers the ids of words.

    It suits vocabularies that drop white space and never join an ASCII letter with a sign other than
    an apostrophe.  `encode_words` gives the ids of each of some words as little-endian 32-bit
    integers; `special` has the ids of tokens that are recognised wherever they stand in a text.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]], special: dict[str, int]):
        self.encode_words, self.special = encode_words, special
        self._forget()

    def _forget(self) -> None:
        """Start without words.  They are kept in flat arrays, as objects would take several times the memory."""
        self.words, self.ids, self.ends = pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the ends of each text's ids with a zero before them."""
        marked = np.zeros(len(texts), bool)
        for name in self.special:
            marked |= pc.match_substring(texts, name).to_numpy(zero_copy_only=False)
        if not marked.any():
            return self._plain(texts)
        # All parts between special tokens are encoded together, and the tokens put in afterwards.
        names = re.compile(f"({'|'.join(re.escape(n) for n in sorted(self.special, key=len, reverse=True))})")
        split = [names.split(text) if has else [text] for text, has in zip(texts.to_pylist(), marked.tolist(), strict=True)]
        ids, ends = self._plain(pa.array([part for parts in split for part in parts[::2]], pa.string()))
        last = np.cumsum([len(parts) // 2 + 1 for parts in split])
        followed = np.ones(len(ends) - 1, bool)
        followed[last - 1] = False
        ids = np.insert(ids, ends[1:][followed], [self.special[name] for parts in split for name in parts[1::2]])
        return ids, np.append(0, (ends[1:] + np.cumsum(followed))[last - 1])

    def _plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, ends = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        for _, _, data, offsets in text_slices(texts, 1 << 31):
            words, bounds = split_words(data, offsets, at_signs=True)
            coded = words.dictionary_encode()
            flat, starts, sizes = self._of_words(coded.dictionary)
            index = coded.indices.to_numpy()
            taken = sizes[index]
            stops = np.cumsum(taken)
            ids.append(flat[np.repeat(starts[index] - stops + taken, taken) + np.arange(taken.sum())])
            ends.append(np.append(0, stops)[bounds][1:] + ends[-1][-1])
        return np.concatenate(ids), np.concatenate(ends)

    def _of_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of ids, and for each word where its ids start there and how many they are."""
        if len(self.words) > REMEMBERED:
            self._forget()
        place = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy().astype(np.int64)
        missing = np.flatnonzero(place < 0)
        if not len(missing):
            return self.ids, self.ends[place], self.ends[place + 1] - self.ends[place]
        # Long words come last, so that all before them can be remembered.
        too_long = pc.greater(pc.utf8_length(words.take(pa.array(missing))), LONGEST).to_numpy(zero_copy_only=False)
        missing = missing[np.argsort(too_long, kind="stable")]
        place[missing] = len(self.words) + np.arange(len(missing))
        fresh = words.take(pa.array(missing))
        found = self.encode_words(fresh.to_pylist())
        ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), np.uint32)])
        ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4)])
        self.words = pa.concat_arrays([self.words, fresh.slice(0, len(fresh) - int(too_long.sum()))])
        self.ends = ends[:len(self.words) + 1].copy()
        self.ids = ids[:self.ends[-1]].copy()
        return ids, ends[place], ends[place + 1] - ends[place]
