"""Texts of an Arrow column as flat numpy arrays, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: A slice ends once its texts have this many bytes; one longer text is a slice of its own.
SLICE_BYTES = 1_000_000


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for successive rows of a string column.

    `offsets` has one entry more than rows and counts from the slice's first byte.  Null texts are empty.
    """
    column = column.fill_null("").cast(pa.large_string())
    if len(column) == 0:
        return
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(ends, ends[first] + most, side="right")) - 1)
        yield first, end, data[ends[first]:ends[end]], ends[first:end + 1] - ends[first]
        first = end


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets as code points and their offsets."""
    starts = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=starts[1:])
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    return codes, starts[offsets]


def letter_table() -> np.ndarray:
    """For each code point of the basic plane its lower-case letter, or 0 where it is no letter."""
    table = np.zeros(65536, np.uint32)
    for i in range(65536):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


def letters(codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Code points as lower-case letters, and 0 for all that are no letters."""
    low = table[np.minimum(codes, 65535)]
    beyond = np.flatnonzero(codes > 65535)
    if len(beyond):  # few scripts are there, so each code point is looked up once
        found, place = np.unique(codes[beyond], return_inverse=True)
        low[beyond] = np.array([ord(chr(c).lower()) if chr(c).isalpha() else 0 for c in found.tolist()], np.uint32)[place]
    return low


#: Kinds of bytes: 0 white space, 1 ASCII letter, 2 other ASCII but the apostrophe, 3 all others.
KINDS = np.array([0 if b in (9, 10, 11, 12, 13, 32) else 3 if b >= 128 or b == 39 else 1 if chr(b).isalpha() else 2
                  for b in range(256)], np.uint8)


def split_words(data: np.ndarray, offsets: np.ndarray, at_signs: bool = False) -> tuple[pa.StringArray, np.ndarray]:
    """The words of all texts of a slice, and the number of words before each text and after the last.

    Words are split at ASCII white space and, with `at_signs`, also where an ASCII letter is
    followed by an ASCII sign or digit other than an apostrophe.
    """
    kinds = KINDS[data]
    solid = kinds > 0
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = solid[first]
    if at_signs:
        begins[1:] |= (kinds[:-1] == 1) & (kinds[1:] == 2)
    at = np.flatnonzero(begins)
    before = np.cumsum(solid, dtype=np.int32)  # a slice is shorter than 2^31 bytes
    ends = np.append(before[at] - 1, before[-1] if len(before) else 0).astype(np.int32)
    words = pa.StringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(data[solid]))
    return words, np.searchsorted(at, offsets)
