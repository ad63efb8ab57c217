"""Words of texts as 64-bit hashes, in built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PUNCTUATION = ".,;:!?\"'()[]{}<>|*#$%&+-/=_~`"


def word_hashes(text: Column, trim: str = "") -> Column:
    """Hashes of the words of a text in lower case, in order; an empty array for null.

    Words are split at blanks, tabs and line ends.  Characters of `trim` at either end of a word
    do not count, and a word of nothing else is no word.
    """
    flat = F.lower(F.coalesce(text, F.lit("")))
    for space in "\n\r\t":
        flat = F.replace(flat, F.lit(space), F.lit(" "))
    hashes = F.transform(F.split(flat, " "), lambda w: F.xxhash64(F.btrim(w, F.lit(trim)) if trim else w))
    return F.array_remove(hashes, F.xxhash64(F.lit("")))
