"""Fingerprint texts by winnowing, in built-in functions only.

A text's sequences of ``gram`` words are hashed.  Of every ``window`` sequences in
a row the smallest hash is chosen, the rightmost of equals, and kept with its
place.  So two texts that share ``window + gram - 1`` words in a row share a chosen
hash, and the places tell where.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word of 17 letters or more counts as several, so that text without blanks has many.
WORD = r"[^\x20\x09-\x0D]{1,16}"
#: While hashes are compared they carry their place, counted from the end, in so many low bits.
PLACE_BITS = 28
LAST_PLACE = 2**PLACE_BITS - 1


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _hashes(words: Column, gram: int) -> Column:
    """A hash for every ``gram`` words in a row, or one for all words if they are fewer."""
    last = F.greatest(F.size(words) - gram, F.lit(0))

    def at(place: Column) -> Column:
        value = F.xxhash64(*(F.get(words, place + i) for i in range(gram)))
        return F.shiftleft(value, PLACE_BITS).bitwiseOR(F.lit(LAST_PLACE) - place)

    return F.when(F.size(words) > 0, F.transform(F.sequence(F.lit(0), last), at)).otherwise(F.array().cast("array<bigint>"))


def _minima(values: Column, window: int, width: int = 1) -> Column:
    """The smallest of every ``window`` values in a row, or of all if they are fewer.

    ``values`` are already the minima of ``width``; two that stand apart give those of a wider window.
    """
    if width >= window:
        return values
    step = min(width, window - width)
    rest = F.size(values) - step
    pairs = F.zip_with(F.slice(values, 1, F.greatest(rest, F.lit(0))),
                       F.slice(values, step + 1, F.greatest(rest, F.lit(0))), lambda a, b: F.least(a, b))
    wider = F.when(rest > 0, pairs).when(F.size(values) > 0, F.array(F.array_min(values))).otherwise(values)
    return _with(wider, lambda wider: _minima(wider, window, width + step))


def winnow(text: Column | str, gram: int = 3, window: int = 8) -> Column:
    """A text's fingerprint: an array of ``hash`` and ``place``, in the order of the text.

    Words are runs of characters other than space, tab and the line breaks 10 to 13, cut
    after 16 characters; ``place`` is a word's number from 0.  Fewer than ``gram`` words are one
    sequence.  Null texts and texts without a word have an empty fingerprint; equal texts have
    equal ones.  Places are exact in texts of up to 2^28 words.  A text's words are held in
    memory while it is read, at about ten times its size.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    chosen = _with(words, lambda words: _with(_hashes(words, gram), lambda values: F.array_distinct(_minima(values, window))))
    return F.transform(chosen, lambda value: F.struct(
        F.shiftrightunsigned(value, PLACE_BITS).alias("hash"),
        (F.lit(LAST_PLACE) - value.bitwiseAND(F.lit(LAST_PLACE))).cast("int").alias("place")))


def hashes(fingerprint: Column | str) -> Column:
    """A fingerprint's hashes without their places, each once."""
    return F.array_distinct(F.transform(fingerprint, lambda chosen: chosen["hash"]))


def likeness(one: Column, other: Column) -> Column:
    """The share of all hashes that two sets of :func:`hashes` have in common; 1 if both are empty."""
    together = F.size(F.array_union(one, other))
    return F.when(together == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(one, other)) / together)


def fingerprint_documents(documents: DataFrame, gram: int = 3, window: int = 8) -> DataFrame:
    """Add ``fingerprint`` (see :func:`winnow`) of the column ``text``, in place of any column of that name.

    Repeated rows are treated alike; an empty table gives no rows; other columns pass through.
    """
    return documents.withColumn("fingerprint", winnow("text", gram, window))
