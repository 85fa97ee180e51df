"""Remove long word sequences that occur more than once, by seed and extend.

Documents are joined on winnowed anchors of a few words, the seeds (see
:mod:`linepulse.llm.repeats`).  All occurrences of a seed are then extended
together: for every split of the threshold, some words to the left and the rest
to the right, the occurrences that agree on both sides are a repeat.
Neighbouring splits merge, so what remains are the maximal repeats of the
threshold or more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linepulse.llm.repeats import Repeats, covered, repeated_ranges, runs_of, window_hashes, with_key
from linepulse.llm.rolling import mix, text_groups, text_words

RESULT = "n_words long, n_removed long, kept_sha256 string, kept_text string"


def _extender(window: int):
    def extend(bucket: pa.Table) -> pa.Table:
        row, first, extended = window_hashes(bucket, window)
        seed = bucket["seed"].to_numpy().astype(np.uint64)[row]
        _, repeat = np.unique(extended + mix(seed + mix(first)), return_inverse=True)
        found = np.bincount(repeat, weights=bucket["copies"].to_numpy()[row])[repeat] > 1
        begin, end = runs_of(found, row)
        taken = pa.array(row[begin])
        return pa.table({"seed": bucket["seed"].take(taken), "context": bucket["context"].take(taken),
                         "first": first[begin].astype(np.int32), "last": first[end].astype(np.int32)})
    return extend


def _word_items(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return text_words(data, bounds)[2:]


def _word_codes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words as 32-bit numbers: half the bytes to move, and a seed's surroundings are few."""
    hashes, bounds = _word_items(data, bounds)
    return (hashes >> np.uint64(32)).astype(np.uint32), bounds


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        others = [i for i, name in enumerate(batch.schema.names) if name not in ("text", "ranges")]
        for rows, data, bounds in text_groups(batch["text"]):
            starts, ends, _, words = text_words(data, bounds)
            gone = covered(batch["ranges"][rows], rows.stop - rows.start, words)
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words])
            digests, kept = [], []
            for i, text in enumerate(batch["text"][rows].to_pylist()):
                own = slice(words[i], words[i + 1])
                piece = data[bounds[i]: bounds[i + 1]].tobytes()
                if removed[i]:
                    stay = np.flatnonzero(~gone[own])
                    at, to = starts[own][stay] - bounds[i], ends[own][stay] - bounds[i]
                    joined = b" ".join([piece[a:b] for a, b in zip(at.tolist(), to.tolist())])
                    text = joined.decode()
                else:
                    joined = b" ".join(piece.translate(_BLANKS).split())
                digests.append(hashlib.sha256(joined).hexdigest())
                kept.append(text)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i)[rows] for i in others), pa.array(np.diff(words)), pa.array(removed),
                 pa.array(digests), pa.array(kept, pa.string())],
                [*(batch.schema.names[i] for i in others), "n_words", "n_removed", "kept_sha256", "kept_text"])


_BLANKS = bytes(32 if 9 <= i <= 13 else i for i in range(256))


def remove_repeated_words(documents: DataFrame, min_words: int = 35) -> DataFrame:
    """Remove every word covered by ``min_words`` words in a row that also start elsewhere.

    Words are runs of characters other than space, tab and the line breaks 10 to
    13, compared unchanged.  Every occurrence goes, the first one too; windows
    are judged on the input.  All columns of ``documents`` are returned, with
    ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept words joined by single
    spaces) and ``kept_text``: the text itself where nothing was removed, else the
    kept words joined by single spaces.  Input columns of these names, or named
    ``text_key`` or ``ranges``, are replaced.

    Null texts have no words and stay null; texts of fewer than ``min_words``
    words stay whole; equal rows count as two places; an empty table gives no rows.
    """
    how = Repeats(window=min_words, gram=max(1, min_words // 4), resolve=_extender(min_words),
                  items=_word_items, content=_word_codes)
    own = documents.drop("n_words", "n_removed", "kept_sha256", "kept_text", "text_key", "ranges")
    texts = with_key(own)
    found = texts.join(repeated_ranges(texts.select("doc_id", "text", "text_key"), how), "text_key", "left")
    columns = [name for name in own.columns if name != "text"]
    schema = ", ".join(f"`{name}` {own.schema[name].dataType.simpleString()}" for name in columns)
    cut = found.select(*columns, "text", "ranges").mapInArrow(_cut, f"{schema}, {RESULT}")
    return cut
