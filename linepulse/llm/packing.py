"""Pack documents into sequences of power-of-two lengths without padding.

Each document's token count is written in binary, and the document is cut into
pieces of these lengths, longest first.  A piece is a sequence of its own, so no
sequence mixes documents, and a training job batches sequences of equal length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linepulse.session import run_dir

#: Words whose ids a Python worker remembers at a time; beyond it the memory starts anew.
REMEMBERED_WORDS = 1_000_000
#: Plain words that are encoded in one go.
ENCODED_TOGETHER = 50
#: Marks that often follow a word.
_MARKS = tuple(".,;:!?")
PIECES = "start long, length long, doc_tokens long, ids binary"


class WordCodes:
    """Token ids of texts, each distinct word encoded once.

    Holds for tokenizers that drop white space and never merge across it, as the
    one used here does.  Only space and line feed cut words; any other white space
    stays inside a word and is left to the tokenizer.
    """

    def __init__(self, path: str):
        # Spark already runs a task per core; threads of the tokenizer's own would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.bounds = np.zeros(1, np.int64)

    def _remember(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.ids = np.concatenate([self.ids, ids])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + ends])

    def _learn(self, words: list[str]) -> None:
        """Encode new words.

        Plain words are encoded many at a time, which costs a fraction of one by one.
        A word of letters has one closing token or more, and a mark after it has another.
        If a group has just the fewest possible, each word has, and they show where it ends.
        """
        parts = [1 if word.isalpha() else 2 if word[-1:] in _MARKS and word[:-1].isalpha() else 0 for word in words]
        plain = [word for word, n in zip(words, parts) if n]
        fewest = np.array([n for n in parts if n], np.int64)
        single = [word for word, n in zip(words, parts) if not n]
        starts = range(0, len(plain), ENCODED_TOGETHER)
        joined = [" ".join(plain[i: i + ENCODED_TOGETHER]) for i in starts]
        learnt, ids, counts = [], [], []
        for i, coded in zip(starts, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            group, own = plain[i: i + ENCODED_TOGETHER], np.array(coded.ids, np.uint32)
            if np.count_nonzero(self.closing[own]) == fewest[i: i + ENCODED_TOGETHER].sum():
                learnt += group
                ids.append(own)
                counts.append(fewest[i: i + ENCODED_TOGETHER])
            else:
                single += group
        if learnt:
            every = np.concatenate(ids)
            self._remember(learnt, every, np.flatnonzero(self.closing[every])[np.cumsum(np.concatenate(counts)) - 1] + 1)
        coded = [x.ids for x in self.tokenizer.encode_batch_fast(single, add_special_tokens=False)]
        self._remember(single, np.fromiter(chain.from_iterable(coded), np.uint32), np.cumsum([len(x) for x in coded], dtype=np.int64))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the texts' bounds in them."""
        if len(self.number) > REMEMBERED_WORDS:
            self._forget()
        words = [text.replace("\n", " ").split(" ") for text in texts]
        known, every = self.number, list(chain.from_iterable(words))
        new = list(set(every).difference(known))
        if new:
            self._learn(new)
        at = np.fromiter(map(known.__getitem__, every), np.int64, len(every))
        length = self.bounds[at + 1] - self.bounds[at]
        ends = np.concatenate([[0], np.cumsum(length)])
        place = np.arange(ends[-1]) - np.repeat(ends[:-1] - self.bounds[at], length)
        return self.ids[place], ends[np.cumsum([0, *map(len, words)])]


@lru_cache(maxsize=1)
def word_codes(path: str) -> WordCodes:
    """The codes of a tokenizer file; later tasks of a Python worker go on with them."""
    return WordCodes(path)


def binary_lengths(count: int, longest: int) -> list[int]:
    """``count`` as a sum of powers of two up to ``longest``, longest first."""
    rest = count % longest
    return [longest] * (count // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def _packer(tokenizer: str, end_id: int, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = word_codes(tokenizer)
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, len(batch), 200)):
                ids, bounds = codes.encode([text or "" for text in part["text"].to_pylist()])
                rows, starts, lengths, totals, pieces = [], [], [], [], []
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    at = 0
                    for length in binary_lengths(len(own), longest):
                        rows.append(i), starts.append(at), lengths.append(length), totals.append(len(own))
                        pieces.append(own[at: at + length].tobytes())
                        at += length
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in (starts, lengths, totals)),
                     pa.array(pieces, pa.binary())], ["doc_id", "start", "length", "doc_tokens", "ids"])
    return run


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 2, longest: int = 4096) -> DataFrame:
    """Cut documents into sequences whose lengths are powers of two.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    ``end_id`` follows each document.  Returns one row per piece: ``doc_id``,
    ``start`` (ids of the document before it), ``length``, ``doc_tokens``, ``ids``
    (little-endian unsigned 32-bit), ``sequence_id`` and ``offset`` in the sequence,
    which is 0: a piece fills its sequence.  Sequence ids are unique within a result.

    Null and empty texts hold only ``end_id``; repeated rows are packed each; a null
    ``doc_id`` stays null; other columns are ignored; an empty table gives no rows.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    kind = documents.schema["doc_id"].dataType.simpleString()
    pieces = documents.select("doc_id", "text").mapInArrow(_packer(tokenizer, end_id, longest), f"doc_id {kind}, {PIECES}")
    return pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def write_by_length(pieces: DataFrame, path: str) -> None:
    """Store sequences with one folder per length, from which equal-length batches are read."""
    pieces.write.partitionBy("length").option("compression", "zstd").parquet(path)


def stored_by_length(pieces: DataFrame) -> DataFrame:
    """The same sequences, stored by length in a new shared folder and read from there."""
    path = run_dir(pieces.sparkSession, "sequences")
    write_by_length(pieces, path)
    stored = pieces.sparkSession.read.schema(pieces.schema).parquet(path).select(*pieces.columns)
    stored._stored_in = path
    return stored
