"""Language identification by multinomial naive Bayes over hashed character n-grams.

Each task counts the n-grams of its sample texts; Spark adds the counts up, and the
matrix of log probabilities, of fixed size per language, goes to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.llm.rolling import mix
from linepulse.llm.sampling import sample_per_label

BUCKETS = 2**15
GRAMS = (1, 2, 3)
UNKNOWN = "und"
#: Characters handled at a time.
GROUP = 1_000_000


def text_grams(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of texts: the first one's number, all n-grams' buckets, and the texts' bounds in them.

    Texts are read in lower case; everything but letters counts as one space.  A text
    without a letter has no n-gram.  A long text comes in parts, one group each.
    """
    first, parts, size = 0, [], 0

    def grams(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32).astype(np.uint64)
        bounds = np.cumsum([0, *map(len, parts)])
        width = len(GRAMS)
        padded = np.append(codes, np.full(max(GRAMS), 32, np.uint64))
        out, key = np.empty((len(codes), width), np.int32), np.zeros(len(codes), np.uint64)
        for i, n in enumerate(GRAMS):
            key = (key << np.uint64(21)) | padded[n - 1: n - 1 + len(codes)]
            out[:, i] = mix(key + np.uint64(n)) % np.uint64(BUCKETS)
        return out.ravel(), bounds * width

    for number, text in enumerate(texts):
        plain = letters_only(text)
        for start in range(0, max(1, len(plain)), GROUP):
            part = plain[start: start + GROUP]
            if parts and (size + len(part) > GROUP or start):
                yield first, *grams(parts)
                parts, size = [], 0
            if not parts:
                first = number
            parts.append(part)
            size += len(part)
    if parts:
        yield first, *grams(parts)


_OTHER = {i: " " for i in range(128) if not chr(i).isalpha()}


def letters_only(text: str | None) -> str:
    """The text's words in lower case between single spaces, or nothing if it has no letter."""
    plain = " ".join((text or "").lower().translate(_OTHER).split())
    return f" {plain} " if any(map(str.isalpha, plain)) else ""


def _counter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        texts, labels = batch["text"].to_pylist(), batch["lang"].to_pylist()
        for first, grams, bounds in text_grams(texts):
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                own = counts.setdefault(labels[first + i], np.zeros(BUCKETS, np.int64))
                own += np.bincount(grams[a:b], minlength=BUCKETS)
    for label, own in counts.items():
        seen = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([label] * len(seen), pa.string()), pa.array(seen.astype(np.int32)),
                                          pa.array(own[seen])], ["lang", "bucket", "count"])


def _predictor(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, chances = model.value
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                total, seen = np.zeros((len(part), len(languages))), np.zeros(len(part), bool)
                for first, grams, bounds in text_grams(part["text"].to_pylist()):
                    filled = np.flatnonzero(np.diff(bounds))
                    for j in range(len(languages) if len(filled) else 0):
                        total[first + filled, j] += np.add.reduceat(chances[j][grams], bounds[filled], dtype=np.float64)
                    seen[first + filled] = True
                share = np.exp(total - total.max(1, keepdims=True)) if languages else np.ones((len(part), 1))
                best = share.argmax(1)
                score = np.where(seen, share.max(1) / share.sum(1), 0.0) if languages else np.zeros(len(part))
                names = [languages[i] if known and languages else UNKNOWN for i, known in zip(best, seen)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(score)],
                                                 [*part.schema.names, "lang_pred", "lang_score"])
    return run


def identify_language(documents: DataFrame, examples: DataFrame, per_label: int = 1500) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, its posterior probability, to documents.

    ``examples`` has ``text`` and ``lang``; about ``per_label`` texts of each language are
    counted.  All languages are taken as equally frequent.

    Texts that are null, empty or without a letter get ``und`` and score 0, and so do
    all texts if there is no example.  Ties go to the language first in order.
    Examples with a null are left out; repeated rows are scored each; an empty table
    gives no rows; columns named like the new ones are replaced.
    """
    known = sample_per_label(examples.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL"), "lang", per_label)
    counted = (known.mapInArrow(_counter, "lang string, bucket int, count long")
               .groupBy("lang", "bucket").agg(F.sum("count").alias("count")).toPandas())
    languages = sorted(counted["lang"].unique())
    chances = np.ones((len(languages), BUCKETS))
    np.add.at(chances, (np.searchsorted(languages, counted["lang"]) if languages else np.zeros(0, int),
                        counted["bucket"].to_numpy(int)), counted["count"].to_numpy(float))
    chances = np.log(chances / chances.sum(1, keepdims=True)).astype(np.float32)
    own = documents.drop("lang_pred", "lang_score")
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in own.schema)
    shared = documents.sparkSession.sparkContext.broadcast((languages, chances))
    return own.mapInArrow(_predictor(shared), f"{schema}, lang_pred string, lang_score double")
