"""Toxicity scores by multiple-instance learning.

Only whole documents are labelled.  Each sentence gets a probability from its words
and their first letters, and a document is toxic unless all of its sentences are
clean (noisy-or).  Training this against the documents' labels teaches the model
which sentences are to blame, and these are returned with the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.llm.rolling import byte_items, mix, running_sum, stretch_hash, text_groups
from linepulse.llm.sampling import sample_per_label

BUCKETS = 2**18
#: Besides whole words, their beginnings of so many bytes, which stand for word stems.
STEMS = (4, 5, 6)
#: A feature counts if it stands in so many toxic texts, and its chi-square is so high.
LEAST_TEXTS, LEAST_CHI = 3, 15
_LETTER = np.array([chr(i).isalnum() or i > 127 for i in range(256)])
_STOP = np.isin(np.arange(256), list(b".!?\n"))
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def sentence_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of a group of texts, in their sentences that hold a word.

    Returns the features' buckets, each feature's sentence, each sentence's text, and
    where the sentences start in ``data``.  Letters A to Z count as lower case.
    """
    begins = np.ones(len(data) + 1, bool)
    begins[1:] = _STOP[data]
    begins[bounds] = True
    letter = np.append(_LETTER[data], False)
    before = np.append(False, letter[:-1])
    first = np.flatnonzero(letter & (begins | ~before))
    last = np.flatnonzero(letter[:-1] & (begins[1:] | ~letter[1:])) + 1
    place = np.cumsum(begins)[first]
    new = np.diff(place, prepend=-1) > 0
    sentence = np.cumsum(new) - 1
    starts = np.flatnonzero(begins)[place[new] - 1]
    total = running_sum(byte_items(_LOWER[data]))
    hashes = [stretch_hash(total, first, last)] + [
        stretch_hash(total, first, np.minimum(first + size, last)) + np.uint64(size) for size in STEMS]
    return ((mix(np.concatenate(hashes)) % np.uint64(BUCKETS)).astype(np.int32), np.tile(sentence, len(hashes)),
            np.searchsorted(bounds, starts, "right") - 1, starts)


def telling(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Which features stand in clearly more toxic texts than their frequency explains (chi-square)."""
    count, bad = len(toxic), toxic.sum()
    held, found = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for rows, data, bounds in text_groups(texts):
        feature, sentence, text, _ = sentence_features(data, bounds)
        pairs = np.unique(feature.astype(np.int64) * count + text[sentence] + rows.start)
        held += np.bincount(pairs // count, minlength=BUCKETS)
        found += np.bincount(pairs[toxic[pairs % count] > 0] // count, minlength=BUCKETS)
    expected = held * bad / count
    spread = np.maximum(expected * (1 - held / count) * (1 - bad / count), 1e-9)
    return (found >= LEAST_TEXTS) & (found > expected) & (np.maximum(found - expected - 0.5, 0) ** 2 > LEAST_CHI * spread)


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = 60, step: float = 0.3, shrink: float = 1e-3) -> np.ndarray:
    """Feature weights, the last one for every sentence, by gradient steps on the noisy-or likelihood.

    Both labels weigh the same in total.  With one label only, every text gets it.
    """
    weights = np.zeros(BUCKETS + 1)
    weights[-1] = -4
    if not len(toxic) or toxic.min() == toxic.max():
        weights[-1] = 5 if len(toxic) and toxic.min() else -20
        return weights
    kept = telling(texts, toxic)
    features, sentences, owners, count = [], [], [], 0
    for rows, data, bounds in text_groups(texts):
        feature, sentence, text, _ = sentence_features(data, bounds)
        used = kept[feature]
        features.append(feature[used]), sentences.append(sentence[used] + count), owners.append(text + rows.start)
        count += len(text)
    feature, sentence, owner = (np.concatenate(x) for x in (features, sentences, owners))
    share = np.where(toxic > 0, 1 / toxic.sum(), 1 / (1 - toxic).sum())
    slope, scale = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for turn in range(1, rounds + 1):
        score = np.bincount(sentence, weights[feature], count) + weights[-1]
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        clean = np.exp(-np.bincount(owner, np.logaddexp(0, score), len(toxic)))
        pull = (share * np.where(toxic > 0, -clean / np.maximum(1 - clean, 1e-6), 1))[owner] * chance
        gradient = np.append(np.bincount(feature, pull[sentence], BUCKETS) + shrink * weights[:-1], pull.sum())
        slope, scale = 0.9 * slope + 0.1 * gradient, 0.99 * scale + 0.01 * gradient**2
        weights -= step * slope / (1 - 0.9**turn) / (np.sqrt(scale / (1 - 0.99**turn)) + 1e-4)
    return weights


def _scorer(weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = weights.value
        for batch in batches:
            for rows, data, bounds in text_groups(batch["text"]):
                feature, sentence, text, starts = sentence_features(data, bounds)
                score = np.bincount(sentence, learned[feature], len(text)) + learned[-1]
                clean = np.bincount(text, np.logaddexp(0, score), len(bounds) - 1)
                blamed = [[] for _ in clean]
                for i in np.flatnonzero(score >= 0):
                    end = min(starts[i + 1] if i + 1 < len(starts) else len(data), bounds[text[i] + 1])
                    blamed[text[i]].append(data[starts[i]: end].tobytes().decode().strip())
                yield pa.RecordBatch.from_arrays(
                    [*(column[rows] for column in batch.columns), pa.array(-np.expm1(-clean)), pa.array(blamed, pa.list_(pa.string()))],
                    [*batch.schema.names, "toxicity", "offending"])
    return run


def labelled_examples(documents: DataFrame, labels: DataFrame, per_label: int = 3000) -> DataFrame:
    """The texts of about ``per_label`` documents of each label, to fit a model on.

    ``labels`` has ``doc_id`` and ``toxic``.  Labels are picked before they meet the texts,
    so their number is bounded and no text has to move for the join.  Null ids and
    labels are left out.
    """
    known = labels.select("doc_id", "toxic").where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    return documents.select("doc_id", "text").join(F.broadcast(sample_per_label(known, "toxic", per_label)), "doc_id")


def score_toxicity(documents: DataFrame, examples: DataFrame, per_label: int = 3000) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``offending``, the sentences to blame, to documents.

    ``examples`` has the ``text`` and ``toxic`` (0 or 1) of labelled documents; about
    ``per_label`` of each label are gathered to fit the model.  Sentences end at a full
    stop, exclamation or question mark, or line feed.

    Texts that are null, empty or without a letter or digit score 0.  Examples with a
    null are left out; without any example every text scores near 0.  Repeated rows
    are scored each; an empty table gives no rows; columns named like the new ones
    are replaced.
    """
    known = sample_per_label(examples.select("text", F.col("toxic").cast("int")).where(
        "text IS NOT NULL AND toxic IS NOT NULL"), "toxic", per_label).toArrow()
    weights = fit(known["text"].combine_chunks(), known["toxic"].to_numpy().astype(np.int64))
    own = documents.drop("toxicity", "offending")
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in own.schema)
    shared = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    return own.mapInArrow(_scorer(shared), f"{schema}, toxicity double, offending array<string>")
