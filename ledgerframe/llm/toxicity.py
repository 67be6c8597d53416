"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Most text has no label, and what is unlabelled is not clean. The classifiers minimize the
non-negative positive-unlabelled risk: the loss of unlabelled text as clean, less the share of it
that the known toxic documents predict, and never below zero. A document's features are which of
the telling words it holds; the score is the mean probability of classifiers with other words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.text import Words, binary_rows, map_texts, text_bytes

SAMPLE = 5_000  # training documents of each kind, toxic and unlabelled
TELLING = 500  # words that a classifier looks at
CLASSIFIERS = 3
STEPS = 300
BREAKS = ~np.isin(np.arange(256), [*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ'", *range(128, 256)])


def word_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct words of each text, and the texts' bounds in them; punctuation is no part of words."""
    data, bounds = text_bytes(column)
    words = Words(data, bounds, lower=True, breaks=BREAKS)
    row = np.repeat(np.arange(len(column)), words.count)
    order = np.lexsort((words.hash, row))
    value, row = words.hash[order], row[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    return value[new], np.searchsorted(row[new], np.arange(len(column) + 1))


def features(telling: np.ndarray, value: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which of the sorted ``telling`` words each text holds."""
    out = np.zeros((len(bounds) - 1, len(telling)), np.float32)
    if len(telling):
        at = np.minimum(np.searchsorted(telling, value), len(telling) - 1)
        held = np.flatnonzero(telling[at] == value)
        out[np.searchsorted(bounds, held, "right") - 1, at[held]] = 1
    return out


def choose_words(toxic: list[np.ndarray], other: list[np.ndarray], seed: int) -> np.ndarray:
    """The words whose share of toxic documents stands out most from their share of the others.

    Each classifier sees three quarters of the documents, so that their words differ.
    """
    def some(docs: list[np.ndarray]) -> list[np.ndarray]:
        return [d for i, d in enumerate(docs) if i % 4 != seed % 4] or docs

    a, b = some(toxic), some(other)
    words, count = np.unique(np.concatenate(a), return_counts=True)
    known, seen = np.unique(np.concatenate(b), return_counts=True)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    elsewhere = np.where(known[at] == words, seen[at], 0) / len(b)
    share = count / len(a)
    score = (share - elsewhere) / np.sqrt((share + elsewhere) / len(a) + 1 / len(a) ** 2)
    return np.sort(words[np.argsort(-score, kind="stable")[:TELLING]][np.sort(-score)[:TELLING] < -2.5])


def fit(toxic: np.ndarray, other: np.ndarray, prior: float) -> np.ndarray:
    """Weights (the last is the bias) that minimize the non-negative risk, by Adam."""
    toxic, other = (np.hstack([x, np.ones((len(x), 1), np.float32)]) for x in (toxic, other))
    weights = np.zeros(toxic.shape[1], np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        p, u = (1 / (1 + np.exp(-(x @ weights))) for x in (toxic, other))
        # Gradients of the logistic losses: toxic as toxic, toxic as clean, unlabelled as clean.
        right, wrong, clean = toxic.T @ (p - 1) / len(p), toxic.T @ p / len(p), other.T @ u / len(u)
        rest = np.mean(np.logaddexp(0, other @ weights)) - prior * np.mean(np.logaddexp(0, toxic @ weights))
        gradient = prior * right + clean - prior * wrong if rest >= 0 else prior * wrong - clean
        gradient = gradient + 1e-4 * np.append(weights[:-1], 0)
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        weights = weights - 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights


def training_sets(docs: DataFrame, marked: DataFrame, n: int, id_column: str, text: str) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Word sets of about ``n`` toxic and ``n`` unlabelled documents, chosen by a hash of their id."""
    ids = docs.select(id_column).join(marked.where("toxic = 1"), id_column, "left").select(id_column, F.coalesce("toxic", F.lit(0)).alias("toxic"))
    total = {r["toxic"]: r["count"] for r in ids.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, n / max(1, total.get(1, 0))).otherwise(n / max(1, total.get(0, 0)))
    chosen = ids.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < 1_000_000 * share).distinct()

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        value, bounds = word_sets(batch[text])
        return pa.RecordBatch.from_arrays([batch["toxic"], binary_rows(value, bounds)], ["toxic", "words"])

    texts = docs.join(F.broadcast(chosen), id_column).select("toxic", text)  # about 2 n ids
    rows = map_texts(texts, text, each, "toxic int, words binary").collect()
    return tuple([np.frombuffer(r["words"], np.uint64) for r in rows if r["toxic"] == kind] for kind in (1, 0))


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, id_column: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> DataFrame:
    """doc_id, held_out and a score from 0 to 1 for every document; texts without words get a score too.

    ``labels`` has ``toxic`` (0, 1 or null) per id. Documents for which ``held_out`` holds are
    scored but never learned from. At most about ``sample`` toxic and as many unlabelled
    documents train the classifiers. Without toxic documents every score is 0.
    """
    known = labels.select(F.col(id_column), "toxic").dropna().groupBy(id_column).agg(F.max("toxic").cast("int").alias("toxic"))
    marked = known.where(~held_out)
    prior = marked.agg(F.avg("toxic")).first()[0] or 0.0
    toxic, other = training_sets(docs.select(id_column, text).where(~held_out), marked, sample, id_column, text)
    models = []
    if toxic and other and 0 < prior < 1:
        for seed in range(CLASSIFIERS):
            telling = choose_words(toxic, other, seed)
            x, y = (features(telling, np.concatenate(s), np.cumsum([0, *map(len, s)])) for s in (toxic, other))
            models.append((telling, fit(x, y, prior)))

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        value, bounds = word_sets(batch[text])
        logits = [features(telling, value, bounds) @ w[:-1] + w[-1] for telling, w in models]
        score = np.mean([1 / (1 + np.exp(-x.astype(float))) for x in logits], axis=0) if models else np.zeros(batch.num_rows)
        return pa.RecordBatch.from_arrays([batch[id_column], batch["held_out"], pa.array(score)], ["doc_id", "held_out", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return map_texts(docs.select(id_column, held_out.alias("held_out"), text), text, each, f"doc_id {kind}, held_out boolean, score double")
