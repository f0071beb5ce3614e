"""Toxicity classifier: a linear model on character n-grams scaled by naive Bayes ratios.

A feature is the presence of an n-gram, and its value is the logarithm of how much
more often toxic texts have it than others. Those ratios are counted with Spark over the
training texts; a logistic regression on the most telling n-grams does the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.session import written

#: Lengths of the n-grams in bytes, and the number of hash slots that they share.
LENGTHS = (4, 5, 6)
SLOTS = 1 << 20
#: What each byte of a text becomes: A-Z is lower-cased, and ASCII marks and white space are spaces.
LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Bytes of a long text that are handled at a time.
BLOCK = 1 << 20


def ngram_slots(text: str | None) -> Iterator[np.ndarray]:
    """The hash slots of all n-grams of the text, in blocks, repeats included.

    A-Z is lower-cased, and every word has one space before and after it, whatever marks
    stand there, so that a word looks the same in each place.
    """
    words = (text or "").encode().translate(LETTERS).split()
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    for start in range(0, len(data), BLOCK):
        block = data[start : start + BLOCK + max(LENGTHS) - 1].astype(np.uint64)
        value = np.zeros(len(block), dtype=np.uint64)
        for n in range(1, max(LENGTHS) + 1):
            if len(block) < n:
                break
            value = (value[: len(block) - n + 1] << np.uint64(8)) | block[n - 1 :]
            if n in LENGTHS:
                mixed = (value ^ np.uint64(n << 56)) * np.uint64(0x9E3779B97F4A7C15)
                yield (mixed >> np.uint64(44)).astype(np.int64)


def present(text: str | None, number: np.ndarray) -> np.ndarray:
    """The distinct positive numbers that ``number`` gives to the text's n-grams."""
    found = [x[x > 0] for x in (number[slots] for slots in ngram_slots(text))]
    return np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=number.dtype)


@dataclass
class ToxicityModel:
    """A weight for each chosen n-gram, numbered from 1 by ``number``, and the bias in front."""

    number: np.ndarray
    weights: np.ndarray

    def score(self, text: str | None) -> float:
        total = self.weights[0] + self.weights[present(text, self.number)].sum()
        return float(1 / (1 + np.exp(-np.clip(total, -700, 700))))


def fit_logistic(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, penalty: float = 10.0, steps: int = 200) -> np.ndarray:
    """Weights of a logistic regression on the features that each row has, each worth its ratio.

    Minimises the summed loss plus ``penalty`` times the squared weights by accelerated
    gradient steps. Returns the bias and then each feature's weight times its ratio.
    """
    features = np.concatenate([*rows, np.zeros(0, dtype=np.int64)]).astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    value = np.concatenate([[1.0], ratios])
    # Toxic texts are rare; both classes count alike.
    importance = np.where(labels == 1, len(labels) / labels.sum() / 2, len(labels) / (1 - labels).sum() / 2)
    # A step for each feature that no curvature of the loss can exceed.
    reach = importance * (np.bincount(owner, weights=np.abs(value[features]), minlength=len(rows)) + 1)
    bound = np.abs(value) * np.bincount(features, weights=reach[owner], minlength=len(value)) / 4 + penalty
    bound[0] = reach.sum() / 4
    weights = ahead = np.zeros(len(value))
    for step in range(steps):
        scores = ahead[0] + np.bincount(owner, weights=(ahead * value)[features], minlength=len(rows))
        error = importance * (1 / (1 + np.exp(-np.clip(scores, -700, 700))) - labels)
        slope = value * np.bincount(features, weights=error[owner], minlength=len(value)) + penalty * ahead
        slope[0] = error.sum()
        before, weights = weights, ahead - slope / bound
        ahead = weights + step / (step + 3) * (weights - before)
    return weights * value


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, features: int = 2048) -> ToxicityModel | None:
    """Fit on at most ``max_rows`` rows of ``docs`` with a label in ``labels`` (doc_id, label).

    With more labels than that, those with the lowest hashes of doc_id are used. The model
    is None if the rows are all of one class. What reaches the driver are the ``features``
    n-grams whose presence differs most between the classes and, for each row, which of
    these it has.
    """
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # At most ``max_rows`` pairs of numbers, a few hundred kilobytes.
    rows = written(docs.join(F.broadcast(chosen), "doc_id").select("text", "label"), "training")
    total = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(total) < 2:
        return None

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every = np.arange(1, SLOTS + 1, dtype=np.int32)
        seen = np.zeros((2, SLOTS), dtype=np.int32)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                seen[label, present(text, every) - 1] += 1
        slots = np.flatnonzero(seen.any(axis=0))
        yield pd.DataFrame({"slot": slots, "clean": seen[0, slots], "toxic": seen[1, slots]})

    counted = rows.mapInPandas(count, "slot int, clean long, toxic long")
    counted = counted.groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    clean, toxic = (F.col("clean") + 1) / (total[0] + 2), (F.col("toxic") + 1) / (total[1] + 2)
    spread = clean * (1 - clean) / total[0] + toxic * (1 - toxic) / total[1]
    telling = counted.select("slot", F.log(toxic / clean).alias("ratio"), (F.abs(toxic - clean) / F.sqrt(spread)).alias("gap"))
    best = telling.orderBy(F.desc("gap"), "slot").limit(features).collect()
    number = np.zeros(SLOTS, dtype=np.int32)
    number[[r["slot"] for r in best]] = np.arange(1, len(best) + 1)
    numbers = docs.sparkSession.sparkContext.broadcast(number)

    @F.pandas_udf("array<int>")
    def having(texts: pd.Series) -> pd.Series:
        return pd.Series([present(t, numbers.value) for t in texts])

    table = rows.select("label", having("text").alias("has")).toPandas()
    weights = fit_logistic(list(table["has"]), table["label"].to_numpy(dtype=float), np.array([r["ratio"] for r in best]))
    return ToxicityModel(number, weights)


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.5, **limits: int) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``docs``.

    ``labels`` has doc_id and toxic (0 or 1; null is no label). Documents ``held_out`` are
    never learned from. A null text counts as empty. Without training rows of both classes
    every score is zero.
    """
    known = labels.where("toxic in (0, 1)").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    model = docs.sparkSession.sparkContext.broadcast(train(docs.select("doc_id", "text"), known, **limits))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.value.score(t) if model.value else 0.0 for t in texts], dtype="float64")

    scored = docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
