"""Quality classifier: a regularised quadratic discriminant over document statistics.

Each class is a normal distribution of a dozen transformed text statistics, with a
covariance shrunk towards its diagonal. The score compares the log densities of both
classes; their Mahalanobis distances use Cholesky factors that are worked out once.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.session import written

#: Kinds of bytes whose share of the text is a statistic.
KINDS = {
    "lower case": b"abcdefghijklmnopqrstuvwxyz",
    "upper case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:?'",
    "marks": b"#*$%&|<>!@^~=+_{}[]\\/",
    "line breaks": b"\n",
    "other letters": bytes(range(128, 256)),
}
#: The same shares in ordinary prose, and how many bytes and words of it are added to each text,
#: so that a text of a few words isn't judged by the chance make-up of these.
PROSE = np.array([0.8, 0.02, 0.0, 0.02, 0.0, 0.003, 0.02])
ADDED_BYTES, ADDED_WORDS, WORD_BYTES = 200, 40, 5.5
_SHARES = np.array([[byte in kind for kind in KINDS.values()] for byte in range(256)], dtype=float)
STATISTICS = len(KINDS) + 5


def statistics(text: str | None) -> np.ndarray:
    """The transformed statistics of one text; null counts as empty.

    Shares go through a square root and counts through a logarithm, which brings
    both nearer to a normal distribution.
    """
    data = (text or "").encode()
    words = data.split()
    kinds = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _SHARES
    shares = (kinds + ADDED_BYTES * PROSE) / (len(data) + ADDED_BYTES)
    distinct = len(set(words))
    triples = len(set(zip(words, words[1:], words[2:], strict=False)))
    lines = [line for line in data.split(b"\n") if line.strip()]
    top = Counter(words).most_common(1)[0][1] if words else 0
    copied = len(lines) - len(set(lines))
    counts = [
        np.log((sum(map(len, words)) + ADDED_WORDS * WORD_BYTES) / (len(words) + ADDED_WORDS)),
        np.log1p(distinct + ADDED_WORDS) / np.log1p(len(words) + ADDED_WORDS),
        np.sqrt(max(len(words) - 2 - triples, 0) / (len(words) + ADDED_WORDS)),
        np.sqrt(copied / (len(lines) + 5)),
        np.sqrt(top / (len(words) + ADDED_WORDS)),
    ]
    return np.concatenate([np.sqrt(shares), counts])


def document_statistics(text: Column) -> Column:
    """The statistics of ``text`` as an array of doubles."""

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    return of(text)


@dataclass
class QuadraticDiscriminant:
    """Class means, inverse Cholesky factors of the covariances, and log weights."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of class 1 for each row of ``x``."""
        logs = [
            offset - 0.5 * np.square((x - mean) @ factor.T).sum(axis=1)
            for mean, factor, offset in zip(self.means, self.factors, self.offsets, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit_discriminant(sums: dict[int, tuple[int, np.ndarray, np.ndarray]], shrinkage: float = 0.1, floor: float = 1e-3) -> QuadraticDiscriminant | None:
    """Fit from each class's count, sum and sum of products; None if a class has no rows.

    Covariances are shrunk by ``shrinkage`` towards their diagonal, to which ``floor`` is
    added, so that they can be inverted for any number of rows.
    """
    if any(sums.get(c, (0,))[0] == 0 for c in (0, 1)):
        return None
    means, factors, offsets = [], [], []
    for n, total, products in (sums[0], sums[1]):
        mean = total / n
        covariance = products / n - np.outer(mean, mean)
        diagonal = np.diag(np.maximum(np.diag(covariance), 0) + floor)
        root = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * diagonal + floor * np.eye(len(mean)))
        means.append(mean)
        factors.append(np.linalg.inv(root))
        offsets.append(np.log(n) - np.log(np.diag(root)).sum())
    return QuadraticDiscriminant(np.array(means), np.array(factors), np.array(offsets))


def class_sums(rows: DataFrame) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Count, sum and sum of products of the array ``x`` for each ``label``, over all rows."""
    pairs = [(i, j) for i in range(STATISTICS) for j in range(i + 1)]
    x = [F.col("x")[i] for i in range(STATISTICS)]
    first = F.array(*(F.sum(v) for v in x)).alias("total")
    second = F.array(*(F.sum(x[i] * x[j]) for i, j in pairs)).alias("products")
    sums = {}
    for row in rows.groupBy("label").agg(F.count("*").alias("n"), first, second).collect():
        products = np.zeros((STATISTICS, STATISTICS))
        for (i, j), value in zip(pairs, row["products"], strict=True):
            products[i, j] = products[j, i] = value
        sums[row["label"]] = (row["n"], np.array(row["total"]), products)
    return sums


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``docs``.

    ``labels`` has doc_id and quality (0 or 1; null is no label). Only documents outside
    ``held_out`` are learned from, and all of those are. Without rows of both classes
    every score is one half.
    """
    rows = written(docs.select("doc_id", held_out.alias("held_out"), document_statistics(F.col("text")).alias("x")), "statistics")
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").alias("label"))
    model = fit_discriminant(class_sums(rows.where("not held_out").join(known, "doc_id")))

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        if model is None or not len(x):
            return pd.Series([0.5] * len(x), dtype="float64")
        return pd.Series(model.score(np.stack(x.to_numpy())))

    scored = rows.select("doc_id", "held_out", score("x").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
