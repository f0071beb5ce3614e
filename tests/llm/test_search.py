import random

import pytest
from pyspark.sql import functions as F

from matchframe.llm import exact_search, queries, spelling_variants


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def grouped(counts):
    """Each word compared with every other one."""
    near = {word: [other for other in counts if one_letter_apart(word, other)] for word in counts}
    form = {}
    for word in counts:
        best = min(near[word], key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("limits", [{}, {"HOME": 7, "GUESTS": 40, "TILE": 16}])
def test_variants_equal_those_of_all_pairs_compared(spark, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(spelling_variants, name, limit)
    rng = random.Random(1)
    words = {"".join(rng.choice("abeéß") for _ in range(rng.randint(1, 6))) for _ in range(600)}
    words |= {"b" * 1030, "b" * 1029 + "a", "b" * 1029}
    counts = {word: rng.choice([1, 2, 3, 5, 9, 20, 50]) for word in words}
    rows = [*counts.items(), (None, 4)]
    found = spelling_variants.spelling_variants(spark.createDataFrame(rows, "word string, n long"))
    assert {tuple(row) for row in found.collect()} == grouped(counts)
    assert found.count() == len(counts)


def test_counts_words_of_whole_texts(spark):
    long = "Été " * 50_000
    docs = spark.createDataFrame([(1, "Add ADD-add ÉTÉ"), (2, None), (3, ""), (3, long), (3, long)], "doc_id long, text string")
    found = {row["word"]: row["n"] for row in spelling_variants.word_counts(docs).collect()}
    assert found == {"add": 3, "ÉtÉ": 1, "Été": 100_000}  # only A-Z are lower-cased
    assert spelling_variants.word_counts(docs, min_length=4).isEmpty()
    assert spelling_variants.spelling_variants(spelling_variants.word_counts(docs.limit(0))).isEmpty()


def nearest(rows, k):
    """Every query compared with every other row."""
    usable = [(name, vector) for name, vector in rows if vector is not None and None not in vector]
    for place, (query, vector) in enumerate(usable):
        if query is not None and query % 50 == 0:
            others = [
                (-sum(a * b for a, b in zip(vector, other, strict=False)), name is None, name or 0, name)
                for at, (name, other) in enumerate(usable)
                if at != place
            ]
            for rank, (score, _, _, name) in enumerate(sorted(others, key=lambda other: other[:3])[:k], 1):
                yield query, rank, name, -score


@pytest.mark.parametrize("limits", [{}, {"FIRST_LOOK": 8, "CANDIDATES": 100, "QUERIES": 5}])
def test_nearest_vectors_equal_those_of_all_compared(spark, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(exact_search, name, limit)
    rng = random.Random(2)
    rows = [(i, [rng.randint(-40, 40) for _ in range(6)]) for i in range(700)]
    rows[100:400] = [(i, rows[7][1]) for i in range(100, 400)]  # many ties
    rows += [(50, [3] * 6), (None, [9] * 6), (701, None), (702, [1, None]), (750, [40, 40])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = exact_search.nearest_by_product(vectors, F.col("vec_id") % 50 == 0, k=5)
    assert sorted(map(tuple, found.collect())) == sorted(nearest(rows, 5))
    assert exact_search.nearest_by_product(vectors.limit(0), F.lit(True)).isEmpty()


def test_stored_vectors_are_scored_in_steps(spark, scratch):
    rows = [(0, [0.5, -0.001]), (1, [1.0, 0.0]), (2, [float("nan"), 1.0]), (3, [float("inf"), 1.0]), (4, None), (5, [0.25, None])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    assert [tuple(row) for row in queries.nearest_vectors(spark, scratch).collect()] == [(0, 1, 1, 128 * 256)]
