import hashlib
import random

import pytest

from matchframe.llm.periodic_runs import find_runs, periodic_runs, run_digests


def all_runs(words, min_length):
    """Every period tried at every place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(min_length, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: run[::2])


@pytest.mark.parametrize("min_length", [2, 3, 12])
def test_runs_equal_those_of_every_period_tried(min_length):
    rng = random.Random(min_length)
    for _ in range(1500):
        n = rng.randint(0, 60)
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(n)]
        if n > 3 and rng.random() < 0.5:
            period = rng.randint(1, n // 2)
            for i in range(rng.randrange(n - period) + period, n):
                words[i] = words[i - period]
        assert find_runs(words, min_length) == all_runs(words, min_length)


def test_long_repetitions():
    assert find_runs(["a"] * 30_000) == [(0, 30_000, 1)]
    assert find_runs([i % 7_000 for i in range(20_000)]) == [(0, 20_000, 7_000)]


def test_odd_documents(spark):
    text = "x " + "a b\tc " * 5 + "y"
    rows = [(1, text, 0), (1, text, 0), (2, None, 0), (3, "", 0), (4, " \n", 0), (None, "a " * 12, 0)]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs long"))
    by_id = {row["doc_id"]: row for row in found.collect()}
    assert found.count() == len(rows)
    assert by_id[1]["runs"] == [(1, 15, 3)] and by_id[1]["collapsed"] == "x a b c y"
    assert all(by_id[i]["runs"] == [] and by_id[i]["collapsed"] == "" for i in (2, 3, 4))
    assert by_id[None]["collapsed"] == "a"

    digests = {row["doc_id"]: row for row in run_digests(found).collect()}
    assert digests[1][1:6] == (1, 1, 15, 3, 5000)
    assert digests[1]["runs_sha256"] == hashlib.sha256(b"1,15,3\n").hexdigest()
    assert digests[2][2:6] == (None,) * 4 and digests[2]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
    assert periodic_runs(found.select("doc_id", "collapsed").limit(0).withColumnRenamed("collapsed", "text")).isEmpty()
