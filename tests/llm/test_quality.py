import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchframe.llm import quality_model, quality_rules, toxicity_model

WORDS = ["river", "stone", "the", "of", "garden", "light", "seven", "open", "morning", "and", "paper", "small"]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "."]) for _ in range(n))


def repeated_words(text):
    words, places = (text or "").split(), defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i : i + 8])].append(i)
    return len({i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)})


def test_counts_match_a_plain_count(spark):
    rng = random.Random(1)
    passage = prose(rng, 12)
    texts = [None, "", " \n ", "one", "a " * 9, "b " * 30, passage + " x " + passage, "l # 1\nl # 1\n\n\nm\nl # 1", prose(rng, 5000)]
    docs = spark.createDataFrame([(i, t, "en", 1) for i, t in enumerate(texts)], "doc_id int, text string, lang string, m int")
    labels = spark.createDataFrame([], "doc_id int, quality int")
    for r in quality_rules.assess_quality(docs, labels).collect():
        text = texts[r["doc_id"]] or ""
        lines = [x for x in text.split("\n") if x.split()]
        counts = (len(text.split()), sum(map(len, text.split())), text.count("#"), len(lines) - len(set(lines)), repeated_words(text))
        assert tuple(r[c] for c in quality_rules.BASE_COLUMNS) == counts
        failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        assert (r["base_failed"], r["kept"]) == (failed, not failed)  # without labels, no rule is certified


@pytest.mark.parametrize(("k", "n", "share"), [(0, 10, 0.1), (3, 400, 0.02), (90, 20_000, 0.01), (5, 100, 0.05)])
def test_binomial_tail_is_exact(spark, k, n, share):
    got = spark.range(1).select(quality_rules.binomial_tail(F.lit(k), F.lit(n), share)).first()[0]
    exact = math.fsum(math.comb(n, i) * share**i * (1 - share) ** (n - i) for i in range(k + 1)) if n < 1000 else None
    if k >= n * share:
        assert got == 1
    elif exact:
        assert got == pytest.approx(exact)
    else:
        assert 0 < got < 0.5


def test_cutoffs_reject_junk_and_only_where_certified(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 40), "en") for i in range(700)] + [(700 + i, prose(rng, 40), None) for i in range(20)]
    rows += [(1000 + i, prose(rng, 40).replace(" ", "### "), lang) for i, lang in enumerate(["en", None] * 10)]  # made-up junk
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality"))
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns
    found = {r["doc_id"] for r in kept.collect()}
    assert found >= set(range(720))
    # Twenty labels can't certify a limit of one in a hundred, so that stratum rejects nothing.
    assert {i for i in found if i >= 1000} == {i for i in range(1000, 1020) if i % 2}


def test_a_rule_that_rejects_good_texts_leaves_the_others_strict(spark):
    rng = random.Random(8)
    # Made-up texts: one good text in thirty has repeated lines, and the junk has a mark after every second word.
    listed = lambda: "\n".join([prose(rng, 7)] * 2 + [prose(rng, 40)])
    rows = [(i, listed() if i % 30 == 0 else prose(rng, 40)) for i in range(3000)]
    rows += [(3000 + i, prose(rng, 40).replace(" ", " #", 20)) for i in range(20)] + [(3020, "\n".join([prose(rng, 7)] * 2 + [prose(rng, 40)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit("en"))
    labels = docs.select("doc_id", (F.col("doc_id") < 3000).cast("int").alias("quality"))
    found = {r["doc_id"] for r in quality_rules.keep_good(docs, labels).collect()}
    assert found == {*range(3000), 3020}


def test_rules_go_on_after_the_failure_of_another(spark):
    # Statistics are made up: one rule rejects bad texts best but also every tenth good one.
    names = list(quality_rules.CUTOFFS)
    measures = lambda rows: spark.createDataFrame([("en", r) for r in rows], f"stratum string, m struct<{','.join(f'{c}: double' for c in names)}>")
    good = measures([(9.0 if i % 10 == 0 else 0.0, 0.0, 0.0, 0.0, 0.0) for i in range(3000)])
    bad = measures([(9.0, 0.0, 0.0, 0.0, 0.0)] * 50 + [(0.0, 0.45, 0.0, 0.0, 0.0)] * 20)
    levels = quality_rules.certified_levels(good, bad).first()["levels"]
    assert levels[0] == -1 and quality_rules.CUTOFFS[names[1]][levels[1]] < 0.45
    assert quality_rules.certified_levels(good.limit(300), bad).first()["levels"] == [-1] * 5


def labelled(spark, spoil, n=400):
    rng = random.Random(3)
    rows = [(i, spoil(rng, prose(rng, rng.randrange(30, 80))) if i % 4 == 0 else prose(rng, rng.randrange(30, 80))) for i in range(n)]
    docs = spark.createDataFrame([*rows, (n, None), (n + 1, "")], "doc_id long, text string")
    return docs, (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5) == 0


def accuracy(scored, positive):
    held = [r for r in scored.collect() if r["held_out"] and r["doc_id"] < 400]
    return np.mean([r["predicted"] == positive(r["doc_id"]) for r in held])


def test_quality_model_on_held_out_texts(spark):
    docs, held_out = labelled(spark, lambda rng, text: text.replace(" ", rng.choice(["*** ", "!! ", " | "])).upper())
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    scored = quality_model.score_quality(docs, labels, held_out)
    assert scored.count() == 402
    assert accuracy(scored, lambda i: int(i % 4 != 0)) > 0.95
    assert quality_model.score_quality(docs, labels.where("quality = 1"), held_out).select("score").distinct().collect() == [(0.5,)]


def test_toxicity_model_on_held_out_texts(spark):
    # The insults are made up for the test.
    docs, held_out = labelled(spark, lambda rng, text: text.replace(" the", f" {rng.choice(['zorgface', 'blipnose'])} the", 1) + " zorgface")
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    scored = toxicity_model.score_toxicity(docs, labels, held_out)
    assert scored.count() == 402
    assert accuracy(scored, lambda i: int(i % 4 == 0)) > 0.95
    assert toxicity_model.score_toxicity(docs, labels.limit(0), held_out).agg(F.max("score")).first()[0] == 0


def test_ngrams_of_a_long_text_do_not_depend_on_the_blocks(monkeypatch):
    text = prose(random.Random(4), 500)
    whole = np.unique(np.concatenate(list(toxicity_model.ngram_slots(text))))
    monkeypatch.setattr(toxicity_model, "BLOCK", 100)
    assert np.array_equal(whole, np.unique(np.concatenate(list(toxicity_model.ngram_slots(text)))))


def test_a_word_has_the_same_ngrams_whatever_marks_surround_it():
    slots = lambda text: np.concatenate(list(toxicity_model.ngram_slots(text)))
    assert np.array_equal(slots("Zorg,FACE!!\n| él"), slots("zorg face él"))
