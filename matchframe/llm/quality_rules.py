"""Quality rules whose cutoffs keep false rejections within a guaranteed limit.

Every rule rejects documents whose statistic lies above a cutoff. Cutoffs are not
set by hand: documents labelled good are held out, and for each stratum cutoffs are
used only if an exact binomial bound shows that together they reject at most the allowed
share of good documents. Each rule has a level of strictness of its own; documents
labelled bad, which have no part in the bound, say which rule to tighten next.
"""

from __future__ import annotations

from functools import reduce
from math import comb

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.rows import NOT_SPACES, SPACES, let, located, without
from matchframe.session import written

#: The cutoffs of each rule at every level of strictness, from the most lenient one on.
CUTOFFS = {
    "symbols_per_word": [2.5, 2.0, 1.5, 1.0, 0.8, 0.6, 0.4, 0.2],
    "capitals_per_char": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2],
    "chars_per_word": [40.0, 30.0, 25.0, 20.0, 17.0, 14.0, 12.0, 10.0],
    "duplicate_line_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2],
    "repeated_word_share": [0.29, 0.28, 0.26, 0.24, 0.22, 0.2, 0.15, 0.1],
}
LEVELS = 8
WINDOW = 8
BASE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(words: Column) -> Column:
    """Number of words inside windows of eight words that occur twice or more."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)))
    windows = let(hashes, lambda h: F.transform(starts, lambda i: F.xxhash64(F.slice(h, i, WINDOW))))

    def covered(found: Column) -> Column:
        places = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

        def repeated(ordered: Column) -> Column:
            def twin(one: Column, i: Column) -> Column:
                before, after = F.get(ordered, i - 1)["hash"], F.get(ordered, i + 1)["hash"]
                return F.when(one["hash"].eqNullSafe(before) | one["hash"].eqNullSafe(after), one["at"])

            return F.array_sort(F.filter(F.transform(ordered, twin), lambda at: at.isNotNull()))

        def widths(at: Column) -> Column:
            steps = F.transform(at, lambda a, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - a, F.lit(WINDOW))))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        return let(let(places, repeated), widths)

    unique = lambda w: F.size(F.array_distinct(w)) == F.size(w)
    return F.coalesce(let(windows, lambda w: F.when(unique(w), F.lit(0)).otherwise(covered(w))), F.lit(0))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` (row struct with ``text``, any more) with the struct ``m`` of counts and rule statistics.

    Counts are those of the whole text; null has none. ``base_failed`` marks texts of
    fewer than 20 words or with over 30 % of the words in repeated windows.
    """
    text = F.coalesce("row.text", F.lit(""))
    words = F.array_remove(F.split(text, f"{SPACES}+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACES))
    counts = docs.withColumn(
        "c",
        F.struct(
            let(words, lambda w: F.struct(F.size(w).alias("words"), F.length(F.array_join(w, "")).alias("chars"), _repeated_words(w).alias("repeats"))).alias("w"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).alias("symbols"),
            F.length(F.regexp_replace(text, r"[^A-Z]+", "")).alias("capitals"),
            let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))).alias("l"),
        ),
    )
    n, chars = F.greatest("c.w.words", F.lit(1)), F.greatest("c.w.chars", F.lit(1))
    repeats, copies = F.col("c.w.repeats"), F.col("c.l.all") - F.col("c.l.distinct")
    return counts.withColumn(
        "m",
        F.struct(
            F.col("c.w.words").cast("long").alias("n_words"),
            F.col("c.w.chars").cast("long").alias("word_chars"),
            F.col("c.symbols").cast("long").alias("n_symbols"),
            copies.cast("long").alias("n_dup_lines"),
            repeats.cast("long").alias("n_repeat_words"),
            ((F.col("c.w.words") < 20) | (100 * repeats.cast("long") > 30 * F.col("c.w.words").cast("long"))).alias("base_failed"),
            (F.col("c.symbols") / n).alias("symbols_per_word"),
            (F.col("c.capitals") / chars).alias("capitals_per_char"),
            (F.col("c.w.chars") / n).alias("chars_per_word"),
            (copies / F.greatest("c.l.all", F.lit(1))).alias("duplicate_line_share"),
            (repeats / n).alias("repeated_word_share"),
        ),
    ).drop("c")


def binomial_tail(k: Column, n: Column, share: float) -> Column:
    """The exact chance of at most ``k`` successes in ``n`` trials of chance ``share``.

    Summed in logarithms term by term, as ``share ** k`` underflows for large ``n``.
    From the mean on, where no bound can hold, it is given as one.
    """
    log_odds = F.lit(share / (1 - share))
    first = n * F.log1p(F.lit(-share))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i * log_odds)
        high, low = F.greatest(acc["total"], term), F.least(acc["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.filter(F.sequence(F.lit(0).cast("long"), k.cast("long")), lambda i: i > 0)
    start = F.struct(first.alias("term"), first.alias("total"))
    return F.when(k >= n * share, 1.0).otherwise(F.exp(F.aggregate(steps, start, add, lambda acc: acc["total"])))


def first_levels() -> Column:
    """For each rule, the most lenient level at which it rejects what ``m`` describes, or ``LEVELS`` if none does."""
    first = lambda rule, cutoffs: F.coalesce(*(F.when(F.col(f"m.{rule}") > cutoff, i) for i, cutoff in enumerate(cutoffs)), F.lit(LEVELS))
    return F.array(*(first(rule, cutoffs) for rule, cutoffs in CUTOFFS.items()))


def tightening_steps(bad: list[tuple[list[int], int]]) -> tuple[list[tuple[int, int]], list[int]]:
    """The order in which to tighten the rules, as (rule, level), and the last level of each rule that bad texts call for.

    ``bad`` has the ``first_levels`` of known bad documents and how many have them. Next
    comes always the rule that rejects most further ones for each level it is tightened.
    Levels that reject no more of them follow at the end, the lenient ones of all rules first.
    """
    rules = len(CUTOFFS)
    first = np.array([levels for levels, _ in bad], dtype=int).reshape(-1, rules)
    n = np.array([n for _, n in bad], dtype=int)
    reached, steps = [-1] * rules, []
    while len(n):
        gains = [
            (n[first[:, rule] <= level].sum() / (level - reached[rule]), -level, -rule)
            for rule in range(rules)
            for level in range(reached[rule] + 1, LEVELS)
        ]
        gain, level, rule = max(gains, default=(0, 0, 0))
        if not gain:
            break
        steps += [(-rule, i) for i in range(reached[-rule] + 1, 1 - level)]
        reached[-rule] = -level
        left = first[:, -rule] > -level
        first, n = first[left], n[left]
    return steps + [(rule, level) for level in range(LEVELS) for rule in range(rules) if level > reached[rule]], reached


def certified_levels(holdout: DataFrame, bad: DataFrame, false_rejections: float = 0.01, doubt: float = 0.05) -> DataFrame:
    """For each ``stratum`` of good documents (stratum, m): ``levels``, the strictest certified level of each rule.

    Levels are certified if the exact binomial bound shows, from how many of the
    stratum's good documents they reject together, that they reject at most the share
    ``false_rejections`` of all. ``doubt`` is the chance that any bound fails; it is
    divided among the strata. Within one, the rules are tightened step by step, in an
    order that only the documents ``bad`` (m) decide. Up to the first failure that needs
    no further correction. A rule that fails stays at its last level and the others go
    on: a tenth of the doubt is kept for this and divided among all the series of tests that
    failures can lead to. A rule that is off, as all are with too few labels, has level -1.

    Levels that reject good documents but no more of the bad ones are given up at the end.
    """
    rules = len(CUTOFFS)
    known = bad.groupBy(first_levels().alias("first")).count().collect()  # at most (LEVELS + 1) ** rules rows
    steps, called_for = tightening_steps([(r["first"], r["count"]) for r in known])
    rule_of, level_of = (F.array(*map(F.lit, part)) for part in zip(*steps, strict=True))
    at_step = [F.array(*(F.lit(steps.index((rule, level))) for level in range(LEVELS))) for rule in range(rules)]

    groups = written(holdout.groupBy("stratum", first_levels().alias("first")).agg(F.count("*").alias("n")), "groups")
    spare = [F.min(F.when(F.col("first")[rule] > called_for[rule], F.col("first")[rule])) - 1 for rule in range(rules)]
    strata = groups.groupBy("stratum").agg(F.sum("n").alias("total"), F.array(*spare).alias("harmless"))
    start = F.array(*[F.lit(LEVELS - 1)] * rules)
    strata = written(strata.select("*", start.alias("levels"), F.lit(-1).alias("tested")), "strata")
    count = max(1, strata.count())

    for failures in range(rules):
        series = comb(rules, failures) * LEVELS**failures
        allowed = doubt / count * (0.1 / (rules - 1) / series if failures else 0.9)
        rejected_at = F.least(
            *(F.when(F.col("first")[rule] <= F.col("levels")[rule], F.get(at_step[rule], F.col("first")[rule])) for rule in range(rules))
        )
        of = strata.select(F.col("stratum").alias("of"), "levels")
        placed = groups.join(of, F.col("stratum").eqNullSafe(F.col("of"))).select("of", "n", rejected_at.alias("step"))
        sums = F.array(*(F.sum(F.when(F.col("step") <= i, F.col("n")).otherwise(0)) for i in range(len(steps))))
        tests = strata.join(placed.groupBy("of").agg(sums.alias("rejections")), F.col("stratum").eqNullSafe(F.col("of")))

        def fails(i: Column) -> Column:
            open_ = (i > F.col("tested")) & (F.get(level_of, i) <= F.get("levels", F.get(rule_of, i)))
            return open_ & (binomial_tail(F.get("rejections", i), F.col("total"), false_rejections) > allowed)

        failed = F.get(F.filter(F.sequence(F.lit(0), F.lit(len(steps) - 1)), fails), F.lit(0))
        tests = tests.select("stratum", "total", "harmless", "levels", failed.alias("failed"))
        kept = F.transform("levels", lambda level, rule: F.when(rule == F.get(rule_of, F.col("failed")), F.get(level_of, F.col("failed")) - 1).otherwise(level))
        strata = written(tests.select("stratum", "total", "harmless", kept.alias("levels"), F.coalesce("failed", F.lit(len(steps))).alias("tested")), "strata")
        if strata.where(F.col("tested") < len(steps)).isEmpty():
            break
    return strata.select("stratum", F.zip_with("levels", "harmless", lambda level, most: F.least(level, most)).alias("levels"))


def learned_levels(measures: DataFrame, labels: DataFrame, **limits: float) -> DataFrame:
    """Levels from ``measures`` (doc_id, stratum, m) of documents that ``labels`` call good or bad.

    Documents that fail the base rule are left out, as no cutoff decides on them. A
    document with several labels is good only if all say so; null labels say nothing.
    """
    quality = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    judged_by = lambda which: measures.where("not m.base_failed").join(quality.where(which), "doc_id", "left_semi")
    return certified_levels(judged_by("quality = 1"), judged_by("quality < 1"), **limits)


def judged(measures: DataFrame, levels: DataFrame) -> DataFrame:
    """``measures`` (stratum, m, any more) with ``kept``; strata without levels keep all that pass the base rule."""
    cutoff = lambda rule, cutoffs: F.get(F.array(*map(F.lit, cutoffs)), F.get("levels", F.lit(rule)))
    over = (F.coalesce(F.col(f"m.{name}") > cutoff(i, cutoffs), F.lit(False)) for i, (name, cutoffs) in enumerate(CUTOFFS.items()))
    joined = measures.join(levels.withColumnRenamed("stratum", "of"), F.col("stratum").eqNullSafe(F.col("of")), "left")
    return joined.withColumn("kept", ~(F.col("m.base_failed") | reduce(Column.__or__, over))).drop("of", "levels")


def assess_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **limits: float) -> DataFrame:
    """doc_id, the counts, base_failed and kept for every row of ``docs``.

    Cutoffs are certified for each value of the column ``stratum``, null included.
    """
    row = F.struct("doc_id", "text").alias("row")
    measures = measured(docs.select(row, F.col(stratum).alias("stratum"))).select("row.doc_id", "stratum", "m")
    measures = written(measures, "measures")
    result = judged(measures, learned_levels(measures, labels, **limits))
    return result.select("doc_id", "m.*", "kept")


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **limits: float) -> DataFrame:
    """The rows of ``docs`` that the rules keep, columns unchanged. Texts are measured once."""
    rows = located(docs)
    measures = measured(rows.withColumn("stratum", F.col("row")[stratum]))
    measures = written(measures.select("row.doc_id", "stratum", "file", "position", "m"), "measures")
    dropped = judged(measures, learned_levels(measures, labels, **limits)).where("not kept")
    return without(rows, written(dropped.select("file", "position"), "dropped"))
