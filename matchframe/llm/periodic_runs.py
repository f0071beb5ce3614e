"""Stretches of text that repeat themselves, found with an enhanced suffix array.

A run is a stretch of words that goes on repeating its first ``period`` words, at least
twice, and that no neighbouring word would continue. Each run ends in one branching
square: a word sequence and its copy right behind it, followed by different words. In
the suffix array both copies then lie in one LCP interval whose depth is the period, under
different children. So for each interval the suffixes of all but its largest child
are tested: does the suffix one depth before or after lie in the interval too? That
takes n log n tests and no tree nodes. The squares are then rotated to the left as
far as they go, and those that cover the same stretch are one run of the shortest period.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Run = tuple[int, int, int]

RESULT = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


def recurs(codes: np.ndarray, span: int) -> bool:
    """Whether any ``span`` codes in a row occur twice. Says yes too often, never too seldom."""
    windows = len(codes) - span + 1
    if windows < 2:
        return False
    mixed = np.zeros(windows, dtype=np.uint64)
    for offset in range(span):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[offset : offset + windows].view(np.uint64)
    mixed.sort()
    return bool((mixed[1:] == mixed[:-1]).any())


def enhanced_suffix_array(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffix array of ``codes``, its inverse, and the LCP of each suffix with the one before it.

    Ranks by the first 1, 2, 4, ... codes are kept, as they give all LCPs at once.
    """
    n = len(codes)
    ranks = [np.unique(codes, return_inverse=True)[1].astype(np.int32)]
    order = np.argsort(ranks[0], kind="stable")
    while True:
        rank, width = ranks[-1], 1 << (len(ranks) - 1)
        pair = rank.astype(np.int64) * (n + 1)
        pair[: max(n - width, 0)] += rank[width:] + 1
        order = np.argsort(pair, kind="stable")
        pair = pair[order]
        rank = np.empty(n, dtype=np.int32)
        rank[order] = np.concatenate([[0], np.cumsum(pair[1:] != pair[:-1])])
        if rank[order[-1]] == n - 1:
            break
        ranks.append(rank)
    left, right = order[:-1].copy(), order[1:].copy()
    lcp = np.zeros(n, dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero((left < n) & (right < n))
        same = inside[ranks[level][left[inside]] == ranks[level][right[inside]]]
        for ends in (left, right):
            ends[same] += 1 << level
        lcp[1:][same] += 1 << level
    return order, rank, lcp


def nearest_smaller(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, where the last smaller one before it and the first one after it are."""
    values = values.tolist()
    before, after, waiting = [0] * len(values), [len(values)] * len(values), []
    for here, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            after[waiting.pop()] = here
        last = waiting[-1] if waiting else 0
        before[here] = before[last] if waiting and values[last] == value else last
        waiting.append(here)
    for here in range(len(values) - 2, -1, -1):  # of equal values, only the last was still waiting
        following = after[here]
        if following < len(values) and values[following] == values[here]:
            after[here] = after[following]
    return np.array(before), np.array(after)


def branching_squares(codes: np.ndarray) -> np.ndarray:
    """All (start, period) whose two copies are followed by different codes, or by the end, by period."""
    order, place, lcp = enhanced_suffix_array(codes)
    first, end = nearest_smaller(lcp)
    # Where the LCP is an interval's depth, one child ends and the next begins.
    cuts = np.flatnonzero(lcp)
    cuts = cuts[np.lexsort((cuts, lcp[cuts], first[cuts]))]
    if not len(cuts):
        return np.empty((0, 2), dtype=np.int64)
    opens = np.ones(len(cuts), dtype=bool)
    opens[1:] = (first[cuts[1:]] != first[cuts[:-1]]) | (lcp[cuts[1:]] != lcp[cuts[:-1]])
    heads = np.flatnonzero(opens)
    tails = np.append(heads[1:], len(cuts)) - 1
    interval = np.cumsum(opens) - 1
    depth, low, high = lcp[cuts[heads]], first[cuts[heads]], end[cuts[heads]]

    before = np.where(opens, low[interval], np.concatenate([[0], cuts[:-1]]))
    child_low, child_high = np.concatenate([before, cuts[tails]]), np.concatenate([cuts, high])
    parent = np.concatenate([interval, np.arange(len(heads))])
    by_size = np.lexsort((child_low - child_high, parent))
    largest = np.ones(len(parent), dtype=bool)
    largest[1:] = parent[by_size[1:]] != parent[by_size[:-1]]
    small = by_size[~largest]

    sizes = child_high[small] - child_low[small]
    child = np.repeat(small, sizes)
    member = np.arange(len(child)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + child_low[child]
    suffix, period = order[member], depth[parent[child]]
    found = []
    for other, start in ((suffix + period, suffix), (suffix - period, suffix - period)):
        valid = np.flatnonzero((other >= 0) & (other < len(codes)))
        at, of = place[other[valid]], child[valid]
        inside = (low[parent[of]] <= at) & (at < high[parent[of]])
        apart = (at < child_low[of]) | (at >= child_high[of])
        hit = valid[inside & apart]
        found.append(np.stack([period[hit], start[hit]], axis=1))
    return np.unique(np.concatenate(found), axis=0)[:, ::-1]


def rotated(codes: np.ndarray, start: int, period: int) -> int:
    """How far to the left a repetition that covers ``start`` begins."""
    step = 64
    while start:
        low = max(0, start - step)
        differ = np.flatnonzero(codes[low:start] != codes[low + period : start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, step = low, 2 * step
    return 0


def find_runs(words: list, min_length: int = 12) -> list[Run]:
    """The runs (start, length, period) of at least ``min_length`` words, by start, then period."""
    # The start of a run recurs one period later, and half of the run or more with it.
    span = -(-min_length // 2)
    if len(words) < max(min_length, 2) or not recurs(np.fromiter(map(hash, words), np.int64, len(words)), span):
        return []
    numbers: dict = {}
    codes = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    squares = branching_squares(codes)
    # Squares too short by themselves need some rotations, which are tried for all at once.
    for turn in range(1, min_length - 1):
        start, period = squares.T
        fits = start >= turn
        fits[fits] = codes[start[fits] - turn] == codes[start[fits] - turn + period[fits]]
        squares = squares[fits | (2 * period + turn > min_length)]
    runs: dict[int, list[Run]] = defaultdict(list)
    for start, period in squares.tolist():
        end = start + 2 * period
        # Doubling a run's period gives a square over the same stretch.
        if not any(period % shorter == 0 and first <= start for first, _, shorter in runs[end]):
            first = rotated(codes, start, period)
            runs[end].append((first, end - first, period))
    return sorted((run for ending in runs.values() for run in ending), key=lambda run: (run[0], run[2]))


def without_repetitions(words: list, runs: list[Run]) -> list:
    """``words`` less those that any run holds after its first period."""
    if not runs:
        return words
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """``docs`` (text, any more) with n_words, ``runs`` and ``collapsed`` instead of the text.

    Words are runs of anything but ASCII white space, numbered from 0. ``runs`` are
    (start, length, period) of at least ``min_length`` words, by start, then period, and
    ``collapsed`` is the text with one period of each run, joined by single spaces.
    Null and empty texts have no words, no runs and an empty ``collapsed``. Every row gives
    one row, repeated ones too. Columns of ``docs`` with the names of the new ones are left out.
    """

    @F.arrow_udf(RESULT)
    def searched(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            words = (text.as_py() or "").encode().split()
            runs = find_runs(words, min_length)
            collapsed = b" ".join(without_repetitions(words, runs)).decode()
            found.append((len(words), [dict(zip(("start", "length", "period"), run, strict=True)) for run in runs], collapsed))
        counts, runs, collapsed = zip(*found, strict=True) if found else ((), (), ())
        number = pa.int64()
        run = pa.struct([("start", number), ("length", number), ("period", number)])
        columns = [pa.array(counts, number), pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("text", "n_words", "runs", "collapsed")]
    return docs.select(*kept, searched("text").alias("found")).select(*kept, "found.*")


def run_digests(found: DataFrame) -> DataFrame:
    """One short row for each row of ``periodic_runs``: its longest run, and checksums of the rest.

    Returns doc_id, n_runs, the start, length, period and exponent_milli (1000 lengths
    by period, rounded down) of the longest run, of equal ones the first by start, then period,
    and the SHA-256 of all runs (a line "start,length,period" each) and of the collapsed text.
    """
    one_by_one = lambda run: F.struct((-run["length"]).alias("less"), run["start"], run["period"])
    longest = F.array_min(F.transform("runs", one_by_one))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start"),
        (-F.col("longest.less")).alias("length"),
        F.col("longest.period"),
        F.expr("1000 * -longest.less div longest.period").alias("exponent_milli"),
        digest(F.array_join(F.transform("runs", line), "")).alias("runs_sha256"),
        digest(F.col("collapsed")).alias("collapsed_sha256"),
    )
