"""Mixing of sources to target weights, dealt over output shards by a splitting tree.

Each source's documents fall into blocks by hash. A source's target decides how often
its blocks are drawn. The counts of drawn blocks are split over the shards by a tree:
each half of the shards gets a multivariate hypergeometric draw of what its parent
has, so every shard holds equally many blocks and a fair random share of each source.
Each shard then takes its own run of the source's permuted blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.rows import located
from matchframe.session import written

WEIGHTS = (3.0, 1.0, 2.0)
BLOCKS = 512
#: Rows that one task of the mix writes, about.
ROWS_A_TASK = 100_000


def word_count(text: Column) -> Column:
    """The number of runs of anything but ASCII white space; null has none."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([len((t or "").encode().split()) for t in texts], dtype="int64")

    return count(text)


def source_targets(sizes: list[int], weights: list[float], amount: float, most: float) -> np.ndarray:
    """``amount`` shared by weight, none above ``most`` times its size; what is over is shared again."""
    size, weight = np.array(sizes, dtype=float), np.array(weights, dtype=float)
    target, free = np.zeros(len(size)), np.ones(len(size), dtype=bool)
    while free.any():
        target[free] = (amount - target[~free].sum()) * weight[free] / weight[free].sum()
        over = free & (target > most * size)
        if not over.any():
            break
        target[over] = most * size[over]
        free &= ~over
    return target


def split_over_shards(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """A (shard, source) table of block counts that add up to ``quotas``."""
    if shards == 1:
        return quotas[None, :]
    half = shards // 2
    left = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    return np.vstack([split_over_shards(left, half, rng), split_over_shards(quotas - left, shards - half, rng)])


def block_of(doc_id: Column, seed: int) -> Column:
    """The block of a document. Rows that repeat an id share one."""
    return F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(BLOCKS)).cast("int")


def mixture_blocks(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: int = 2, shards: int = 16, seed: int = 7) -> DataFrame:
    """How often each block is drawn and into which shards.

    ``sizes`` has doc_id, source and size. Returns source, block, source_size, target
    and shards, an array with one entry for each time that the block is drawn. Sources
    are sorted by code point, null last, and get the ``weights`` in turn. Together they
    share ``share`` times all sizes; a source gets at most ``most`` times its own.
    The result depends on the rows and the seed alone. It has at most ``BLOCKS`` rows
    a source, and only sources and their totals pass through the driver.
    """
    spark = sizes.sparkSession
    blocks = written(
        sizes.groupBy("source", block_of(F.col("doc_id"), seed).alias("block")).agg(F.sum("size").alias("words")), "blocks"
    )
    rows = blocks.groupBy("source").agg(F.sum("words").alias("size")).collect()
    rows.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    total = [r["size"] for r in rows]
    turns = [weights[i % len(weights)] for i in range(len(rows))]
    targets = source_targets(total, turns, share * sum(total), most)
    plan = spark.createDataFrame(
        [(i, r["source"], int(r["size"]), float(t)) for i, (r, t) in enumerate(zip(rows, targets, strict=True))],
        "number int, source string, source_size long, target double",
    )

    def draw(group: pd.DataFrame) -> pd.DataFrame:
        """Draw a source's blocks whole as often as the target allows, then some once more, in random order."""
        group = group.sort_values("block").reset_index(drop=True)
        size, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
        order = np.random.default_rng([seed, int(group["number"].iloc[0])]).permutation(len(group))
        whole = min(most, int(target // size)) if size else 1
        rest, words = target - whole * size, group["words"].to_numpy()
        times = np.full(len(group), whole)
        if whole < most and size:
            for i in order:
                # A block goes in if that brings the total closer to the target.
                if 2 * rest > words[i] > 0:
                    times[i] += 1
                    rest -= words[i]
        place = np.empty(len(group), dtype=np.int64)
        place[order] = np.concatenate([[0], np.cumsum(times[order])[:-1]])
        return group.assign(times=times, place=place)[["number", "source", "block", "source_size", "target", "times", "place"]]

    schema = "number int, source string, block int, source_size long, target double, times int, place long"
    matched = blocks.withColumnRenamed("source", "of").join(plan, F.col("of").eqNullSafe(F.col("source"))).drop("of")
    drawn = written(matched.groupBy("number").applyInPandas(draw, schema), "draws")

    quotas = np.zeros(len(rows), dtype=np.int64)
    for r in drawn.groupBy("number").agg(F.sum("times").alias("n")).collect():
        quotas[r["number"]] = r["n"]
    table = split_over_shards(quotas, shards, np.random.default_rng(seed)) if rows else np.zeros((shards, 0), dtype=np.int64)
    ends = np.cumsum(table, axis=0)

    @F.pandas_udf("array<int>")
    def shards_of(number: pd.Series, place: pd.Series, times: pd.Series) -> pd.Series:
        """Each shard takes the next run of the source's drawn blocks."""
        return pd.Series([np.searchsorted(ends[:, n], np.arange(p, p + t), side="right").astype(np.int32) for n, p, t in zip(number, place, times, strict=True)])

    return written(drawn.select("source", "block", "source_size", "target", shards_of("number", "place", "times").alias("shards")), "mix")


def _dealt(rows: DataFrame, count: int, blocks: DataFrame, seed: int, shards: int) -> DataFrame:
    """``rows`` (row, file, position) as often as their block is drawn, with ``copy`` and ``shard``, shuffled within shards."""
    same = F.col("row.source").eqNullSafe(F.col("source")) & (block_of(F.col("row.doc_id"), seed) == F.col("block"))
    drawn = rows.join(blocks, same).select(*rows.columns, F.posexplode("shards").alias("copy", "shard"))
    # Shares of a shard are dealt by place and copy, so that repeated rows spread as any others do.
    place = F.xxhash64(F.lit(seed), "file", "position", "copy")
    shares = max(shards, -(-count // (shards * ROWS_A_TASK)))
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-count // ROWS_A_TASK))
    dealt = drawn.repartition(tasks, "shard", F.pmod(place, F.lit(shares)))
    return dealt.sortWithinPartitions("shard", place)


def mixed_amounts(docs: DataFrame, seed: int = 7, shards: int = 16, **options) -> DataFrame:
    """doc_id, size, source_size, target and taken (the words that the mix takes) for every row of ``docs``.

    The mix is made and written, and the copies of each row in it are counted.
    """
    rows = located(docs)
    sizes = rows.select("row.doc_id", "row.source", word_count(F.col("row.text")).alias("size"), "file", "position")
    sizes = written(sizes, "sizes")
    blocks = mixture_blocks(sizes, seed=seed, shards=shards, **options)
    mixed = written(_dealt(rows, sizes.count(), blocks, seed, shards), "mixed", compression="zstd")
    copies = mixed.groupBy("file", "position").agg(F.collect_list("shard").alias("shards"))
    sources = blocks.select(F.col("source").alias("of"), "source_size", "target").distinct()
    found = sizes.join(copies, ["file", "position"], "left").join(sources, F.col("source").eqNullSafe(F.col("of")))
    found = found.withColumn("shards", F.coalesce("shards", F.array().cast("array<int>")))
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "source", "shards")


def mix(docs: DataFrame, seed: int = 7, shards: int = 16, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, some left out and some repeated, columns unchanged.

    Rows are dealt to ``shards`` and shuffled within them.
    """
    rows = located(docs)
    sizes = written(rows.select("row.doc_id", "row.source", word_count(F.col("row.text")).alias("size")), "sizes")
    blocks = mixture_blocks(sizes, seed=seed, shards=shards, **options)
    return _dealt(rows, sizes.count(), blocks, seed, shards).select("row.*")
