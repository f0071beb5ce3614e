"""Shards laid out along a Hilbert curve, for files that can be pruned by several columns.

Several metadata columns are quantised, their cells are numbered along a Hilbert
curve, and the rows are cut into runs in that order. Neighbours on the curve are
neighbours in every column, so each shard covers a small range of each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from matchframe.llm.rows import let
from matchframe.session import written


def hilbert_index(axes: Column, dims: int, bits: int) -> Column:
    """The place on the Hilbert curve of the cell with the coordinates ``axes``.

    ``axes`` is an array of ``dims`` longs below ``2 ** bits``. From the highest bit
    down, the curve is turned and mirrored in each cell so that it enters where the last
    one ended; a Gray code then orders the cells.
    """

    def turn(x: Column, step: Column) -> Column:
        """Mirror the first axis if axis ``i`` has the bit, or else swap their lower bits."""
        low, i = step["bit"] - 1, step["axis"]
        first, other = F.get(x, F.lit(0)), F.get(x, i)
        swap = first.bitwiseXOR(other).bitwiseAND(low)
        has_bit = other.bitwiseAND(step["bit"]) != 0
        flip = F.when(has_bit, low).otherwise(swap)

        def axis(value: Column, k: Column) -> Column:
            return F.when(k == 0, value.bitwiseXOR(F.when((i == 0) & ~has_bit, F.lit(0)).otherwise(flip))).when(
                (k == i) & ~has_bit, value.bitwiseXOR(swap)
            ).otherwise(value)

        return F.transform(x, axis)

    steps = [
        F.struct(F.lit(1 << bit).cast("long").alias("bit"), F.lit(axis).alias("axis"))
        for bit in range(bits - 1, 0, -1)
        for axis in range(dims)
    ]
    turned = F.aggregate(F.array(*steps), axes, turn) if steps else axes

    def gray(x: Column) -> Column:
        values = [F.get(x, F.lit(0))]
        for axis in range(1, dims):
            values.append(values[-1].bitwiseXOR(F.get(x, F.lit(axis))))
        return F.array(*values)

    def evened(x: Column) -> Column:
        last = F.get(x, F.lit(dims - 1))
        flips = F.lit(0).cast("long")
        for bit in range(bits - 1, 0, -1):
            flips = flips.bitwiseXOR(F.when(last.bitwiseAND(F.lit(1 << bit)) != 0, (1 << bit) - 1).otherwise(0))
        return let(flips, lambda t: F.transform(x, lambda v: v.bitwiseXOR(t)))

    def interleaved(x: Column) -> Column:
        index = F.lit(0).cast("long")
        for bit in range(bits - 1, -1, -1):
            for axis in range(dims):
                one = F.shiftright(F.get(x, F.lit(axis)), bit).bitwiseAND(F.lit(1))
                index = index.bitwiseOR(F.shiftleft(one, bit * dims + dims - 1 - axis))
        return index

    return let(let(let(turned, gray), evened), interleaved)


def _text_ranges(docs: DataFrame, name: str, ranges: int) -> DataFrame:
    """(value, range) of a text column: its values in order, cut into ranges of about equally many rows.

    Each value counts with its rows. Values are numbered within the tasks of a range partitioning,
    after a sum over the tasks, so they may be many.
    """
    values = docs.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n"))
    values = written(values.repartitionByRange("value").withColumn("task", F.spark_partition_id()), "values")
    tasks = values.groupBy("task").agg(F.sum("n").alias("rows"))
    before = lambda total, order: F.coalesce(F.sum(total).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tasks = written(tasks.select("task", before("rows", Window.orderBy("task")).alias("start"), F.sum("rows").over(Window.partitionBy()).alias("total")), "tasks")
    rank = F.col("start") + before("n", Window.partitionBy("task").orderBy("value"))
    ranked = values.join(tasks, "task").withColumn("rank", rank)
    return written(ranked.select("value", F.expr(f"rank * {ranges} div total").alias("range")), "ranges")


def _range_of(value: Column, cuts: list[float]) -> Column:
    """How many of the equally weighted ``cuts`` lie below ``value``; null is in the first range.

    A value that most rows have fills many cuts, which spreads the others over the curve.
    """
    if not cuts:
        return F.lit(0).cast("long")
    below = let(value, lambda v: F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < v)))
    return F.greatest(F.coalesce(below, F.lit(0)), F.lit(0)).cast("long")


def hilbert_shards(docs: DataFrame, by: list[str], shards: int = 40, bits: int = 5, tie: list[str] | None = None) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each).

    Rows are ordered along a Hilbert curve over the columns ``by``, each cut into at
    most ``2 ** bits`` ranges of about equally many rows, and then by a hash and the
    columns ``tie``. Shards are runs of that order; their row counts are at most one
    apart. Nulls come first in a column. Only narrow rows should be given, as they are
    shuffled once. No row is numbered in one pass: rows are counted for each cell and
    hash part, and numbered within these, so a cell with most of the rows is split as
    far as any.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie = tie or docs.columns
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    texts = [name for name in by if isinstance(docs.schema[name].dataType, T.StringType)]
    numbers = {name: F.col(name).cast("double") for name in by if name not in texts}
    cuts = docs.select(*(F.percentile_approx(x, shares, 10_000).alias(n) for n, x in numbers.items())).first() if numbers else {}
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    part = F.pmod(F.xxhash64(*tie), F.lit(parts)).alias("part")
    placed = docs.select(row, part, *(_range_of(x, cuts[name] or []).alias(f"range{by.index(name)}") for name, x in numbers.items()))
    for name in texts:
        ranges = _text_ranges(docs, name, 1 << bits).withColumnRenamed("range", f"range{by.index(name)}")
        placed = placed.join(ranges, F.col("row")[name] == F.col("value"), "left").drop("value")
    axes = F.array(*(F.coalesce(f"range{i}", F.lit(0)).cast("long") for i in range(len(by))))
    placed = placed.select("row", hilbert_index(axes, len(by), bits).alias("cell"), "part")
    placed = written(placed, "cells")
    counts = placed.groupBy("cell", "part").agg(F.count("*").alias("n"))
    cells = counts.groupBy("cell").agg(F.sum("n").alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # At most 2 ** (bits * dimensions) cells are ordered in one task.
    cells = cells.select("cell", before(Window.orderBy("cell")).alias("cell_start"))
    starts = counts.join(cells, "cell").select(
        "cell", "part", (F.col("cell_start") + before(Window.partitionBy("cell").orderBy("part"))).alias("start")
    )
    total = placed.count()
    within = F.row_number().over(Window.partitionBy("cell", "part").orderBy(*(F.col("row")[c] for c in tie)))
    rank = F.col("start") + F.col("within") - 1
    ranked = placed.withColumn("within", within).join(written(starts, "starts"), ["cell", "part"]).select("row", rank.alias("rank"))
    shard = F.expr(f"rank * {shards} div {max(total, 1)}").cast("int")
    # The first rank of a shard is the least one that the division above puts there.
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", shard).select(
        *(F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")),
        "shard",
        (F.col("rank") - first).cast("long").alias("slot"),
    )
