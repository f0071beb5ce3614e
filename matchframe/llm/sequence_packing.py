"""Packing of tokenised documents into as few training sequences as possible.

Lengths are whole numbers up to the sequence length, so a table of how many pieces
have each length describes the whole task, whatever the number of documents. The
plan is made from that table alone: the dominance rules of Martello and Toth first fix
small sets of pieces that some best packing must contain, and best fit packs the
rest. Spark then deals the pieces into the planned places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchframe.llm.rows import located
from matchframe.llm.tokenizing import encoder, vocabulary
from matchframe.session import written


@dataclass
class PackingPlan:
    """Runs of pieces of one length that go to the same place in consecutive sequences.

    A run takes pieces of its ``length`` from ``rank`` on, ``each`` to a sequence, the
    first of them into ``sequence`` at ``offset``.
    """

    left: np.ndarray
    used: np.ndarray
    sequences: int = 0
    runs: list[tuple[int, int, int, int, int]] = field(default_factory=list)

    def put(self, length: int, each: int, sequences: int, first: int, offset: int) -> None:
        self.runs.append((length, int(self.used[length]), each, first, offset))
        self.used[length] += each * sequences
        self.left[length] -= each * sequences

    def fix(self, lengths: list[int]) -> None:
        """Pack pieces of these lengths together, in as many sequences as there are pieces for."""
        need = {size: lengths.count(size) for size in lengths}
        sequences = min(int(self.left[size]) // n for size, n in need.items())
        offset = 0
        for size, n in need.items():
            self.put(size, n, sequences, self.sequences, offset)
            offset += size * n
        self.sequences += sequences


def _dominating_set(left: np.ndarray, length: int, capacity: int) -> list[int] | None:
    """A set with a piece of ``length`` that is at least as good as any other one, if one is proven.

    A set dominates another if the other's pieces can be exchanged for its own, each
    taking the room of one or more that are no longer together.
    """
    room = capacity - length
    others = left[: room + 1].copy()
    if length <= room:
        others[length] -= 1
    sizes = np.flatnonzero(others > 0)
    if not len(sizes):
        return [length]
    largest = int(sizes[-1])
    if largest == room:
        return [length, largest]
    smallest = np.repeat(sizes[:3], np.minimum(others[sizes[:3]], 3))[:3]
    if len(smallest) < 2 or smallest[:2].sum() > room:
        return [length, largest]  # only one more piece fits at all
    if len(smallest) == 3 and smallest.sum() <= room:
        return None
    # Up to two more fit. For each size, the largest partner that fits beside it:
    place = np.searchsorted(sizes, room - sizes, side="right") - 1
    twice = (place >= 0) & (sizes[place] == sizes) & (others[sizes] < 2)
    place = np.where(twice, place - 1, place)
    sums = np.where(place >= 0, sizes + sizes[place], 0)
    best = int(sums.max())
    if largest >= best:
        return [length, largest]
    second = int(sizes[place[-1]]) if place[-1] >= 0 else 0
    if second and largest + second == best:
        above = sizes[sizes > second]
        above = np.repeat(above[:2], np.minimum(others[above[:2]], 2))[:2]
        if len(above) < 2 or above.sum() > room:
            return [length, largest, second]
    return None


def plan_packing(counts: dict[int, int], capacity: int) -> PackingPlan:
    """A plan for ``counts`` pieces of each length from 1 to ``capacity``."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = PackingPlan(left, np.zeros(capacity + 1, dtype=np.int64))
    for length in range(capacity, 0, -1):
        while left[length] and (found := _dominating_set(left, length, capacity)):
            plan.fix(found)

    # Best fit, longest pieces first. Sequences with equal room are handled together.
    open_at: dict[int, list[tuple[int, int]]] = {}
    for length in range(capacity, 0, -1):
        while left[length]:
            room = min((r for r in open_at if r >= length), default=0)
            if room:
                first, sequences = open_at[room].pop()
                if not open_at[room]:
                    del open_at[room]
            else:
                room, first = capacity, plan.sequences
                sequences = -(-int(left[length]) // (capacity // length))
                plan.sequences += sequences
            each = min(room // length, int(left[length]))
            filled = min(sequences, int(left[length]) // each)
            plan.put(length, each, filled, first, capacity - room)
            for rest, start, n in ((room - each * length, first, filled), (room, first + filled, sequences - filled)):
                if rest and n:
                    open_at.setdefault(rest, []).append((start, n))
    return plan


def token_pieces(docs: DataFrame, capacity: int = 2048, end_id: int = 0, tokenizer_file: str | None = None, with_ids: bool = False) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length and ids_crc32, if asked with ``ids``.

    A document is its token ids and then ``end_id``; null text counts as empty. Documents
    longer than ``capacity`` are cut so that only the first piece is shorter. ``ids``
    holds little-endian 32-bit numbers, and ids_crc32 is their checksum.
    """
    words = docs.sparkSession.sparkContext.broadcast(vocabulary(tokenizer_file))
    end = np.uint32(end_id).astype("<u4").tobytes()
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, size = [], 0
            kind = batch["doc_id"].dtype if batch["doc_id"].notna().all() else object
            framed = lambda rows, kind=kind: pd.DataFrame(rows, columns=names).astype({"doc_id": kind})
            for doc_id, ids in zip(batch["doc_id"], encoder(words.value).encode(list(batch["text"])), strict=True):
                ids += end
                total = len(ids) // 4
                start, stop, piece = 0, (total - 1) % capacity + 1, 0
                while start < total:
                    part = ids[4 * start : 4 * stop]
                    rows.append((None if pd.isna(doc_id) else doc_id, piece, start, stop - start, zlib.crc32(part), part if with_ids else None))
                    start, stop, piece = stop, stop + capacity, piece + 1
                size += len(ids) if with_ids else 0
                if size >= 1 << 23:  # token ids of a whole batch would take much memory
                    yield framed(rows)
                    rows, size = [], 0
            yield framed(rows)

    schema = f"doc_id {doc_type}, piece int, start long, length long, ids_crc32 long, ids binary"
    pieces = docs.select("doc_id", "text").mapInPandas(cut, schema)
    return pieces if with_ids else pieces.drop("ids")


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` (length, any more) with ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    Pieces of one length are numbered by hash parts, each counted before, so that a
    length that most pieces share is still numbered by all tasks. ``ids`` are left out of
    the numbering and joined to the places at the end, evenly dealt.
    """
    spark = pieces.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [c for c in pieces.columns if c != "ids"]
    pieces = written(pieces.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts))), "pieces")
    counts = written(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "counts")
    # One row for each length, so at most ``capacity`` of them.
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(sorted(plan_packing(lengths, capacity).runs), dtype=np.int64).reshape(-1, 5)
    keys = runs[:, 0] << 48 | runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = runs[np.searchsorted(keys, length.to_numpy() << 48 | rank.to_numpy(), side="right") - 1]
        nth = rank.to_numpy() - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 3] + nth // run[:, 2], "offset": run[:, 4] + nth % run[:, 2] * run[:, 0]})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = written(counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "starts")
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy(*order)) - 1
    rows = located(pieces) if "ids" in pieces.columns else None
    narrow = pieces if rows is None else rows.select(*(f"row.{c}" for c in pieces.columns if c != "ids"), "file", "position")
    ranked = narrow.withColumn("within", within).join(starts, ["length", "part"])
    placed = ranked.withColumn("place", place("length", F.col("before") + F.col("within")))
    columns = [c for c in pieces.columns if c != "part"]
    if rows is None:
        return placed.select(*columns, "place.sequence_id", "place.offset")
    places = written(placed.select("file", "position", "place"), "places")
    return rows.join(places, ["file", "position"]).select(*(f"row.{c}" for c in columns), "place.sequence_id", "place.offset")
