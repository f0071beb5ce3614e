"""Key constraints, first-wins deduplication and reference checks.

Parquet tables enforce no primary key, check or foreign key, so each rule is
an explicit operator here. "First" is arrival order: the position columns
(feed file name, then line number) passed as ``order``.

Every per-key step is a grouped aggregate (``min``/``max`` of the position),
which Spark computes partially on the map side before the shuffle. A key that
holds a large share of the rows therefore never gathers its rows in one task;
only the joins back to the rows move whole records, and adaptive execution
splits a skewed join key across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.session import written

POS = "_pos"

# Ranges of stored keys that a small batch is compared with, at most.
MOST_SPANS = 100

# Repeated keys that are broadcast. More are hashed in parts, one for each task, and only rows that may
# have one are looked at.
MOST_BROADCAST = 500_000

# Places for each repeated key among which its hash marks one. Of the rows without a repeated key, one
# in so many is looked at in vain.
PLACES_A_KEY = 16

# Contested rows that one task settles in order. More are first reduced in distributed rounds.
IN_ORDER = 500_000


class UnknownTeamError(ValueError):
    """An accepted game names a team that is not stored."""


def _pos(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def enforce_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with no NULL in ``columns``; empty text passes."""
    return df.na.drop(how="any", subset=list(columns))


def first_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the earliest arrival per key; later rows are dropped whatever they hold.

    The row is packed into a struct that leads with its position, and the
    struct's ``min`` per key is the earliest arrival. ``min`` aggregates
    partially before the shuffle, so a hot key costs one small partial row
    per map task. Copies landed twice at one position collapse to one row.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    return (
        df.groupBy(*key)
        .agg(F.min(packed).alias("_first"))
        .select(*key, "_first.*")
        .select(*df.columns)
    )


def _earliest_on_all_keys(cand: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Rows (with ``_pos``) that are the earliest remaining arrival on every key."""
    out = cand
    for key in keys:
        # Spark goes by the compressed size of the rows, and would broadcast very many of them.
        first = cand.groupBy(*key).agg(F.min(POS).alias("_first")).hint("shuffle_hash")
        # A NULL in a key matches nothing, so it holds nobody back.
        out = out.join(first, [*key], "left").filter(F.col("_first").isNull() | (F.col(POS) == F.col("_first")))
        out = out.drop("_first")
    return out


def _remove_conflicts(cand: DataFrame, accepted: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    out = cand
    for key in keys:
        out = out.join(accepted.select(*key).hint("shuffle_hash"), list(key), "left_anti")
    return out


def _settled_in_order(rows: DataFrame, keys: Sequence[Sequence[str]], order: Sequence[str]) -> DataFrame:
    """The rows that are accepted if one task takes them in order; only for a bounded number of rows."""

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken: list[set[tuple]] = [set() for _ in keys]
        for batch in batches:
            columns = [zip(*(batch.column(c).to_pylist() for c in key), strict=True) for key in keys]
            accepted = []
            for values in zip(*columns, strict=True):
                # A NULL in a key matches nothing.
                held = [(seen, value) for seen, value in zip(taken, values, strict=True) if None not in value]
                accepted.append(not any(value in seen for seen, value in held))
                if accepted[-1]:
                    for seen, value in held:
                        seen.add(value)
            yield batch.filter(pa.array(accepted, pa.bool_()))

    return rows.coalesce(1).sortWithinPartitions(*order).mapInArrow(accept, rows.schema)


def _with_suspects(rows: DataFrame, repeated: Sequence[tuple[Column, DataFrame, int]]) -> DataFrame:
    """``rows`` with ``_suspect``, which is false only where no key is among the repeated ones.

    ``repeated`` has for each key its hash, the table of repeated hashes and their number. Each of them
    marks one bit; 64 bits make a row of a table that is small enough to broadcast, so ``rows`` are not shuffled.
    """
    suspect = F.lit(False)
    out = rows
    for i, (hashed, again, number) in enumerate(repeated):
        place = F.pmod("_hash", F.lit(max(number, 1) * PLACES_A_KEY)).alias("_place")
        word, bit = F.expr("_place div 64"), F.expr("shiftleft(1L, cast(_place % 64 as int))")
        marks = written(again.select(place).groupBy(word.alias("_word")).agg(F.bit_or(bit).alias(f"_marks{i}")), "marks")
        out = out.select("*", hashed).select("*", place).select("*", word.alias("_word"), bit.alias(f"_bit{i}"))
        out = out.drop("_hash", "_place").join(F.broadcast(marks), "_word", "left").drop("_word")
        suspect = suspect | F.coalesce(F.col(f"_marks{i}").bitwiseAND(F.col(f"_bit{i}")) != 0, F.lit(False))
    return out.select(*rows.columns, suspect.alias("_suspect"))


def first_on_all_keys(
    df: DataFrame,
    keys: Sequence[Sequence[str]],
    order: Sequence[str],
    from_table: bool = False,
) -> DataFrame:
    """Accept rows in arrival order unless an earlier *accepted* row shares any key.

    This is greedy maximal matching, not one deduplication after another: a
    rejected row reserves no key. Given (id, natural key) arrivals
    (1,A) (2,A) (2,B) (1,C) (3,C) it accepts the 1st, 3rd and 5th.

    Plan. The rows are written once to the shared folder, unless they come ``from_table``, that is, they can be
    read again at little cost. A count per hash of a key, which
    reads only that key's columns and aggregates map-side, finds the keys that
    occur more than once. A row without such a key conflicts with nothing and is
    accepted as it is; that is nearly all of a real feed, and it is never sorted. Nor is it
    shuffled: repeated keys are broadcast while they are few, and otherwise a small table of marks tells
    which rows may have one (``_with_suspects``), so that only those are shuffled. Which rows are
    contested is written too, as the result is read several times. Keys that only share a hash
    are told apart with the contested rest, which is resolved: while it has more than ``IN_ORDER`` rows, in rounds that accept the rows earliest on
    every key and remove those sharing a key with them; then one task goes through what is left in
    order. So a long chain of conflicts takes no more jobs than a short one.

    Position copies (rows equal at one position) are allowed in ``df`` and count
    once. A NULL in a key conflicts with nothing; the first key holds none.
    """
    keys = [list(k) for k in keys]
    rows = df if from_table else written(df, "arrivals")
    repeated = []
    for key in keys:
        filled = reduce(and_, [F.col(c).isNotNull() for c in key])
        hashed = F.when(filled, F.xxhash64(*key)).alias("_hash")
        again = rows.select(hashed).where("_hash is not null").groupBy("_hash").count().where("count > 1")
        again = written(again.select("_hash"), "repeated-keys")
        repeated.append((hashed, again, again.count()))
    accepted = None
    if any(number > MOST_BROADCAST for _, _, number in repeated):
        rows = _with_suspects(rows, repeated)
        accepted = rows.where("not _suspect").select(*df.columns)
        rows = written(rows.where("_suspect").select(*df.columns), "suspects")
    marked = rows
    for i, (hashed, again, number) in enumerate(repeated):
        again = again.withColumn(f"_again{i}", F.lit(True))
        again = again.hint("broadcast" if number <= MOST_BROADCAST else "shuffle_hash")
        marked = marked.select("*", hashed).join(again, "_hash", "left").drop("_hash")
    contested_row = F.coalesce(*[F.col(f"_again{i}") for i in range(len(keys))], F.lit(False))
    marked = written(marked.select(*df.columns, contested_row.alias("_contested")), "marked")

    alone = marked.filter("not _contested").select(*df.columns)
    accepted = accepted.unionByName(alone) if accepted else alone
    left = marked.filter("_contested").select(*df.columns)
    if left.count() > IN_ORDER:
        left = written(left.dropDuplicates(list(order)).withColumn(POS, _pos(order)), "contested")
        while left.count() > IN_ORDER:
            settled = written(_earliest_on_all_keys(left, keys), "settled")
            accepted = accepted.unionByName(settled.select(*df.columns))
            left = written(_remove_conflicts(left, settled, keys), "contested")
    return accepted.unionByName(written(_settled_in_order(left.select(*df.columns), keys, order), "settled"))


def _within_spans(batch: DataFrame, columns: Sequence[str], span_by: str | None) -> list[Column]:
    """Per column, a filter for the ranges that the batch's values span, one range per ``span_by`` value.

    Beyond ``MOST_SPANS`` ranges, one range over everything stands for them all.
    """
    ends = [f(c).alias(f"_{f.__name__}{i}") for i, c in enumerate(columns) for f in (F.min, F.max)]
    spans = batch.groupBy(span_by).agg(*ends).limit(MOST_SPANS + 1).collect() if span_by else []
    if not 0 < len(spans) <= MOST_SPANS:
        spans = [batch.agg(*ends).first()]
    filters = []
    for i, column in enumerate(columns):
        within = F.lit(False)
        for low, high in sorted({(s[f"_min{i}"], s[f"_max{i}"]) for s in spans if s[f"_min{i}"] is not None}):
            within = within | F.col(column).between(low, high)
        filters.append(within)
    return filters


def insert_if_absent(
    batch: DataFrame,
    stored: DataFrame,
    keys: Sequence[Sequence[str]],
    small_batch: bool = False,
    span_by: str | None = None,
) -> DataFrame:
    """Batch rows that clash with no stored row on any key; stored rows win.

    One ``left_anti`` join per key against the stored key columns. Only key
    columns of the stored table are read (the scan is pruned to them), and
    Spark broadcasts whichever side its size statistics allow.

    A left anti join can only broadcast its right (stored) side, so a small
    batch against a large table would shuffle the table's key columns. With
    ``small_batch`` the stored side is narrowed first: to the ranges that the batch
    spans in each key's leading column, a filter that reaches the scan, and then to
    the keys that the batch holds, by a semi join that Spark broadcasts if the batch
    is small. ``span_by`` names a batch column that keys rise with, such as the season:
    each of its values gets a range of its own, so one late row doesn't widen the
    range of all others. The caller should write or persist ``batch``, which is read several
    times and whose size then tells Spark so.
    """
    out = batch
    if small_batch:
        within = _within_spans(batch, [key[0] for key in keys], span_by)
    for i, key in enumerate(keys):
        side = stored.select(*key)
        if small_batch:
            side = side.filter(within[i]).join(batch.select(*key), list(key), "left_semi")
        out = out.join(side, list(key), "left_anti")
    return out


def unknown_team_references(
    games: DataFrame, teams: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """One row per game and role whose team id is not a stored team.

    Both roles are unpivoted into (role, team_id) and anti-joined against the
    team ids.
    """
    roles = games.select(
        *keep,
        F.explode(
            F.array(
                F.struct(F.lit("home").alias("role"), F.col("home_team_id").alias("team_id")),
                F.struct(F.lit("visitor").alias("role"), F.col("visitor_team_id").alias("team_id")),
            )
        ).alias("_r"),
    ).select(*keep, "_r.role", "_r.team_id")
    return roles.join(teams.select("team_id"), "team_id", "left_anti").select(*keep, "role", "team_id")


def with_known_teams(games: DataFrame, teams: DataFrame) -> DataFrame:
    """The games whose two teams are both stored."""
    for role in ("home_team_id", "visitor_team_id"):
        games = games.join(teams.select(F.col("team_id").alias(role)), role, "left_semi")
    return games


def raise_on_unknown_teams(accepted: DataFrame, teams: DataFrame) -> None:
    """Fail the load, before anything is written, if an accepted game names an unknown team."""
    bad = unknown_team_references(accepted, teams, ["game_id"])
    first = bad.first()
    if first is not None:
        raise UnknownTeamError(
            f"game {first['game_id']} names unknown {first['role']} team {first['team_id']}"
        )
