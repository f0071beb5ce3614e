"""Data-quality views of the feeds against the stored tables.

What the first-wins load discards silently (corrections, natural-key
clashes), which later records would still be new, and per-file load
metrics. The joins here meet the feed with the stored table on a key; the
result is small (conflicts only), and position copies are removed after the
filter so only those few rows are deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.constraints import insert_if_absent
from matchframe.operators.records import type_games
from matchframe.specs import FEED_POSITION, GAME_COLUMNS, GAME_KEY, GAME_NATURAL_KEY

_VALUE_COLUMNS = [c for c in GAME_COLUMNS if c != "game_id"]


def discarded_corrections(
    typed: DataFrame, games: DataFrame, position: Sequence[str] = FEED_POSITION
) -> DataFrame:
    """Typed records with a stored game's id but other values (NULLs equal each other).

    A record equal to the stored game in every column is that game or a
    replay of it; any other record with the id was discarded by first-wins.
    """
    stored = games.select(
        "game_id", *[F.col(c).alias(f"_s_{c}") for c in _VALUE_COLUMNS]
    )
    same = None
    for c in _VALUE_COLUMNS:
        eq = F.col(c).eqNullSafe(F.col(f"_s_{c}"))
        same = eq if same is None else (same & eq)
    return (
        typed.join(stored, "game_id", "inner")
        .filter(~same)
        .select(
            *position,
            *GAME_COLUMNS,
            F.col("_s_pts_home").alias("stored_pts_home"),
            F.col("_s_pts_away").alias("stored_pts_away"),
        )
        .dropDuplicates(list(position))
    )


def natural_key_conflicts(
    typed: DataFrame, games: DataFrame, position: Sequence[str] = FEED_POSITION
) -> DataFrame:
    """Typed records whose id is not stored but whose natural key a stored game holds."""
    holders = games.select(*GAME_NATURAL_KEY, F.col("game_id").alias("holder_game_id"))
    return (
        typed.join(games.select(*GAME_KEY), GAME_KEY, "left_anti")
        .join(holders, GAME_NATURAL_KEY, "inner")
        .select(*position, "game_id", "holder_game_id")
        .dropDuplicates(list(position))
    )


def new_games_only(typed: DataFrame, games: DataFrame, position: Sequence[str]) -> DataFrame:
    """Typed later records that clash with no stored game on either key."""
    return insert_if_absent(typed, games, [GAME_KEY, GAME_NATURAL_KEY]).select(
        *position, *GAME_COLUMNS
    )


def file_metrics(
    records: DataFrame, accepted: DataFrame, position: Sequence[str], files: DataFrame | None = None
) -> DataFrame:
    """``file_counts`` of header-addressed data records that are not typed yet."""
    return file_counts(type_games(records, position), accepted, position, files)


def seen_lines(typed: DataFrame, line: str) -> DataFrame:
    """Which lines of each feed file were ``read`` and ``parsed``: one bit for each, 64 lines a row.

    Lines landed twice set the same bit, so they are counted exactly without a row for every record.
    """
    parsed = F.col("reject_reason").isNull() | (F.col("reject_reason") == F.lit("bad_win_flag"))
    bit = F.expr(f"shiftleft(1L, cast({line} & 63 as int))")
    return typed.where(F.col(line).isNotNull()).groupBy("feed_file", F.shiftright(line, 6).alias("lines")).agg(
        F.bit_or(bit).alias("read"), F.bit_or(F.when(parsed, bit).otherwise(0)).alias("parsed")
    )


def file_counts(
    typed: DataFrame, accepted: DataFrame, position: Sequence[str], files: DataFrame | None = None
) -> DataFrame:
    """Records read, parsed and inserted per feed file.

    ``typed`` are the file's records as ``type_games`` gives them, malformed ones included; parsed means
    no NULL loaded field and no malformed number (an out-of-range flag still
    counts as parsed). ``accepted`` are the records the load stored, with
    their positions. Positions landed twice count once. ``files`` (feed_file) lists
    the landed files, so that those without any record get a row of zeros.
    """
    line = position[1]
    lines = seen_lines(typed, line)
    counts = lines.groupBy("feed_file").agg(
        F.sum(F.bit_count("read")).alias("records_read"), F.sum(F.bit_count("parsed")).alias("records_parsed")
    )
    inserted = accepted.groupBy("feed_file").agg(F.count(F.lit(1)).alias("records_inserted"))
    if files is not None:
        counts = files.select("feed_file").distinct().join(counts, "feed_file", "left")
    return counts.join(inserted, "feed_file", "left").na.fill(0)
