"""Typing of raw feed records and routing of malformed ones.

A feed DataFrame has one string column per feed header (NULL when a short
record did not reach the field) plus its position columns. Typing adds the
stored columns and a ``reject_reason``: NULL for a well-formed record,
otherwise the first rule it breaks. Good and rejected rows are then two
filters over the same typed scan, so nothing is read twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.casts import date_prefix, optional_int, strict_int, truncated_int
from matchframe.session import tasks_for
from matchframe.specs import GAME_COLUMNS, GAME_FEED_HEADERS, TEAM_COLUMNS, TEAM_FEED_HEADERS


# The raw id text kept beside the typed columns for reject reports. Column
# names are case-insensitive, so it cannot keep the feed name ``TEAM_ID``
# next to ``team_id``.
RAW_ID = "raw_id"


class MissingHeaderError(ValueError):
    """A feed lacks a header the load needs."""


def require_headers(raw: DataFrame, headers: Sequence[str]) -> None:
    """Raise when a needed feed header is absent, instead of loading nothing."""
    missing = [h for h in headers if h not in raw.columns]
    if missing:
        raise MissingHeaderError(f"feed lacks required headers: {missing}")


def type_teams(raw: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Typed team columns, ``reject_reason`` and the ``keep`` columns (positions).

    Typing runs in one projection and the reason in the next, over the typed values.
    """
    require_headers(raw, TEAM_FEED_HEADERS)
    typed = raw.select(
        *keep,
        strict_int("TEAM_ID").alias("team_id"),
        F.col("ABBREVIATION").alias("abbreviation"),
        F.col("NICKNAME").alias("nickname"),
        F.col("CITY").alias("city"),
        F.col("ARENA").alias("arena"),
        optional_int("ARENACAPACITY").alias("arena_capacity"),
        F.col("TEAM_ID").alias(RAW_ID),
        F.coalesce(F.col("ARENACAPACITY") != F.lit(""), F.lit(False)).alias("_has_capacity"),
    )
    # First error: capacity, then id, then required text.
    reason = (
        F.when(F.col("_has_capacity") & F.col("arena_capacity").isNull(), F.lit("bad_capacity"))
        .when(F.col("team_id").isNull(), F.lit("bad_team_id"))
        .when(
            F.col("abbreviation").isNull() | F.col("nickname").isNull() | F.col("city").isNull(),
            F.lit("missing_field"),
        )
    )
    return typed.select(*keep, *TEAM_COLUMNS, RAW_ID, reason.alias("reject_reason"))


def type_games(raw: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Typed game columns, ``reject_reason`` and the ``keep`` columns (positions).

    The reason is the first rule the record breaks: a loaded field absent
    (``missing_field``), a number that does not type (``malformed_number``;
    an empty score is NULL, not malformed), or a flag other than 0 or 1
    (``bad_win_flag``). It is derived from the typed values in a second
    projection.
    """
    require_headers(raw, GAME_FEED_HEADERS)
    missing = None
    for h in GAME_FEED_HEADERS:
        cond = F.col(h).isNull()
        missing = cond if missing is None else (missing | cond)
    typed = raw.select(
        *keep,
        strict_int("GAME_ID").alias("game_id"),
        date_prefix("GAME_DATE_EST").alias("game_date"),
        strict_int("SEASON").alias("season"),
        strict_int("HOME_TEAM_ID").alias("home_team_id"),
        strict_int("VISITOR_TEAM_ID").alias("visitor_team_id"),
        truncated_int("PTS_home").alias("pts_home"),
        truncated_int("PTS_away").alias("pts_away"),
        strict_int("HOME_TEAM_WINS").alias("home_team_wins"),
        F.col("GAME_ID").alias(RAW_ID),
        missing.alias("_missing"),
        (F.col("PTS_home") != F.lit("")).alias("_has_home"),
        (F.col("PTS_away") != F.lit("")).alias("_has_away"),
    )
    bad_number = (
        F.col("game_id").isNull()
        | F.col("season").isNull()
        | F.col("home_team_id").isNull()
        | F.col("visitor_team_id").isNull()
        | F.col("home_team_wins").isNull()
        | (F.col("_has_home") & F.col("pts_home").isNull())
        | (F.col("_has_away") & F.col("pts_away").isNull())
    )
    reason = (
        F.when(F.col("_missing"), F.lit("missing_field"))
        .when(bad_number, F.lit("malformed_number"))
        .when(~F.col("home_team_wins").isin(0, 1), F.lit("bad_win_flag"))
    )
    return typed.select(*keep, *GAME_COLUMNS, RAW_ID, reason.alias("reject_reason"))


def well_formed(typed: DataFrame, keep: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Rows without a reject reason, as ``keep`` + ``columns``."""
    return typed.filter(F.col("reject_reason").isNull()).select(*keep, *columns)


def rejected(typed: DataFrame, position: Sequence[str], raw_id: str) -> DataFrame:
    """One row per rejected record position, with its raw id text and reason.

    A record landed twice at one position is reported once. The deduplication
    runs after the filter, so only the (few) rejected rows are shuffled.
    """
    return (
        typed.filter(F.col("reject_reason").isNotNull())
        .select(*position, F.col(RAW_ID).alias(raw_id), F.col("reject_reason").alias("reason"))
        .dropDuplicates(list(position))
    )


def project_teams(team_feed: DataFrame, position: Sequence[str]) -> DataFrame:
    """Typed team records that the teams load keeps, one row per position."""
    typed = type_teams(team_feed, position)
    return well_formed(typed, position, TEAM_COLUMNS).distinct()


def project_games(game_feed: DataFrame, position: Sequence[str]) -> DataFrame:
    """Typed game records that pass the games load's rules, one row per position.

    Copies meet by position, in more tasks the more records there are, so that none holds too many.
    """
    games = well_formed(type_games(game_feed, position), position, GAME_COLUMNS)
    if tasks := tasks_for(game_feed.count(), game_feed.sparkSession):
        games = games.repartition(*tasks, *position)
    return games.distinct()


def team_rejects(team_feed: DataFrame, position: Sequence[str]) -> DataFrame:
    """Quarantine of malformed team records with their first error."""
    return rejected(type_teams(team_feed, position), position, "TEAM_ID")


def game_rejects(game_feed: DataFrame, position: Sequence[str]) -> DataFrame:
    """Quarantine of game records dropped before key checks, with the reason."""
    return rejected(type_games(game_feed, position), position, "GAME_ID")
