"""The two loads and the end-to-end run.

``load_teams`` and ``load_games`` turn feed records into stored rows:
type, set malformed records aside, keep the first arrival on every key,
skip what is already stored, check team references, then append in one
write. Stored rows always win, so running a load again adds nothing.

The ``*_to_insert`` functions are the pure DataFrame part of each load (what
would be appended); the ``load_*`` functions validate and write it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators.constraints import (
    first_by_key,
    first_on_all_keys,
    insert_if_absent,
    raise_on_unknown_teams,
    unknown_team_references,
    with_known_teams,
)
from matchframe.operators.records import team_rejects, type_games, type_teams, well_formed
from matchframe.plans.audits import file_counts
from matchframe.session import written
from matchframe.sources import feeds, store
from matchframe.specs import (
    DROP_POSITION,
    FEED_POSITION,
    GAME_COLUMNS,
    GAME_KEY,
    GAME_NATURAL_KEY,
    TEAM_COLUMNS,
    TEAM_FEED_HEADERS,
    TEAM_KEY,
)


def teams_to_insert(
    team_feed: DataFrame,
    stored_teams: DataFrame | None = None,
    position: Sequence[str] = FEED_POSITION,
) -> DataFrame:
    """Team rows a load would add: well-formed, first per id, not yet stored."""
    typed = well_formed(type_teams(team_feed, position), position, TEAM_COLUMNS)
    first = first_by_key(typed, TEAM_KEY, position)
    if stored_teams is not None:
        first = insert_if_absent(first, stored_teams, [TEAM_KEY])
    return first.select(*TEAM_COLUMNS)


def typed_games(game_feed: DataFrame, position: Sequence[str] = FEED_POSITION) -> DataFrame:
    """Game records that pass typing, NULL and flag rules, with their positions."""
    return well_formed(type_games(game_feed, position), position, GAME_COLUMNS)


def accepted_games(
    typed: DataFrame,
    stored_games: DataFrame | None = None,
    position: Sequence[str] = FEED_POSITION,
    small_batch: bool = False,
    teams: DataFrame | None = None,
    from_table: bool = False,
) -> DataFrame:
    """The ``typed_games`` that a games load accepts, with their positions.

    Records clashing with a stored game on either key are skipped first;
    the rest are taken in arrival order, first wins on game id and natural
    key together. Position copies count once. ``small_batch`` narrows the
    stored keys to the batch's before the clash check (see
    ``insert_if_absent``). With ``teams``, records naming any other team are
    left out first, so that they hold no key against a later record. ``from_table`` tells that
    ``typed`` is read from a table, so that it needn't be written again while no stored games are compared with it.
    """
    if teams is not None:
        typed = with_known_teams(typed, teams)
    if stored_games is not None:
        typed = insert_if_absent(
            typed, stored_games, [GAME_KEY, GAME_NATURAL_KEY], small_batch=small_batch, span_by="season"
        )
    return first_on_all_keys(typed, [GAME_KEY, GAME_NATURAL_KEY], position, from_table=from_table and stored_games is None)


def load_teams(
    spark: SparkSession, team_feed: DataFrame, location: str, position: Sequence[str] = FEED_POSITION
) -> DataFrame:
    """Append the feed's new teams to the store; returns the appended rows.

    Malformed records are appended to the ``team_rejects`` quarantine table
    with their first error. The batch is checkpointed before the write so the
    append does not read the table it writes, and the returned rows stay
    valid afterwards.
    """
    stored = store.table_scan(spark, location, "teams")
    batch = teams_to_insert(team_feed, stored, position).checkpoint()
    store.quarantine_append(
        team_rejects(team_feed, position).withColumnsRenamed(dict(zip(position, FEED_POSITION))),
        location,
        "team_rejects",
        FEED_POSITION,
    )
    store.validated_append(batch, location, "teams")
    return batch


def load_team_files(spark: SparkSession, lines: DataFrame, location: str) -> DataFrame:
    """Append the new teams of CSV files, given as (feed_file, line_no, line); returns them.

    A file whose header lacks a needed field stores nothing and is listed in the
    ``refused_team_files`` quarantine table; the other files load all the same.
    """
    refused = feeds.missing_headers(lines, TEAM_FEED_HEADERS)
    store.quarantine_append(refused, location, "refused_team_files", ["feed_file", "missing_field"])
    complete = lines.join(refused.select("feed_file"), "feed_file", "left_anti")
    return load_teams(spark, feeds.parse_lines(complete, TEAM_FEED_HEADERS, DROP_POSITION), location, DROP_POSITION)


# What a games load does with an accepted game that names a team not stored:
# fail the load before writing anything, or set such games aside in the
# ``unknown_team_games`` quarantine table and store the rest.
RAISE = "raise"
QUARANTINE = "quarantine"


def load_games(
    spark: SparkSession,
    game_records: DataFrame,
    location: str,
    position: Sequence[str] = FEED_POSITION,
    unknown_teams: str = RAISE,
    small_batch: bool = False,
    files: DataFrame | None = None,
) -> DataFrame:
    """Append the accepted games of a feed to the store; returns them with positions.

    With ``unknown_teams="raise"`` an accepted game naming a team that is not
    stored fails the load before anything is written. With ``"quarantine"``
    all well-formed records naming such a team are written to the quarantine
    table and hold no key, so the stored games are the same however a feed is
    split into loads, and a reload adds nothing.

    The records read, parsed and inserted are counted per feed file on the way and
    kept in the store (``store.read_file_counts``). They are kept just before the games are
    appended, so if the load dies in between, its replay makes them true. ``files`` (feed_file)
    lists the landed files, for those without any record.
    """
    if unknown_teams not in (RAISE, QUARANTINE):
        raise ValueError(f"unknown_teams must be {RAISE!r} or {QUARANTINE!r}")
    stored = store.table_scan(spark, location, "games")
    teams = store.table_scan(spark, location, "teams")
    # Typing is the costly step, and the typed records are read several times.
    records = type_games(game_records, position).select(*position, *GAME_COLUMNS, "reject_reason")
    records = written(records, "typed-games")
    typed = well_formed(records, position, GAME_COLUMNS)
    stored = None if stored.isEmpty() else stored
    if unknown_teams == RAISE:
        accepted = accepted_games(typed, stored, position, small_batch=small_batch, from_table=True)
        raise_on_unknown_teams(accepted, teams)
    else:
        accepted = accepted_games(typed, stored, position, small_batch=small_batch, teams=teams, from_table=True)
        orphans = unknown_team_references(typed, teams, [*position, "game_id"])
        # The quarantine names positions as the games feed does, whatever the source.
        set_aside = orphans.select(
            *[F.col(p).alias(q) for p, q in zip(position, FEED_POSITION)], "game_id", "role", "team_id"
        )
        store.quarantine_append(set_aside, location, "unknown_team_games", [*FEED_POSITION, "role"])
    counts = written(file_counts(records, accepted, position, files), "file-counts")
    store.record_file_counts(counts, location)
    inserted = counts.agg(F.sum("records_inserted")).first()[0]
    store.validated_append(accepted, location, "games", inserted or 0)
    return accepted


def release_games(
    spark: SparkSession, game_records: DataFrame, location: str, position: Sequence[str] = FEED_POSITION
) -> DataFrame:
    """Load again those ``game_records`` that were set aside for an unknown team; returns the stored ones.

    Records whose teams have arrived since are stored under the rules of
    ``load_games``. The quarantine table keeps every record that was ever set aside.
    """
    aside = store.read_quarantine(spark, location, "unknown_team_games")
    aside = aside.select(*[F.col(q).alias(p) for p, q in zip(position, FEED_POSITION)])
    again = game_records.join(aside, list(position), "left_semi")
    return load_games(spark, again, location, position, unknown_teams=QUARANTINE)


def games_without_file(deliveries: DataFrame, teams: DataFrame, order: Sequence[str], feed_file: str) -> DataFrame:
    """The games that would be stored had the file ``feed_file`` never arrived.

    ``deliveries`` are all typed records ever delivered, with the columns ``order`` that they
    arrived in. Records that were skipped because of the file's games are accepted, and
    those that they displace go in turn, so all are accepted anew, in one pass.
    """
    rest = deliveries.where(F.col("feed_file") != F.lit(feed_file))
    return accepted_games(rest, None, order, teams=teams).select(*GAME_COLUMNS)


def corrected_games(games: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``games`` with season, scores and win flag from the latest delivery of each.

    ``deliveries`` are typed records with a sortable ``arrival``. One belongs to a game
    only if it agrees on the id and on the natural key. No game is added or lost.
    """
    identity = [*GAME_KEY, *GAME_NATURAL_KEY]
    values = F.struct(*[c for c in GAME_COLUMNS if c not in identity])
    latest = deliveries.groupBy(*identity).agg(F.max_by(values, "arrival").alias("latest"))
    stored = games.select(*identity, values.alias("stored"))
    newest = stored.join(latest, identity, "left").withColumn("newest", F.coalesce("latest", "stored"))
    return newest.select(*identity, "newest.*").select(*GAME_COLUMNS)


def run_pipeline(
    spark: SparkSession,
    team_feed: DataFrame,
    game_feed: DataFrame,
    location: str,
    reset: bool = False,
    unknown_teams: str = RAISE,
    position: Sequence[str] = FEED_POSITION,
) -> dict[str, DataFrame]:
    """Create (or, with ``reset``, empty) the store, load teams then games, report.

    The three reports (``head_to_head``, ``home_advantage`` and
    ``season_scoring``, with their defaults) are written to a new folder per
    run under ``{location}/reports/<name>`` and returned as read back.
    """
    from matchframe.plans import reports

    if reset:
        store.table_reset(spark, location)
    else:
        store.table_create(spark, location)
    load_teams(spark, team_feed, location, position)
    load_games(spark, game_feed, location, position, unknown_teams=unknown_teams)
    games = store.table_scan(spark, location, "games")
    teams = store.table_scan(spark, location, "teams")
    results = {
        "head_to_head": reports.head_to_head(games, teams),
        "home_advantage": reports.home_advantage(games, teams),
        "season_scoring": reports.season_scoring(games),
    }
    run_id = uuid.uuid4().hex[:12]
    out = {}
    for name, df in results.items():
        path = f"{location.rstrip('/')}/reports/{name}/run={run_id}"
        df.coalesce(1).write.parquet(path)
        out[name] = spark.read.parquet(path)
    return out
