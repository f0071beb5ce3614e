"""Feed folders and the stored tables loaded from them.

A feed folder holds the landed feed tables ``team_feed``, ``game_feed`` and
``game_drops`` as Parquet. ``stored_tables`` loads the teams and games feeds
into a store under the shared folder (``spark.checkpoint.dir``) once per
Spark application and feed folder, and every later call reads that store, so
reports over the stored tables do not repeat the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators.records import type_games
from matchframe.plans import loads
from matchframe.session import fresh_dir
from matchframe.sources import feeds, store
from matchframe.specs import DROP_POSITION, FEED_POSITION, GAME_COLUMNS

_STORES: dict[tuple[str, str], str] = {}


def team_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_feed(spark, folder, "team_feed")


def game_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_feed(spark, folder, "game_feed")


def game_drops(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_feed(spark, folder, "game_drops")


def team_drops(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_feed(spark, folder, "team_drops")


def drop_records(spark: SparkSession, folder: str) -> DataFrame:
    """Header-addressed text records of the later game files (lines in a table)."""
    return feeds.parse_lines(game_drops(spark, folder), feeds.DROP_HEADERS, DROP_POSITION)


def typed_drop_records(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed typed records of the later game files, with (feed_file, line_no)."""
    typed = type_games(drop_records(spark, folder), DROP_POSITION)
    return typed.filter(F.col("reject_reason").isNull()).select(*DROP_POSITION, *GAME_COLUMNS)


def load_store(spark: SparkSession, folder: str, location: str) -> str:
    """Create a store at ``location`` and load the folder's teams, then games, into it.

    Games naming a team the teams load skipped are set aside in the store's
    quarantine rather than failing the load: the feeds carry teams whose only
    record is malformed, and their games would otherwise block every load.
    """
    store.table_create(spark, location)
    loads.load_teams(spark, team_feed(spark, folder), location)
    loads.load_games(spark, game_feed(spark, folder), location, unknown_teams=loads.QUARANTINE)
    return location


def load_updated_store(spark: SparkSession, folder: str) -> str:
    """A new store with the folder's feeds and then its later game files loaded."""
    location = load_store(spark, folder, fresh_dir(spark, "store"))
    drops, files = drop_records(spark, folder), game_drops(spark, folder)
    loads.load_games(spark, drops, location, DROP_POSITION, unknown_teams=loads.QUARANTINE, files=files)
    return location


def store_location(spark: SparkSession, folder: str) -> str:
    """The store loaded from ``folder`` in this application, loading it on first use."""
    key = (spark.sparkContext.applicationId, folder.rstrip("/"))
    location = _STORES.get(key)
    if location is None:
        location = load_store(spark, folder, fresh_dir(spark, "store"))
        _STORES[key] = location
    return location


def refresh(spark: SparkSession, folder: str) -> None:
    """Load ``folder`` anew at its next use, for instance after its feeds have grown."""
    _STORES.pop((spark.sparkContext.applicationId, folder.rstrip("/")), None)


def stored_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(teams, games)`` as the loads store them from ``folder``'s feeds."""
    location = store_location(spark, folder)
    return store.table_scan(spark, location, "teams"), store.table_scan(spark, location, "games")


def stored_games(spark: SparkSession, folder: str) -> DataFrame:
    return stored_tables(spark, folder)[1]


def stored_teams(spark: SparkSession, folder: str) -> DataFrame:
    return stored_tables(spark, folder)[0]

