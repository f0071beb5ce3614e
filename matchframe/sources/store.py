"""The store: typed ``teams`` and ``games`` Parquet tables under one folder.

``teams`` is a plain Parquet table. ``games`` is partitioned by season and,
within a season, sorted by game date then home team, so season filters prune
whole folders and date filters skip row groups by their statistics. Filters on either
team skip row groups by Bloom filters.
Tables are always read with their declared schema, so ``season`` stays
bigint and an empty table is still readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchframe.session import tasks_for
from matchframe.specs import GAME_COLUMNS, GAMES_SCHEMA, TEAM_COLUMNS, TEAMS_SCHEMA

TABLES: dict[str, StructType] = {"teams": TEAMS_SCHEMA, "games": GAMES_SCHEMA}
PARTITION_BY: dict[str, list[str]] = {"teams": [], "games": ["season"]}
SORT_BY: dict[str, list[str]] = {
    "teams": ["team_id"],
    "games": ["season", "game_date", "home_team_id"],
}


# What each games load counted per feed file.
FILE_COUNTS = "feed_file string, records_read long, records_parsed long, records_inserted long"


def table_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}"


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def _empty(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], TABLES[table])


# Columns that games are looked up by although they are not sorted by them. Their row groups get
# Bloom filters, sized for this many teams.
LOOKED_UP = ["home_team_id", "visitor_team_id"]
TEAMS_A_ROW_GROUP = 1_000


def _writer(df: DataFrame, table: str, mode: str):
    w = df.write.mode(mode)
    if table == "games":
        for column in LOOKED_UP:
            w = w.option(f"parquet.bloom.filter.enabled#{column}", "true")
            w = w.option(f"parquet.bloom.filter.expected.ndv#{column}", TEAMS_A_ROW_GROUP)
    if PARTITION_BY[table]:
        w = w.partitionBy(*PARTITION_BY[table])
    return w


def table_create(spark: SparkSession, location: str) -> None:
    """Create each missing table, empty and typed; an existing table is left alone."""
    for table in TABLES:
        path = table_path(location, table)
        if not exists(spark, path):
            _writer(_empty(spark, table), table, "ignore").parquet(path)


def table_reset(spark: SparkSession, location: str) -> None:
    """Discard all stored rows for a full reload; columns and types stay declared."""
    for table in TABLES:
        # A session may overwrite only the partitions that are written, which are none here.
        writer = _writer(_empty(spark, table), table, "overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(table_path(location, table))
    counts = table_path(location, "file_counts")
    if exists(spark, counts):
        spark.createDataFrame([], FILE_COUNTS).write.mode("overwrite").parquet(counts)


def table_scan(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read a stored table with its declared schema and column order."""
    columns = TEAM_COLUMNS if table == "teams" else GAME_COLUMNS
    return spark.read.schema(TABLES[table]).parquet(table_path(location, table)).select(*columns)


def clustered(df: DataFrame, table: str, rows: int | None = None) -> DataFrame:
    """Lay rows out for the table's access paths.

    Range partitioning on the sort columns (sampled, so balanced however the
    keys are skewed) gives each task a contiguous slice of seasons and dates;
    sorting within the task orders the files' row groups. A partition count is given
    only for very many rows, to bound what a task sorts; otherwise adaptive execution coalesces
    the slices of a small batch instead of writing many tiny files. ``rows`` is about how many there are, if
    that is known; otherwise they are counted, which takes all the work behind ``df`` once more.
    """
    sort_by = SORT_BY[table]
    tasks = tasks_for(df.count() if rows is None else rows, df.sparkSession)
    return df.repartitionByRange(*tasks, *[F.col(c) for c in sort_by]).sortWithinPartitions(*sort_by)


def validated_append(df: DataFrame, location: str, table: str, rows: int | None = None) -> None:
    """Append an already validated batch in one write job.

    Validation happens before this call, so bad data writes nothing. A crash
    inside the job commit can leave part of the batch; replaying the load
    completes it, because stored rows win on every key. ``rows`` as in ``clustered``.
    """
    columns = TEAM_COLUMNS if table == "teams" else GAME_COLUMNS
    _writer(clustered(df.select(*columns), table, rows), table, "append").parquet(
        table_path(location, table)
    )


def _append_once(df: DataFrame, path: str, key: list[str]) -> None:
    """Append the rows of ``df`` whose ``key`` the table at ``path`` doesn't hold yet."""
    spark = df.sparkSession
    if exists(spark, path):
        df = df.join(spark.read.parquet(path).select(*key), list(key), "left_anti")
    df.write.mode("append").parquet(path)


def quarantine_append(df: DataFrame, location: str, name: str, key: list[str]) -> None:
    """Append set-aside records to the quarantine table ``name``, once per ``key``.

    Records already quarantined under the same key (a reload of the same
    feed) are not appended again.
    """
    _append_once(df, f"{location.rstrip('/')}/quarantine/{name}", key)


def record_file_counts(counts: DataFrame, location: str) -> None:
    """Keep what a games load counted per feed file; a file is counted at its first load only."""
    _append_once(counts, table_path(location, "file_counts"), ["feed_file"])


def read_file_counts(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(FILE_COUNTS).parquet(table_path(location, "file_counts"))


def read_quarantine(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/quarantine/{name}")


def clustered_write(df: DataFrame, path: str, rows: int | None = None) -> None:
    """Write a games table to the new folder ``path``, partitioned by season and
    sorted by date and home team within each season; an existing folder is an error. ``rows`` as in ``clustered``."""
    _writer(clustered(df.select(*GAME_COLUMNS), "games", rows), "games", "errorifexists").parquet(path)


def read_games(spark: SparkSession, path: str) -> DataFrame:
    """Read a games table written by ``clustered_write`` with its declared types."""
    return spark.read.schema(GAMES_SCHEMA).parquet(path).select(*GAME_COLUMNS)


def row_counts(spark: SparkSession, location: str) -> DataFrame:
    """One row per stored table with its row count, in one job."""
    parts = [
        table_scan(spark, location, t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
