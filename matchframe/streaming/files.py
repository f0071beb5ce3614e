"""Structured Streaming over landed CSV game files and over the stored games.

Later game files land in a folder as CSV text. ``incremental_game_load``
reads them as a file stream, a bounded number of files per micro-batch in
modification-time order, and applies the games load to each batch inside
``foreachBatch``: type, drop malformed records, first wins on both keys
against everything stored so far, check team references, append. It keeps
no streaming state: the stored table is the record of seen keys, so a
replayed batch or a file delivered twice adds nothing, and a restart from
the checkpoint resumes at the first uncommitted batch.

The stored games table, itself a folder of Parquet files that grows by
appends, is read as a stream for reports kept current: grouped sums and
counts live in the stream's state store (checkpointed), and each trigger
rewrites the small report table from the complete aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.expressions import round_half_away
from matchframe.operators.records import game_rejects
from matchframe.plans import loads
from matchframe.session import listing_tasks, settings
from matchframe.sources import feeds, store
from matchframe.specs import DROP_POSITION, GAME_FEED_HEADERS, GAMES_SCHEMA


# Bytes of files per micro-batch. Each batch pays one games load (a few dozen jobs and a scan of
# the stored keys), so small files are taken together, however many have landed.
BYTES_PER_TRIGGER = 1 << 30

# Columns of the reports that streams keep current.
SEASON_REPORT = "season long, avg_combined_score double, avg_home_score double, avg_away_score double"
LEADERBOARD = (
    "home_team_id long, team string, home_games_played long, "
    "avg_home_pts double, avg_opponent_pts double, avg_home_margin double"
)


def landed_lines(
    spark: SparkSession, landing: str, files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the landed files' lines, as ``feeds.scanned_lines`` gives them.

    Files are taken oldest first by modification time, ``files_per_trigger`` per
    micro-batch or, by default, about ``BYTES_PER_TRIGGER``. A large file is read in splits by many tasks.
    """
    lines = spark.readStream.format("text").option("lineSep", "\n")
    if files_per_trigger is None:
        lines = lines.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    else:
        lines = lines.option("maxFilesPerTrigger", files_per_trigger)
    return feeds.scanned_lines(lines.load(landing))


def landed_records(batch: DataFrame, strict: bool) -> DataFrame:
    """Header-addressed text records of one micro-batch of ``landed_lines``.

    A file is never divided between micro-batches, so its header is at hand. With
    ``strict``, reading a record of a file that lacks a needed header fails.
    """
    return feeds.parse_lines(feeds.join_lines(feeds.number_lines(batch)), GAME_FEED_HEADERS, DROP_POSITION, strict=strict)


def _run(spark: SparkSession, writer, checkpoint: str) -> None:
    # A stream keeps the settings that it was started with.
    with settings(spark, **listing_tasks(spark)):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def incremental_game_load(
    spark: SparkSession,
    landing: str,
    location: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    unknown_teams: str = loads.RAISE,
) -> DataFrame:
    """Load the landed game files into the store's games table, batch by batch.

    Processes every file not yet committed under ``checkpoint`` and returns
    the games table. Each micro-batch is one games load (``load_games``):
    first wins in (feed_file, line_no) order against all stored games. A file
    whose header lacks a needed field fails the batch, and an unknown team raises
    before the batch is written (or, with ``unknown_teams="quarantine"``, is set aside).
    """

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        loads.load_games(
            spark,
            landed_records(batch, strict=True),
            location,
            DROP_POSITION,
            unknown_teams=unknown_teams,
            small_batch=True,
            files=batch.select("feed_file"),
        )

    writer = landed_lines(spark, landing, files_per_trigger).writeStream.foreachBatch(load_batch)
    _run(spark, writer, checkpoint)
    return store.table_scan(spark, location, "games")


def stream_game_rejects(
    spark: SparkSession,
    landing: str,
    location: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Append the malformed records of the landed files to the store's ``game_rejects`` quarantine.

    A record is appended once per position, so a replayed micro-batch adds nothing.
    Returns the quarantine table, empty before the first file.
    """
    columns = [*DROP_POSITION, "GAME_ID", "reason"]

    def set_aside(batch: DataFrame, batch_id: int) -> None:
        rejects = game_rejects(landed_records(batch, strict=False), DROP_POSITION).select(*columns)
        store.quarantine_append(rejects, location, "game_rejects", DROP_POSITION)

    _run(spark, landed_lines(spark, landing, files_per_trigger).writeStream.foreachBatch(set_aside), checkpoint)
    if not store.exists(spark, f"{location}/quarantine/game_rejects"):
        return spark.createDataFrame([], "feed_file string, line_no long, GAME_ID string, reason string")
    return store.read_quarantine(spark, location, "game_rejects")


def stored_games_stream(spark: SparkSession, games_path: str) -> DataFrame:
    """The stored games table as a stream of appended rows."""
    return spark.readStream.schema(GAMES_SCHEMA).parquet(games_path)


def _publish(df: DataFrame, result: str, batch_id: int) -> None:
    """Write one trigger's report under ``result`` as its own batch folder.

    A replayed batch rewrites only the folder that batch id wrote before. The rows are shuffled into
    one file, as ``coalesce`` would have one task keep the state of all partitions.
    """
    df.repartition(1).write.mode("overwrite").parquet(f"{result.rstrip('/')}/batch={batch_id}")


def latest_report(spark: SparkSession, result: str, schema: str) -> DataFrame:
    """The report of the last trigger (the highest batch folder); empty before the first one."""
    if not store.exists(spark, result):
        return spark.createDataFrame([], schema)
    reports = spark.read.parquet(result)
    last = reports.agg(F.max("batch")).first()[0]
    return reports.filter(F.col("batch") == F.lit(last)).drop("batch")


def season_scoring_stream(
    spark: SparkSession,
    games_path: str,
    result: str,
    checkpoint: str,
    min_season: int = 2004,
) -> DataFrame:
    """Keep ``season_scoring`` current at ``result`` for games appended since the last run.

    The state holds a sum and count per season, so a late game for an old
    season still counts. Returns the report, ascending by season.
    """
    games = stored_games_stream(spark, games_path)
    scored = games.filter(
        (F.col("season") >= F.lit(min_season))
        & F.col("pts_home").isNotNull()
        & F.col("pts_away").isNotNull()
    )
    agg = scored.groupBy("season").agg(
        F.avg(F.col("pts_home") + F.col("pts_away")).alias("c"),
        F.avg("pts_home").alias("h"),
        F.avg("pts_away").alias("a"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        _publish(
            batch.select(
                "season",
                round_half_away(F.col("c")).alias("avg_combined_score"),
                round_half_away(F.col("h")).alias("avg_home_score"),
                round_half_away(F.col("a")).alias("avg_away_score"),
            ),
            result,
            batch_id,
        )

    _run(spark, agg.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return latest_report(spark, result, SEASON_REPORT).orderBy("season")


def home_advantage_stream(
    spark: SparkSession,
    games_path: str,
    teams: DataFrame,
    result: str,
    checkpoint: str,
    more_than: int = 50,
    k: int = 5,
) -> DataFrame:
    """Keep the ``home_advantage`` leaderboard current at ``result``.

    The state holds per home team its game count and the sums behind the
    three means; each trigger joins the per-team rows to the team nicknames
    and keeps the top ``k``. Returns the leaderboard in rank order.
    """
    games = stored_games_stream(spark, games_path)
    agg = games.groupBy("home_team_id").agg(
        F.count(F.lit(1)).alias("home_games_played"),
        F.avg("pts_home").alias("h"),
        F.avg("pts_away").alias("o"),
        F.avg(F.col("pts_home") - F.col("pts_away")).alias("m"),
    )
    rank = [F.desc_nulls_last("avg_home_margin"), F.asc("home_team_id")]

    def publish(batch: DataFrame, batch_id: int) -> None:
        names = teams.select(F.col("team_id").alias("home_team_id"), F.col("nickname").alias("team"))
        board = (
            batch.filter(F.col("home_games_played") > F.lit(more_than))
            .join(names, "home_team_id", "inner")
            .select(
                "home_team_id",
                "team",
                "home_games_played",
                round_half_away(F.col("h")).alias("avg_home_pts"),
                round_half_away(F.col("o")).alias("avg_opponent_pts"),
                round_half_away(F.col("m")).alias("avg_home_margin"),
            )
            .orderBy(*rank)
            .limit(k)
        )
        _publish(board, result, batch_id)

    _run(spark, agg.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return (
        latest_report(spark, result, LEADERBOARD)
        .orderBy(*rank)
        .select("team", "home_games_played", "avg_home_pts", "avg_opponent_pts", "avg_home_margin")
    )
