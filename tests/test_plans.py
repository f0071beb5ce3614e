"""Physical plans: built-in operators only, no nested-loop joins, pruning reaches the scan."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from matchframe import jobs, session
from matchframe.operators.records import project_games
from matchframe.sources import store
from matchframe.specs import GAME_COLUMNS, GAME_FEED_HEADERS, GAMES_SCHEMA
from matchframe.streaming import files


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize(
    "name",
    ["head_to_head", "home_advantage", "season_scoring", "all_pairs_head_to_head", "season_standings",
     "team_game_appearances", "matchup_games", "game_rejects", "project_games", "new_games_only",
     "discarded_corrections", "approx_home_margin_quantiles", "approx_distinct_opponents"],
)
def test_no_python_and_no_nested_loops(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan


def test_season_filter_prunes_partitions(spark, folder):
    plan = _plan(jobs.season_scoring(spark, folder))
    assert "PartitionFilters: [isnotnull(season" in plan and "(season" in plan


def test_dimension_is_broadcast_and_reports_read_few_columns(spark, folder):
    plan = _plan(jobs.home_advantage(spark, folder))
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<home_team_id:bigint,pts_home:bigint,pts_away:bigint>" in plan


def test_typing_reads_only_loaded_fields(spark, folder):
    plan = _plan(jobs.game_rejects(spark, folder))
    assert "GAME_STATUS_TEXT" not in plan and "received_at" not in plan


def test_grouped_tallies_aggregate_before_the_shuffle(spark, folder):
    plan = _plan(jobs.home_game_counts(spark, folder))
    assert "partial_count" in plan


def test_small_batch_narrows_stored_keys_without_shuffling_them(spark, scratch):
    from pyspark.sql import functions as F

    from matchframe.operators.constraints import insert_if_absent

    path = f"{scratch}/stored"
    spark.range(200_000).select(
        F.col("id").alias("k1"), (F.col("id") % 977).alias("k2a"), (F.col("id") % 13).alias("k2b")
    ).write.parquet(path)
    stored = spark.read.parquet(path)
    # Made-up batch: clashes on either key, repeats, NULL keys and new keys.
    batch = spark.createDataFrame(
        [(5, 1, 1, "a"), (5, 1, 1, "b"), (300_000, 5, 5, "c"), (300_001, 976, 12, "d"),
         (None, 2, 2, "e"), (300_002, None, 3, "f"), (300_003, 976, 0, "g")],
        "k1 long, k2a long, k2b long, tag string",
    )
    keys = [["k1"], ["k2a", "k2b"]]
    narrowed = insert_if_absent(batch, stored, keys, small_batch=True)
    plain = insert_if_absent(batch, stored, keys)
    assert sorted(r["tag"] for r in narrowed.collect()) == sorted(r["tag"] for r in plain.collect()) == ["f"]
    plan = _plan(narrowed)
    assert plan.count("BroadcastHashJoin") >= 2 and "LeftSemi" in plan


def test_one_visiting_team_is_found_without_reading_all_row_groups(spark, scratch):
    """Each file holds other visitors of the same range of ids, so only Bloom filters can tell them apart."""
    rows = spark.range(20_000).selectExpr(
        "id AS game_id", "cast(date_add(DATE'2020-01-01', cast(id / 100 AS int)) AS string) AS game_date", "2020L AS season",
        "7L AS home_team_id", "(id % 50) * 1000 + cast(id / 2500 AS long) AS visitor_team_id",
        "1L AS pts_home", "2L AS pts_away", "0L AS home_team_wins",
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files, each with a row group
    store.clustered_write(rows, f"{scratch}/games")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    games = store.read_games(spark, f"{scratch}/games")
    visits = games.where("visitor_team_id = 25003")
    assert len(visits.collect()) == 50
    scan = visits._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 10_000


def test_an_old_game_among_new_ones_does_not_widen_the_scan_of_stored_keys(spark, scratch):
    from matchframe.operators import constraints
    from matchframe.operators.constraints import insert_if_absent

    # Ids and dates rise with the seasons 2000 to 2019.
    rows = spark.range(40_000).selectExpr(
        "id AS game_id", "cast(date_add(DATE'2000-01-01', cast(id * 365 / 2000 AS int)) AS string) AS game_date",
        "2000 + cast(id / 2000 AS long) AS season", "id % 30 AS home_team_id", "(id + 1) % 30 AS visitor_team_id",
        "1L AS pts_home", "2L AS pts_away", "0L AS home_team_wins",
    )
    store.clustered_write(rows, f"{scratch}/games")
    games = store.read_games(spark, f"{scratch}/games")
    known = rows.where("game_id IN (3, 39990)")
    new = known.selectExpr("game_id + 100000 AS game_id", "game_date", "season", "29L AS home_team_id", "29L AS visitor_team_id",
                           "pts_home", "pts_away", "home_team_wins")
    batch = spark.createDataFrame(known.union(new).collect(), known.schema)
    keys = [["game_id"], ["game_date", "home_team_id", "visitor_team_id"]]

    def stored_rows_in_range(**how):
        """Stored rows that pass the filters on the scan."""
        found = []
        for column, within in zip(["game_id", "game_date"], constraints._within_spans(batch.where("game_id < 50000"), ["game_id", "game_date"], **how)):
            found.append(games.where(within).select(column).count())
        return found

    assert max(stored_rows_in_range(span_by="season")) < 20 < 39_000 < min(stored_rows_in_range(span_by=None))
    plan = _plan(insert_if_absent(batch, games, keys, small_batch=True, span_by="season"))
    assert "PushedFilters: [Or(" in plan
    kept = insert_if_absent(batch, games, keys, small_batch=True, span_by="season")
    assert sorted(r["game_id"] for r in kept.collect()) == [100_003, 139_990]


def test_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_A_TASK", 3)
    rows = [("f", i, "1", f"2020-{i}", "2019", "1", "2", "5", "4", "1") for i in range(40)]
    feed = spark.createDataFrame(rows * 2, ["feed_file", "feed_line", *GAME_FEED_HEADERS])
    games = project_games(feed, ["feed_file", "feed_line"])
    assert games.count() == 40 and games.rdd.getNumPartitions() == 27
    assert store.clustered(games.select(*GAME_COLUMNS), "games").rdd.getNumPartitions() == 14


def test_a_task_sorts_few_rows_however_many_partitions_a_session_allows(spark, monkeypatch):
    tasks = spark.sparkContext.defaultParallelism + 5
    monkeypatch.setattr(session, "ROWS_A_TASK", 10)
    rows = [(i, f"2020-{i}", 2019, i, 1, 5, 4, 1) for i in range(10 * tasks)]
    with session.settings(spark, spark__sql__shuffle__partitions=500):
        games = spark.createDataFrame(rows, GAMES_SCHEMA)
        assert store.clustered(games, "games").rdd.getNumPartitions() == tasks
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_rows_of_known_number_are_not_counted_before_writing(spark):
    games = spark.createDataFrame([(1, "2020-01-01", 2019, 2, 3, 5, 4, 1)], GAMES_SCHEMA)
    unread = games.where(F.raise_error(F.lit("read")).isNull())
    assert store.clustered(unread, "games", rows=1).columns == GAMES_SCHEMA.names


def test_published_report_is_worked_out_by_all_tasks(spark, scratch):
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    files._publish(spark.range(0, 8, 1, 8).select(task("id").alias("task")), scratch, 0)
    assert spark.read.parquet(scratch).select("task").distinct().count() == 8


def test_corrections_know_how_many_games_they_write(spark, folder, monkeypatch):
    told, write = [], store.clustered_write
    monkeypatch.setattr(store, "clustered_write", lambda df, path, rows=None: told.append(rows) or write(df, path, rows))
    assert [jobs.apply_game_corrections(spark, folder).count()] == told
