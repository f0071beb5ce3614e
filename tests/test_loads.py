"""Loads into a store: typing, quarantine, first wins, reloads, unknown teams."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from matchframe import catalog, session
from matchframe.operators import constraints
from matchframe.operators.constraints import UnknownTeamError
from matchframe.operators.records import MissingHeaderError
from matchframe.plans import loads
from matchframe.sources import store

TEAM_SCHEMA = (
    "LEAGUE_ID string, TEAM_ID string, ABBREVIATION string, NICKNAME string, CITY string, "
    "ARENA string, ARENACAPACITY string, feed_file string, feed_line bigint"
)
GAME_SCHEMA = (
    "GAME_DATE_EST string, GAME_ID string, GAME_STATUS_TEXT string, HOME_TEAM_ID string, "
    "VISITOR_TEAM_ID string, SEASON string, PTS_home string, PTS_away string, HOME_TEAM_WINS string, "
    "feed_file string, feed_line bigint"
)


def team_feed(spark):
    # Made-up team records, including malformed and repeated ones.
    return spark.createDataFrame(
        [
            ("00", "10", "AAA", "Ants", "Acity", "Arena, \"A\"", "18000", "t.csv", 2),
            ("00", "20", "BBB", " Bees", "", None, "", "t.csv", 3),
            ("00", "30", "CCC", "Cats", "Ccity", "", "17000.0", "t.csv", 4),
            ("00", "10", "AAA", "Other", "Acity", "", "1", "t.csv", 5),
            ("00", "x40", "DDD", "Dogs", "Dcity", "", "", "t.csv", 6),
            ("00", "+0050", "EEE", None, None, None, None, "t.csv", 7),
            ("00", "60", "AAA", "Ants", "Fcity", None, " 900 ", "t.csv", 8),
        ],
        TEAM_SCHEMA,
    )


def game_feed(spark, rows):
    return spark.createDataFrame(
        [(d, gid, "Final", h, v, s, ph, pa, w, "g.csv", i + 2) for i, (d, gid, h, v, s, ph, pa, w) in enumerate(rows)],
        GAME_SCHEMA,
    )


GOOD = [
    ("2020-01-01 00:00:00", "001", "10", "20", "2019", "100", "90.5", "1"),
    ("2020-01-01", "002", "10", "20", "2019", "1", "2", "0"),  # same natural key, new id: skipped
    ("2020-01-02 00:00:00", "003", "20", "10", "2019", "", "88", "0"),
    ("2020-01-03 00:00:00", "001", "60", "10", "2019", "1", "2", "0"),  # id taken: skipped
    ("2020-01-04 00:00:00", "004", "60", "10", "2019", "abc", "2", "0"),  # malformed score
    ("2020-01-05 00:00:00", "005", "60", "10", "2019", "1", "2", "2"),  # bad flag
]


def test_load_teams(spark, scratch):
    store.table_create(spark, scratch)
    loads.load_teams(spark, team_feed(spark), scratch)
    teams = {r["team_id"]: r for r in store.table_scan(spark, scratch, "teams").collect()}
    assert sorted(teams) == [10, 20, 60]
    assert teams[10]["nickname"] == "Ants" and teams[10]["arena"] == 'Arena, "A"'
    assert teams[20]["nickname"] == " Bees" and teams[20]["city"] == "" and teams[20]["arena_capacity"] is None
    assert teams[60]["arena_capacity"] == 900
    rejects = {r["feed_line"]: r["reason"] for r in store.read_quarantine(spark, scratch, "team_rejects").collect()}
    assert rejects == {4: "bad_capacity", 6: "bad_team_id", 7: "missing_field"}
    before = store.table_scan(spark, scratch, "teams").collect()
    loads.load_teams(spark, team_feed(spark), scratch)
    assert sorted(store.table_scan(spark, scratch, "teams").collect()) == sorted(before)
    assert store.read_quarantine(spark, scratch, "team_rejects").count() == 3


def _store_with_teams(spark, scratch):
    store.table_create(spark, scratch)
    loads.load_teams(spark, team_feed(spark), scratch)


def test_load_games_and_reload(spark, scratch):
    _store_with_teams(spark, scratch)
    loads.load_games(spark, game_feed(spark, GOOD), scratch)
    games = {r["game_id"]: r for r in store.table_scan(spark, scratch, "games").collect()}
    assert sorted(games) == [1, 3]
    assert games[1]["pts_away"] == 90 and games[1]["game_date"] == "2020-01-01"
    assert games[3]["pts_home"] is None
    loads.load_games(spark, game_feed(spark, GOOD), scratch)
    assert store.table_scan(spark, scratch, "games").count() == 2


def test_unknown_team_fails_before_writing(spark, scratch):
    _store_with_teams(spark, scratch)
    rows = GOOD + [("2020-02-01 00:00:00", "009", "10", "30", "2019", "1", "2", "0")]
    with pytest.raises(UnknownTeamError):
        loads.load_games(spark, game_feed(spark, rows), scratch)
    assert store.table_scan(spark, scratch, "games").count() == 0
    loads.load_games(spark, game_feed(spark, rows), scratch, unknown_teams=loads.QUARANTINE)
    assert sorted(r["game_id"] for r in store.table_scan(spark, scratch, "games").collect()) == [1, 3]
    set_aside = store.read_quarantine(spark, scratch, "unknown_team_games").collect()
    assert [(r["game_id"], r["role"], r["team_id"]) for r in set_aside] == [(9, "visitor", 30)]


def test_missing_header_raises(spark, scratch):
    _store_with_teams(spark, scratch)
    feed = game_feed(spark, GOOD).drop("PTS_away")
    with pytest.raises(MissingHeaderError):
        loads.load_games(spark, feed, scratch)


def test_reset_and_create(spark, scratch):
    _store_with_teams(spark, scratch)
    loads.load_games(spark, game_feed(spark, GOOD), scratch)
    store.table_create(spark, scratch)
    assert store.table_scan(spark, scratch, "games").count() == 2
    store.table_reset(spark, scratch)
    counts = {r["table_name"]: r["row_count"] for r in store.row_counts(spark, scratch).collect()}
    assert counts == {"teams": 0, "games": 0}
    schema = store.table_scan(spark, scratch, "games").schema
    assert schema["season"].dataType.simpleString() == "bigint"


def test_clustered_write_prunes_seasons(spark, scratch):
    _store_with_teams(spark, scratch)
    loads.load_games(spark, game_feed(spark, GOOD), scratch)
    path = f"{scratch}/clustered"
    store.clustered_write(store.table_scan(spark, scratch, "games"), path)
    back = store.read_games(spark, path)
    assert sorted(back.collect()) == sorted(store.table_scan(spark, scratch, "games").collect())
    plan = back.filter(F.col("season") == 2019)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(season" in plan


@pytest.mark.parametrize("split", [False, True])
def test_unknown_team_records_hold_no_key_however_a_feed_is_split(spark, scratch, split):
    feed = game_feed(spark, GOOD)
    store.table_create(spark, scratch)
    teams = feed.select(F.col("HOME_TEAM_ID").alias("id")).union(feed.select("VISITOR_TEAM_ID")).distinct()
    rows = teams.select(F.trim("id").cast("long").alias("team_id"), *[F.lit("x").alias(c) for c in ("abbreviation", "nickname", "city", "arena")], F.lit(1).cast("long").alias("arena_capacity"))
    store.validated_append(rows, scratch, "teams")
    # An earlier record with the same ids that names a team nobody knows.
    blocked = feed.withColumn("HOME_TEAM_ID", F.lit("999")).withColumn("feed_file", F.lit("0000.csv"))
    for part in [blocked, feed] if split else [blocked.unionByName(feed)]:
        loads.load_games(spark, part, scratch, unknown_teams=loads.QUARANTINE)
    ids = {r["game_id"] for r in store.table_scan(spark, scratch, "games").collect()}
    assert ids == {1, 3}  # as when the feed is loaded alone


def test_reset_empties_the_store_in_dynamic_overwrite_mode(spark, scratch):
    test_unknown_team_records_hold_no_key_however_a_feed_is_split(spark, scratch, False)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        store.table_reset(spark, scratch)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert store.table_scan(spark, scratch, "games").count() == 0


def test_replay_completes_a_commit_that_stopped_half_way(spark, tmp_path):
    rows = [(f"{2000 + i}-01-01", str(i), "10", "20", str(2000 + i), "1", "2", "0") for i in range(6)]
    rows.append(("2003-01-01", "77", "10", "20", "2003", "5", "6", "1"))  # natural key of game 3
    whole, broken = str(tmp_path / "whole"), str(tmp_path / "broken")
    for location in (whole, broken):
        _store_with_teams(spark, location)
    loads.load_games(spark, game_feed(spark, rows), whole)
    # A file commit moves finished files one after another; only every second one arrived.
    for file in sorted(Path(whole, "games").glob("season=*/*.parquet"))[::2]:
        folder = Path(broken, "games", file.parent.name)
        folder.mkdir(exist_ok=True)
        shutil.copy(file, folder)
    assert 0 < store.table_scan(spark, broken, "games").count() < 6
    loads.load_games(spark, game_feed(spark, rows), broken)
    complete, replayed = (sorted(store.table_scan(spark, x, "games").collect()) for x in (whole, broken))
    assert replayed == complete and len(complete) == 6


def test_refresh_loads_a_folder_anew(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    first = catalog.store_location(spark, folder)
    assert catalog.store_location(spark, folder) == first
    catalog.refresh(spark, folder)
    assert catalog.store_location(spark, folder) != first


def test_a_first_load_writes_its_typed_records_once(spark, scratch, monkeypatch):
    copies = {}

    def written(df, label):
        table = session.written(df, label)
        copies[label] = table.count()
        return table

    monkeypatch.setattr(constraints, "written", written)
    monkeypatch.setattr(constraints, "MOST_BROADCAST", 0)
    _store_with_teams(spark, scratch)
    # Made-up games; the second repeats an id.
    rows = [("2020-01-01", "1", "10", "60", "2019", "90", "80", "1"), ("2020-01-02", "1", "60", "10", "2019", "90", "80", "1")]
    rows.append(("2020-01-03", "2", "10", "60", "2019", "90", "80", "1"))
    loads.load_games(spark, game_feed(spark, rows), scratch)
    assert sorted(r["game_id"] for r in store.table_scan(spark, scratch, "games").collect()) == [1, 2]
    assert "arrivals" not in copies and copies["suspects"] == 2
