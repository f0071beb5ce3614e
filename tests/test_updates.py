"""Later deliveries: team files, released games, corrections; streaks and ratings by hand."""

import datetime
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchframe import jobs
from matchframe.plans import audits, loads, reports
from matchframe.sources import feeds, store
from matchframe.specs import DROP_POSITION, GAME_FEED_HEADERS, GAMES_SCHEMA, TEAM_COLUMNS, TEAMS_SCHEMA
from matchframe.streaming import files

# All team, game and file texts in this module are made up for the tests.
TEAM_LINES = [
    ("a.csv", 1, "CITY,TEAM_ID,ABBREVIATION,NICKNAME,ARENA,ARENACAPACITY\r"),
    ("a.csv", 2, 'Acity,1,AAA,"The ""Ants""",Hall,900'),
    ("a.csv", 3, "Bcity,x,BBB,Bees,Hall,1"),
    ("b.csv", 1, "TEAM_ID,ABBREVIATION,NICKNAME,CITY,arena,ARENACAPACITY"),
    ("b.csv", 2, "2,BBB,Bees,Bcity,Hall,1"),
    ("c.csv", 1, "TEAM_ID,ABBREVIATION,NICKNAME,CITY,ARENA,ARENACAPACITY"),
    ("c.csv", 2, "1,CCC,Cats,Ccity,Hall,1"),
    ("c.csv", 3, "3,CCC,Cats,Ccity"),
    ("d.csv", 2, "4,DDD,Dogs,Dcity,Hall,1"),
]


def lines(spark, rows):
    return spark.createDataFrame(rows, "feed_file string, line_no long, line string")


def game_records(spark, *rows):
    header = ("g.csv", 1, ",".join(GAME_FEED_HEADERS))
    records = [header, *(("g.csv", i, row) for i, row in enumerate(rows, 2))]
    return feeds.parse_lines(lines(spark, records), GAME_FEED_HEADERS, DROP_POSITION)


def stored(spark, location, table):
    return sorted(tuple(r) for r in store.table_scan(spark, location, table).collect())


def test_team_files_load_unless_a_header_is_missing(spark, scratch):
    store.table_create(spark, scratch)
    for _ in range(2):
        loads.load_team_files(spark, lines(spark, TEAM_LINES), scratch)
        assert stored(spark, scratch, "teams") == [
            (1, "AAA", 'The "Ants"', "Acity", "Hall", 900),
            (3, "CCC", "Cats", "Ccity", None, None),
        ]
        refused = store.read_quarantine(spark, scratch, "refused_team_files").collect()
        assert sorted(r["missing_field"] for r in refused if r["feed_file"] == "b.csv") == ["ARENA"]
        assert len(refused) == 7


def test_csv_file_without_a_needed_header_fails(spark, scratch):
    with open(f"{scratch}/teams.csv", "w") as file:
        file.write("TEAM_ID,CITY\n1,Acity\n")
    assert feeds.csv_records(spark, scratch, ["CITY", "TEAM_ID"]).first()["CITY"] == "Acity"
    with pytest.raises(Exception, match="lacks the headers ARENA"):
        feeds.csv_records(spark, scratch, ["CITY", "ARENA"]).collect()


def test_set_aside_games_are_stored_once_their_team_arrives(spark, scratch):
    store.table_create(spark, scratch)
    loads.load_team_files(spark, lines(spark, TEAM_LINES[:3]), scratch)
    records = game_records(
        spark,
        "7,2020-01-01,2019,1,3,5,4,1",
        "7,2020-01-02,2019,1,1,5,4,1",
        "8,2020-01-03,2019,3,1,5,4,1",
        "9,2020-01-03,2019,3,1,6,4,1",
        "10,2020-01-04,2019,1,5,6,4,1",
    )
    loads.load_games(spark, records, scratch, DROP_POSITION, unknown_teams="quarantine")
    assert [g[0] for g in stored(spark, scratch, "games")] == [7]
    assert loads.release_games(spark, records, scratch, DROP_POSITION).count() == 0
    loads.load_team_files(spark, lines(spark, TEAM_LINES), scratch)
    assert [r["game_id"] for r in loads.release_games(spark, records, scratch, DROP_POSITION).collect()] == [8]
    assert loads.release_games(spark, records, scratch, DROP_POSITION).count() == 0
    assert [(g[0], g[1]) for g in stored(spark, scratch, "games")] == [(7, "2020-01-02"), (8, "2020-01-03")]


def test_corrections_take_the_latest_delivery_of_the_same_game(spark):
    games = spark.createDataFrame([(1, "d", 2019, 1, 2, 5, 4, 1), (2, "d", 2019, 2, 1, 5, 4, 1)], GAMES_SCHEMA)
    deliveries = [
        (1, "d", 2019, 1, 2, 5, 4, 1, 1),
        (1, "d", 2020, 1, 2, None, 9, 0, 3),
        (1, "d", 2019, 1, 2, 7, 7, 1, 2),
        (1, "e", 2019, 1, 2, 8, 8, 1, 4),
        (3, "d", 2019, 1, 2, 8, 8, 1, 5),
    ]
    typed = spark.createDataFrame(deliveries, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in GAMES_SCHEMA) + ", arrival int")
    got = sorted(tuple(r) for r in loads.corrected_games(games, typed).collect())
    assert got == [(1, "d", 2020, 1, 2, None, 9, 0), (2, "d", 2019, 2, 1, 5, 4, 1)]


def test_win_streaks(spark):
    rows = [
        (5, "2020-01-01", 2019, 1, 2, 0, 0, 1),
        (4, "01/02/2020", 2019, 2, 1, 0, 0, 0),
        (3, "2020-01-02T10:00", 2019, 1, 2, 0, 0, 0),
        (2, "2020-01-03", 2020, 1, 2, 0, 0, 1),
        (1, "2020-01-03", 2020, 2, 1, 0, 0, 0),
        (6, "2020-02-30", 2020, 1, 2, 0, 0, 1),
        (7, "2020-01-04", 2020, 1, 1, 0, 0, 1),
    ]
    got = {r["team_id"]: tuple(r)[1:] for r in reports.longest_win_streaks(spark.createDataFrame(rows, GAMES_SCHEMA)).collect()}
    day = lambda n: datetime.date(2020, 1, n)
    # Team 1 wins game 5, loses game 3, then wins games 4, 1 and 2.
    assert got == {1: (3, day(2), 4, day(3), 2), 2: (1, day(2), 3, day(2), 3)}


def test_ratings_solve_their_equations(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = {(r["season"], r["team_id"]): r for r in jobs.team_ratings(spark, folder).collect()}
    margins, met = {}, {}
    for g in jobs.exclude_self_games(spark, folder).where("pts_home is not null and pts_away is not null").collect():
        for team, other, margin in [
            (g["home_team_id"], g["visitor_team_id"], g["pts_home"] - g["pts_away"]),
            (g["visitor_team_id"], g["home_team_id"], g["pts_away"] - g["pts_home"]),
        ]:
            margins.setdefault((g["season"], team), []).append(margin)
            met.setdefault((g["season"], team), []).append(found[g["season"], other]["rating"])
    assert margins.keys() == found.keys()
    for key, row in found.items():
        assert row["games"] == len(margins[key])
        assert row["rating"] == pytest.approx(np.mean(margins[key]) + np.mean(met[key]), abs=1e-8)


def test_unlinked_groups_are_rated_apart(spark):
    rows = [(1, "d", 1, 1, 2, 10, 0, 1), (2, "d", 1, 3, 4, 0, 4, 0), (3, "d", 1, 4, 5, 3, 3, 0)]
    found = {r["team_id"]: r["rating"] for r in reports.team_ratings(spark.createDataFrame(rows, GAMES_SCHEMA)).collect()}
    assert found == pytest.approx({1: 105, 2: 95, 3: 100 - 8 / 3, 4: 100 + 4 / 3, 5: 100 + 4 / 3})


def test_team_files_of_a_folder(spark, data_dir):
    teams = jobs.load_team_files(spark, f"{data_dir}/odd")
    assert teams.columns == TEAM_COLUMNS
    assert teams.count() == teams.select("team_id").distinct().count() >= jobs.load_teams(spark, f"{data_dir}/odd").count()


def test_metrics_of_a_file_without_records(spark):
    files = [("g.csv", 1, ",".join(GAME_FEED_HEADERS)), ("g.csv", 2, "1,d,2019,1,2,5,4,1"), ("g.csv", 3, "x,d,2019,1,2,5,4,1"), ("h.csv", 1, "GAME_ID")]
    landed = lines(spark, files)
    records = feeds.parse_lines(landed, GAME_FEED_HEADERS, DROP_POSITION)
    accepted = loads.typed_games(records, DROP_POSITION)
    got = sorted(tuple(r) for r in audits.file_metrics(records, accepted, DROP_POSITION, landed).collect())
    assert got == [("g.csv", 2, 1, 1), ("h.csv", 0, 0, 0)]


def test_lines_are_counted_without_a_row_for_each(spark):
    reasons = {0: None, 1: "bad_win_flag", 2: "malformed_number"}
    rows = [("g.csv", i, reasons[i % 3]) for i in range(2, 1002)] + [("g.csv", 64, "bad_win_flag"), ("h.csv", 2, "missing_field")]
    typed = spark.createDataFrame(rows * 2, "feed_file string, feed_line long, reject_reason string")
    assert audits.seen_lines(typed, "feed_line").count() == 17
    accepted = typed.where("feed_line = 3").dropDuplicates()
    counts = audits.file_counts(typed, accepted, ["feed_file", "feed_line"])
    parsed = sum(i % 3 < 2 for i in range(2, 1002))
    assert sorted(map(tuple, counts.collect())) == [("g.csv", 1000, parsed, 1), ("h.csv", 1, 0, 0)]


def test_text_around_quotes_and_line_ends(spark):
    rows = [("f", 1, "A,B,C"), ("f", 2, '"a""b"cd,"x,y"z,"open\r\r')]
    found = feeds.parse_lines(lines(spark, rows), ["A", "B", "C"]).first()
    assert (found["A"], found["B"], found["C"]) == ('a"bcd', "x,yz", '"open\r')


def test_streams_over_nothing_give_empty_reports(spark, scratch):
    store.table_create(spark, f"{scratch}/store")
    os.mkdir(f"{scratch}/landing")
    games, teams = f"{scratch}/store/games", store.table_scan(spark, f"{scratch}/store", "teams")
    assert files.stream_game_rejects(spark, f"{scratch}/landing", f"{scratch}/rejects", f"{scratch}/c1").count() == 0
    assert files.season_scoring_stream(spark, games, f"{scratch}/seasons", f"{scratch}/c2").count() == 0
    assert files.home_advantage_stream(spark, games, teams, f"{scratch}/board", f"{scratch}/c3").count() == 0


def test_stream_of_files_read_in_splits(spark, scratch):
    location = f"{scratch}/store"
    store.table_create(spark, location)
    store.validated_append(spark.createDataFrame([(1, "A", "a", "c", "h", 1), (2, "B", "b", "c", "h", 1)], TEAMS_SCHEMA), location, "teams")
    os.mkdir(f"{scratch}/landing")
    for name in ("a.csv", "b.csv"):
        # The second file repeats the first under another name; every 100th record has a bad flag.
        with open(f"{scratch}/landing/{name}", "w") as f:
            f.write(",".join(GAME_FEED_HEADERS) + "\n")
            f.writelines(f"{i},2020-{i},2019,1,2,{i},90,{7 if i % 100 == 0 else 1}\n" for i in range(2, 1202))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        for _ in range(2):
            games = files.incremental_game_load(spark, f"{scratch}/landing", location, f"{scratch}/c1", files_per_trigger=1)
            rejects = files.stream_game_rejects(spark, f"{scratch}/landing", location, f"{scratch}/c2")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted(r["game_id"] for r in games.collect()) == [i for i in range(2, 1202) if i % 100]
    got = sorted((r["feed_file"], r["line_no"], r["GAME_ID"]) for r in rejects.collect())
    assert got == [(name, i, str(i)) for name in ("a.csv", "b.csv") for i in range(100, 1202, 100)]


def test_stream_fails_on_a_file_without_a_needed_header(spark, scratch):
    store.table_create(spark, f"{scratch}/store")
    os.mkdir(f"{scratch}/landing")
    with open(f"{scratch}/landing/a.csv", "w") as f:
        f.write("GAME_ID,SEASON\n1,2019\n")
    with pytest.raises(Exception, match="lacks the headers"):
        files.incremental_game_load(spark, f"{scratch}/landing", f"{scratch}/store", f"{scratch}/c")


def test_a_load_counts_its_files_once(spark, scratch):
    store.table_create(spark, scratch)
    teams = [(team, "AAA", "Ants", "Acity", None, None) for team in (1, 2)]
    store.validated_append(spark.createDataFrame(teams, TEAMS_SCHEMA), scratch, "teams")
    # Made-up files: a repeated game, a malformed one, one with a bad flag, one of an unknown team, and a file with a header alone.
    header = ",".join(GAME_FEED_HEADERS)
    text = [("a", 1, header), ("a", 2, "1,d,2019,1,2,5,4,1"), ("a", 3, "1,d,2019,1,2,5,4,1"), ("a", 4, "x,d,2019,1,2,5,4,1"),
            ("a", 5, "2,e,2019,1,2,5,4,7"), ("a", 6, "3,f,2019,1,9,5,4,1"), ("b", 1, header), ("c", 1, header), ("c", 2, "4,g,2019,2,1,5,4,1")]
    landed = lines(spark, text)

    def load(only):
        part = landed.where(F.col("feed_file").isin(only))
        records = feeds.parse_lines(part, GAME_FEED_HEADERS, DROP_POSITION)
        loads.load_games(spark, records, scratch, DROP_POSITION, unknown_teams="quarantine", files=part)

    load(["a", "b"])
    load(["a", "b", "c"])
    load(["c"])
    counts = sorted(tuple(r) for r in store.read_file_counts(spark, scratch).collect())
    assert counts == [("a", 5, 4, 1), ("b", 0, 0, 0), ("c", 1, 1, 1)]
    assert store.table_scan(spark, scratch, "games").count() == 2
    store.table_reset(spark, scratch)
    assert store.read_file_counts(spark, scratch).count() == 0


def test_small_files_are_streamed_together(spark, scratch):
    os.mkdir(f"{scratch}/landing")
    for i in range(25):
        with open(f"{scratch}/landing/{i}.csv", "w") as f:
            f.write(",".join(GAME_FEED_HEADERS) + f"\nx{i},d,2019,1,2,5,4,1\n")
    rejects = files.stream_game_rejects(spark, f"{scratch}/landing", scratch, f"{scratch}/checkpoint")
    assert sorted(r["GAME_ID"] for r in rejects.collect()) == sorted(f"x{i}" for i in range(25))
    assert [name for name in os.listdir(f"{scratch}/checkpoint/commits") if name.isdigit()] == ["0"]
