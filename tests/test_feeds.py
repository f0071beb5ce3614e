"""CSV lines of the later game files parsed into header-addressed records."""

from matchframe.sources import feeds

HEADER = "GAME_ID,GAME_DATE_EST,HOME_TEAM_ID,VISITOR_TEAM_ID,SEASON,PTS_home,PTS_away,HOME_TEAM_WINS,GAME_STATUS_TEXT"


def _lines(spark, rows):
    return spark.createDataFrame(rows, "feed_file string, line_no bigint, line string")


def test_parse_lines_dialect(spark):
    # Made-up CSV lines covering quoting, CRLF, blank, short and long records.
    rows = [
        ("a.csv", 1, HEADER + "\r"),
        ("a.csv", 2, '1,2020-01-01,10,20,2019,100,90,1,"Final, ""OT"""\r'),
        ("a.csv", 3, "\r"),
        ("a.csv", 4, ""),
        ("a.csv", 5, "2,2020-01-02,10,20,2019"),
        ("a.csv", 6, "3,2020-01-03,10,20,2019,,,0,Final,extra,more"),
        ("a.csv", 7, '4,"2020-01-04",10,20,2019,1,2,0,""'),
        ("b.csv", 1, "GAME_ID,SEASON"),
        ("b.csv", 2, "5,2018"),
    ]
    out = feeds.parse_lines(_lines(spark, rows), feeds.DROP_HEADERS, ["feed_file", "line_no"])
    got = {(r["feed_file"], r["line_no"]): r.asDict() for r in out.collect()}
    assert set(got) == {("a.csv", 2), ("a.csv", 5), ("a.csv", 6), ("a.csv", 7), ("b.csv", 2)}
    assert got[("a.csv", 2)]["GAME_STATUS_TEXT"] == 'Final, "OT"'
    assert got[("a.csv", 2)]["HOME_TEAM_WINS"] == "1"
    short = got[("a.csv", 5)]
    assert short["SEASON"] == "2019" and short["PTS_home"] is None and short["GAME_STATUS_TEXT"] is None
    assert got[("a.csv", 6)]["PTS_home"] == "" and got[("a.csv", 6)]["GAME_STATUS_TEXT"] == "Final"
    assert got[("a.csv", 7)]["GAME_DATE_EST"] == "2020-01-04" and got[("a.csv", 7)]["GAME_STATUS_TEXT"] == ""
    other = got[("b.csv", 2)]
    assert other["GAME_ID"] == "5" and other["SEASON"] == "2018" and other["HOME_TEAM_ID"] is None


def test_long_quoted_field(spark):
    note = '"' + ("x" * 20000) + '"'
    rows = [("a.csv", 1, HEADER), ("a.csv", 2, "1,2020-01-01,10,20,2019,100,90,1," + note)]
    out = feeds.parse_lines(_lines(spark, rows), feeds.DROP_HEADERS, ["feed_file", "line_no"]).collect()
    assert len(out[0]["GAME_STATUS_TEXT"]) == 20000


def test_whole_files_match_lines(spark, scratch):
    text = HEADER + "\r\n" + "1,2020-01-01,10,20,2019,100,90,1,Final\r\n\r\n" + '2,2020-01-02,10,20,2019,"9""9",90,0,x\r\n'
    with open(f"{scratch}/drop_1.csv", "w", newline="") as f:
        f.write(text)
    out = feeds.csv_records(spark, scratch, feeds.DROP_HEADERS).orderBy("line_no").collect()
    assert [(r["feed_file"], r["line_no"], r["GAME_ID"], r["PTS_home"]) for r in out] == [
        ("drop_1.csv", 2, "1", "100"),
        ("drop_1.csv", 4, "2", '9"9'),
    ]


def test_split_reads_number_lines_exactly(spark, scratch):
    # Made-up game lines, enough of them that each file is read in many splits.
    for k, n in ((1, 3000), (2, 1700)):
        with open(f"{scratch}/drop_{k}.csv", "w", newline="") as f:
            f.write(HEADER + "\n")
            for i in range(n):
                sep = "\r\n" if i % 7 == 0 else "\n"
                f.write(f"{k}{i:05d},2020-01-01,10,20,2019,{i},90,1,Final{sep}")
                if i % 500 == 0:
                    f.write("\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = feeds.scanned_lines(spark.read.option("lineSep", "\n").text(scratch))
        assert lines.rdd.getNumPartitions() > 20
        split = feeds.csv_records(spark, scratch, feeds.DROP_HEADERS)
        got = sorted((r["feed_file"], r["line_no"], r["GAME_ID"]) for r in split.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = []
    for name in ("drop_1.csv", "drop_2.csv"):
        with open(f"{scratch}/{name}") as f:
            texts = f.read().split("\n")
        want += [(name, i, text.split(",")[0]) for i, text in enumerate(texts, 1) if i > 1 and text]
    assert len(got) == 4700
    assert got == want
