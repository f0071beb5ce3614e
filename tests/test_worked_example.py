"""Two small made-up CSV feeds, loaded and reported on; every expected row is worked out by hand."""

import pytest

from matchframe.operators import records, relational
from matchframe.plans import audits, loads, reports
from matchframe.sources import feeds, store
from matchframe.specs import DROP_POSITION, GAME_FEED_HEADERS, TEAM_FEED_HEADERS

TEAMS = """TEAM_ID,ABBREVIATION,NICKNAME,CITY,ARENA,ARENACAPACITY
1,AAA,Ants,Alton,North Hall,18000
2,BBB,Bees,Brook,,
3,CCC,Cats,Crest,The Den,0"""

GAMES = """GAME_ID,GAME_DATE_EST,SEASON,HOME_TEAM_ID,VISITOR_TEAM_ID,PTS_home,PTS_away,HOME_TEAM_WINS
1,2004-11-01 00:00:00,2004,1,2,100.0,90.0,1
2,2004-11-01,2004,1,2,1,2,0
2,2004-11-02,2004,2,1,99.9,101,0
1,2004-11-03,2004,1,2,1,2,0
3,2004-11-03,2004,1,2,,,0
4,2005-11-01,2005,1,3,110,,1
5,2003-11-01,2003,1,3,80,85,0
6,2006-11-01,2006,1,1,1e2,96,1
7,2006-11-02,2006,2,3,90,80,2
7,2006-11-02,2006,2,3,90,80,1
8,2006-11-03,2006,2,3,abc,80,1
9,2005-11-01,2005,1,3,1,2,0"""


def parsed(spark, text, headers):
    lines = [("made-up.csv", i, line) for i, line in enumerate(text.split("\n"), 1)]
    return feeds.parse_lines(spark.createDataFrame(lines, "feed_file string, line_no long, line string"), headers, DROP_POSITION)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("worked"))
    store.table_create(spark, location)
    loads.load_teams(spark, parsed(spark, TEAMS, TEAM_FEED_HEADERS), location, DROP_POSITION)
    loads.load_games(spark, parsed(spark, GAMES, GAME_FEED_HEADERS), location, DROP_POSITION)
    return store.table_scan(spark, location, "games"), store.table_scan(spark, location, "teams")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reports_in_order(stored):
    games, teams = stored
    assert rows(reports.head_to_head(games, teams, "AAA", "BBB")) == [(2, 1, 3)]
    board = [tuple(r) for r in reports.home_advantage(games, teams, more_than=1).collect()]
    assert board == [("Bees", 2, 94.5, 90.5, 4.0), ("Ants", 5, 97.5, 90.33, 3.0)]
    assert [r[0] for r in reports.home_advantage(games, teams, more_than=2).collect()] == ["Ants"]
    scoring = [tuple(r) for r in reports.season_scoring(games).collect()]
    assert scoring == [(2004, 195.0, 99.5, 95.5), (2006, 183.0, 95.0, 88.0)]


def test_tallies(stored):
    games, teams = stored
    assert rows(relational.count_rows(games)) == [(7,)]
    assert rows(relational.busy_home_teams(games, 2).select("home_team_id")) == [(1,)]
    assert rows(relational.top_home_margins(games, 1).select("home_team_id")) == [(2,)]
    assert rows(relational.scored_games(games).select("game_id")) == [(1,), (2,), (5,), (6,), (7,)]
    assert rows(relational.games_from_season(games, 2005).select("game_id")) == [(4,), (6,), (7,)]
    assert rows(relational.exclude_self_games(games).select("game_id")) == [(1,), (2,), (3,), (4,), (5,), (7,)]
    assert rows(relational.matchup_games(games, teams, "AAA", "CCC").select("game_id")) == [(4,), (5,)]
    # Team 3 lost games 4 and 7 and won game 5, each time as the visitor.
    standings = reports.season_standings(games, teams).where("team_id = 3")
    assert rows(standings.select("season", "wins", "losses", "home_wins")) == [(2003, 1, 0, 0), (2005, 0, 1, 0), (2006, 0, 1, 0)]
    pairs = reports.all_pairs_head_to_head(games, teams)
    assert rows(pairs.select("team_a_id", "team_b_id", "team_a_wins", "team_b_wins")) == [(1, 2, 2, 1), (1, 3, 1, 1), (2, 3, 1, 0)]


def test_audits(spark, stored):
    games, _ = stored
    feed = parsed(spark, GAMES, GAME_FEED_HEADERS)
    typed = loads.typed_games(feed, DROP_POSITION)
    assert rows(records.game_rejects(feed, DROP_POSITION).select("line_no")) == [(10,), (12,)]
    # Lines 3 and 5 repeat the ids 2 and 1; line 13 brings a new id for the match of game 4.
    corrections = audits.discarded_corrections(typed, games, DROP_POSITION)
    assert rows(corrections.select("line_no", "game_id", "stored_pts_home")) == [(3, 2, 99), (5, 1, 100)]
    conflicts = audits.natural_key_conflicts(typed, games, DROP_POSITION)
    assert rows(conflicts.select("line_no", "game_id", "holder_game_id")) == [(13, 9, 4)]
    assert rows(audits.new_games_only(typed, games.where("game_id <> 7"), DROP_POSITION).select("line_no")) == [(11,)]
    assert rows(relational.flag_score_disagreements(games)) == []
    turned = games.withColumn("home_team_wins", 1 - games.home_team_wins)
    assert rows(relational.flag_score_disagreements(turned).select("game_id")) == [(1,), (2,), (5,), (6,), (7,)]
