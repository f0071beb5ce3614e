"""Reports on small hand-built tables, including their boundary cases."""

from matchframe.plans import reports
from matchframe.operators import relational

TEAMS = "team_id bigint, abbreviation string, nickname string, city string, arena string, arena_capacity bigint"
GAMES = (
    "game_id bigint, game_date string, season bigint, home_team_id bigint, visitor_team_id bigint, "
    "pts_home bigint, pts_away bigint, home_team_wins bigint"
)


def teams(spark):
    # Made-up teams; two share the abbreviation AAA and the nickname Ants.
    return spark.createDataFrame(
        [(1, "AAA", "Ants", "x", None, None), (2, "BBB", "Bees", "y", None, None),
         (3, "AAA", "Ants", "z", None, None), (4, "CCC", "Cats", "w", None, None)],
        TEAMS,
    )


def games(spark):
    # Made-up games, with an unscored game, a self-game and a half-scored game.
    return spark.createDataFrame(
        [
            (1, "2005-01-01", 2004, 1, 2, 100, 90, 1),
            (2, "2005-01-02", 2004, 2, 1, 95, 99, 0),
            (3, "2005-01-03", 2004, 3, 2, None, None, 1),   # unscored, still counts for wins
            (4, "2005-01-04", 2004, 1, 1, 80, 70, 1),       # self-game
            (5, "2003-01-05", 2002, 2, 3, 101, 100, 1),
            (6, "2006-01-01", 2005, 1, 4, 90, None, 0),
        ],
        GAMES,
    )


def test_head_to_head_pools_abbreviations(spark):
    row = reports.head_to_head(games(spark), teams(spark), "AAA", "BBB").collect()[0]
    assert (row["team_a_wins"], row["team_b_wins"], row["total_games"]) == (3, 1, 4)


def test_head_to_head_no_meetings(spark):
    row = reports.head_to_head(games(spark), teams(spark), "BOS", "LAL").collect()[0]
    assert (row["team_a_wins"], row["team_b_wins"], row["total_games"]) == (None, None, 0)
    ratio = reports.head_to_head_ratio(games(spark), teams(spark), "BOS", "LAL").collect()[0]
    assert ratio["team_a_ratio"] is None and ratio["team_b_ratio"] is None


def test_head_to_head_same_abbreviation(spark):
    row = reports.head_to_head(games(spark), teams(spark), "AAA", "AAA").collect()[0]
    assert row["team_a_wins"] == row["team_b_wins"]


def test_home_advantage_threshold_and_denominators(spark):
    out = reports.home_advantage(games(spark), teams(spark), more_than=2, k=5).collect()
    assert [(r["team"], r["home_games_played"]) for r in out] == [("Ants", 3)]
    ants = out[0]
    assert ants["avg_home_pts"] == round((100 + 80 + 90) / 3, 2)
    assert ants["avg_opponent_pts"] == 80.0
    assert ants["avg_home_margin"] == 10.0
    assert reports.home_advantage(games(spark), teams(spark), more_than=3).count() == 0
    both = reports.home_advantage(games(spark), teams(spark), more_than=1).collect()
    assert [(r["team"], r["avg_home_margin"]) for r in both] == [("Ants", 10.0), ("Bees", -1.5)]


def test_season_scoring_filters(spark):
    out = reports.season_scoring(games(spark)).collect()
    assert [r["season"] for r in out] == [2004]
    assert out[0]["avg_combined_score"] == round((190 + 194 + 150) / 3, 2)


def test_rounding_halves_away_from_zero(spark):
    g = spark.createDataFrame(
        [(i, "d", 2010, 1, 2, p, 0, 1) for i, p in enumerate([1, 0, 0, 0, 0, 0, 0, 0])], GAMES
    )
    assert reports.season_scoring(g).collect()[0]["avg_home_score"] == 0.13


def test_trend_series_is_long(spark):
    out = reports.scoring_trend_series(reports.season_scoring(games(spark))).collect()
    assert [(r["season"], r["series"]) for r in out] == [(2004, "avg_combined_score"), (2004, "avg_home_score")]


def test_all_pairs_and_standings_laws(spark):
    pairs = reports.all_pairs_head_to_head(games(spark), teams(spark)).collect()
    assert all(r["team_a_wins"] + r["team_b_wins"] == r["total_games"] for r in pairs)
    assert {(r["team_a_id"], r["team_b_id"]) for r in pairs} == {(1, 2), (2, 3), (1, 4)}
    standings = {(r["season"], r["team_id"]): r for r in reports.season_standings(games(spark), teams(spark)).collect()}
    assert standings[(2004, 1)]["games"] == 2 and standings[(2004, 1)]["wins"] == 2


def test_team_preview_and_lookup(spark):
    assert [r["team_id"] for r in relational.team_preview(teams(spark), 2).collect()] == [1, 2]
    assert sorted(r["team_id"] for r in relational.team_lookup(teams(spark), "AAA").collect()) == [1, 3]
    assert relational.team_lookup(teams(spark), "aaa").count() == 0


def test_games_won_by_team_self_game(spark):
    won = sorted(r["game_id"] for r in relational.games_won_by_team(games(spark), 1).collect())
    assert won == [1, 2, 4]


def test_approximate_sketches(spark):
    q = {r["home_team_id"]: r for r in reports.approx_home_margin_quantiles(games(spark)).collect()}
    assert q[1]["n"] == 2 and q[1]["q50"] in (10,)
    d = reports.approx_distinct_opponents(games(spark)).collect()
    assert all(r["distinct_visitors"] >= 1 for r in d)


def test_home_win_share_leaves_out_self_games(spark):
    out = {r["season"]: r for r in reports.home_win_share_by_season(games(spark)).collect()}
    assert (out[2004]["games"], out[2004]["home_wins"]) == (3, 2)
    assert out[2004]["home_win_share"] == 2 / 3
    assert (out[2005]["games"], out[2005]["home_wins"], out[2005]["home_win_share"]) == (1, 0, 0.0)
