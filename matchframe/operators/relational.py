"""Filters, joins and grouped tallies over the stored ``games`` and ``teams``.

All are DataFrame-to-DataFrame functions built from built-in expressions, so
they stay inside whole-stage code generation. Grouped tallies aggregate
partially on the map side before their shuffle, so a hot home team costs one
partial row per task rather than a giant group. Joins to the dimension
carry no hints: Spark broadcasts it while its size in bytes allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.expressions import case_indicator, round_half_away, team_won
from matchframe.specs import GAME_COLUMNS, TEAM_COLUMNS

# Filters -------------------------------------------------------------------


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case and spaces count)."""
    return df.filter(F.col(column) == F.lit(value))


def exclude_self_games(games: DataFrame) -> DataFrame:
    """Games between two different teams."""
    return games.filter(F.col("home_team_id") != F.col("visitor_team_id"))


def games_from_season(games: DataFrame, min_season: int = 2004) -> DataFrame:
    """Games of ``min_season`` or later (a partition filter on the stored table)."""
    return games.filter(F.col("season") >= F.lit(min_season))


def both_scored() -> Column:
    return F.col("pts_home").isNotNull() & F.col("pts_away").isNotNull()


def scored_games(games: DataFrame) -> DataFrame:
    """Games with both scores; a score of 0 is present."""
    return games.filter(both_scored())


def games_won_by_team(games: DataFrame, team_id: int) -> DataFrame:
    """Games the team won by the win flag alone; in a self-game it always wins once."""
    tid = F.lit(team_id)
    won = ((F.col("home_team_id") == tid) & (F.col("home_team_wins") == 1)) | (
        (F.col("visitor_team_id") == tid) & (F.col("home_team_wins") == 0)
    )
    return games.filter(won).select(*GAME_COLUMNS)


def team_lookup(teams: DataFrame, abbreviation: str) -> DataFrame:
    """Teams with exactly this abbreviation."""
    return filter_equals(teams, "abbreviation", abbreviation).select(*TEAM_COLUMNS)


def team_preview(teams: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` teams with the smallest ids, in id order (a top-k, not a sort)."""
    return teams.orderBy("team_id").limit(n).select(*TEAM_COLUMNS)


def game_margins_totals(games: DataFrame) -> DataFrame:
    """Margin and combined score of every game; NULL when a score is missing."""
    return games.select(
        "game_id",
        (F.col("pts_home") - F.col("pts_away")).alias("margin"),
        (F.col("pts_home") + F.col("pts_away")).alias("total"),
    )


def flag_score_disagreements(games: DataFrame) -> DataFrame:
    """Scored games whose win flag contradicts the scores."""
    contradicts = ((F.col("home_team_wins") == 1) & (F.col("pts_home") <= F.col("pts_away"))) | (
        (F.col("home_team_wins") == 0) & (F.col("pts_home") > F.col("pts_away"))
    )
    return games.filter(both_scored() & contradicts).select(*GAME_COLUMNS)


# Joins ---------------------------------------------------------------------


def appearances(games: DataFrame, keep: list[str]) -> DataFrame:
    """One row per (game, side): ``team_id`` and ``is_home``; a self-game gives one row.

    The OR-join "team is home or visitor" becomes an explode plus an
    equi-join, which Spark plans as a hash join instead of a nested loop.
    """
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.lit(True).alias("is_home")),
        F.struct(F.col("visitor_team_id").alias("team_id"), F.lit(False).alias("is_home")),
    )
    # A self-game keeps only its home side.
    sides = F.filter(
        sides,
        lambda s: s["is_home"] | (F.col("home_team_id") != F.col("visitor_team_id")),
    )
    return games.select(*keep, F.explode(sides).alias("_s")).select(*keep, "_s.team_id", "_s.is_home")


def games_with_home_team(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Inner join of each game to its home team's nickname and abbreviation."""
    dim = teams.select(F.col("team_id").alias("home_team_id"), "nickname", "abbreviation")
    return games.select("game_id", "home_team_id").join(dim, "home_team_id", "inner").select(
        "game_id", "home_team_id", "nickname", "abbreviation"
    )


def team_game_appearances(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Every (team, game) the team played, home or away; a self-game once."""
    dim = teams.select("team_id", "abbreviation")
    return appearances(games, ["game_id"]).join(dim, "team_id", "inner").select(
        "team_id", "abbreviation", "game_id"
    )


def matchup_items(games: DataFrame, teams: DataFrame, a: str = "BOS", b: str = "LAL") -> DataFrame:
    """(team x of abbreviation ``a``, team y of ``b``, game) where both played a non-self game.

    One scan of games looks up each role's team among the few with either
    abbreviation, then pairs the game's own two sides, so games are not shuffled.
    With ``a == b`` a team meets itself in each of its games.
    """
    known = teams.filter(F.col("abbreviation").isin(a, b))
    played = exclude_self_games(games).select("game_id", "home_team_id", "visitor_team_id", "home_team_wins")
    sides = []
    for role, is_home in (("home", True), ("visitor", False)):
        named = known.select(F.col("team_id").alias(f"{role}_team_id"), F.col("abbreviation").alias(role))
        played = played.join(named, f"{role}_team_id", "left")
        sides.append(
            F.struct(
                F.col(f"{role}_team_id").alias("id"),
                F.col(role).alias("abbreviation"),
                team_won(F.lit(is_home), F.col("home_team_wins")).alias("won"),
            )
        )

    def of(abbreviation: str) -> Column:
        return F.explode(F.filter(F.array(*sides), lambda side: side["abbreviation"] == F.lit(abbreviation)))

    return (
        played.select("*", of(a).alias("team_a"))
        .select("game_id", "team_a", of(b).alias("team_b"))
        .select(
            "game_id",
            F.col("team_a.id").alias("team_a_id"),
            F.col("team_a.won").alias("team_a_won"),
            F.col("team_b.id").alias("team_b_id"),
            F.col("team_b.won").alias("team_b_won"),
        )
    )


def matchup_games(games: DataFrame, teams: DataFrame, a: str = "BOS", b: str = "LAL") -> DataFrame:
    """Games between teams of abbreviations ``a`` and ``b``, at either venue."""
    return matchup_items(games, teams, a, b).select("team_a_id", "team_b_id", "game_id")


# Grouped tallies -------------------------------------------------------------


def count_rows(df: DataFrame, name: str = "total_games") -> DataFrame:
    """One row with the number of rows; 0 on empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def win_tallies(games: DataFrame) -> DataFrame:
    """Home wins, away wins and all games in one pass; tallies are NULL with no games."""
    return games.agg(
        F.sum(case_indicator(F.col("home_team_wins") == 1)).cast("bigint").alias("home_wins"),
        F.sum(case_indicator(F.col("home_team_wins") == 0)).cast("bigint").alias("away_wins"),
        F.count(F.lit(1)).alias("total_games"),
    )


def home_game_counts(games: DataFrame) -> DataFrame:
    """Home games and scored home and away sides per home team."""
    return games.groupBy("home_team_id").agg(
        F.count(F.lit(1)).alias("home_games"),
        F.count("pts_home").alias("scored_home"),
        F.count("pts_away").alias("scored_away"),
    )


def home_score_means(games: DataFrame) -> DataFrame:
    """Mean home and opponent points per home team, each over its own non-NULL scores."""
    return games.groupBy("home_team_id").agg(
        round_half_away(F.avg("pts_home")).alias("avg_home_pts"),
        round_half_away(F.avg("pts_away")).alias("avg_opponent_pts"),
    )


def home_margin_means(games: DataFrame) -> DataFrame:
    """Mean margin and combined score per home team over games with both scores."""
    return games.groupBy("home_team_id").agg(
        round_half_away(F.avg(F.col("pts_home") - F.col("pts_away"))).alias("avg_home_margin"),
        round_half_away(F.avg(F.col("pts_home") + F.col("pts_away"))).alias("avg_total"),
    )


def home_stats_by_team_label(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Home games per home team id, labelled with its nickname; namesakes stay apart.

    Games are counted per id first (partial aggregate), and only the small
    per-team result meets the dimension.
    """
    counts = games.groupBy("home_team_id").agg(F.count(F.lit(1)).alias("home_games"))
    dim = teams.select(F.col("team_id").alias("home_team_id"), F.col("nickname").alias("team"))
    return counts.join(dim, "home_team_id", "inner").select("home_team_id", "team", "home_games")


def busy_home_teams(games: DataFrame, more_than: int = 50) -> DataFrame:
    """Home teams with strictly more than ``more_than`` home games."""
    return (
        games.groupBy("home_team_id")
        .agg(F.count(F.lit(1)).alias("home_games"))
        .filter(F.col("home_games") > F.lit(more_than))
    )


def top_home_margins(games: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` home teams with the highest rounded mean margin; NULL last, ties by id."""
    return (
        home_margin_means(games)
        .orderBy(F.desc_nulls_last("avg_home_margin"), F.asc("home_team_id"))
        .limit(k)
        .select("home_team_id", "avg_home_margin")
    )
