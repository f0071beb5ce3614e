"""Match reports over the stored ``games`` and ``teams`` tables.

Each report is a lazy DataFrame. Means are of the exact values, rounded to
two decimals with halves away from zero. Every grouped step aggregates
partially before its shuffle; the dimension joins the small per-team result
(which Spark broadcasts if it is small), never the other way round.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.expressions import case_indicator, round_half_away
from matchframe.operators.relational import (
    appearances,
    both_scored,
    exclude_self_games,
    games_from_season,
    matchup_items,
)

# Accuracy of the approximate quartiles: the returned margin's rank is within
# n / QUANTILE_ACCURACY of the exact rank (a tenth of the 1% the report allows),
# while the per-team sketch stays small however many games a team hosts.
QUANTILE_ACCURACY = 1_000
# Relative standard deviation of the distinct-count sketch: 2% keeps 95% of
# estimates within 5% (two standard deviations) with 4,096 registers a group.
DISTINCT_RSD = 0.02


def head_to_head(games: DataFrame, teams: DataFrame, a: str = "BOS", b: str = "LAL") -> DataFrame:
    """Each side's wins and the meetings between teams of abbreviations ``a`` and ``b``.

    Always one row; with no meetings it is (NULL, NULL, 0). The win flag
    alone decides, so unscored games count; self-games never do.
    """
    items = matchup_items(games, teams, a, b)
    return items.agg(
        F.sum(case_indicator(F.col("team_a_won"))).cast("bigint").alias("team_a_wins"),
        F.sum(case_indicator(F.col("team_b_won"))).cast("bigint").alias("team_b_wins"),
        F.count(F.lit(1)).alias("total_games"),
    )


def head_to_head_ratio(games: DataFrame, teams: DataFrame, a: str = "BOS", b: str = "LAL") -> DataFrame:
    """``head_to_head`` plus each side's share of wins (NULL with no meetings)."""
    record = head_to_head(games, teams, a, b)
    total = F.col("total_games").cast("double")
    return record.select(
        "*",
        F.try_divide(F.col("team_a_wins").cast("double"), total).alias("team_a_ratio"),
        F.try_divide(F.col("team_b_wins").cast("double"), total).alias("team_b_ratio"),
    )


def _home_means(games: DataFrame, keys: list[str]) -> DataFrame:
    return games.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("home_games_played"),
        F.avg("pts_home").alias("avg_home_pts"),
        F.avg("pts_away").alias("avg_opponent_pts"),
        F.avg(F.col("pts_home") - F.col("pts_away")).alias("avg_home_margin"),
    )


def _nicknames(teams: DataFrame) -> DataFrame:
    return teams.select(F.col("team_id").alias("home_team_id"), F.col("nickname").alias("team"))


def home_advantage(
    games: DataFrame, teams: DataFrame, more_than: int = 50, k: int = 5
) -> DataFrame:
    """The ``k`` teams with the highest rounded mean home margin, among teams with
    more than ``more_than`` home games (scored or not).

    The three means have their own denominators. Ranking is by the rounded
    margin, NULL last, ties by ascending team id. Games are aggregated per
    home team first; only those per-team rows meet the dimension, which is
    an inner join, so games of unknown teams are left out.
    """
    per_team = _home_means(games, ["home_team_id"]).filter(
        F.col("home_games_played") > F.lit(more_than)
    )
    rounded = per_team.join(_nicknames(teams), "home_team_id", "inner").select(
        "home_team_id",
        "team",
        "home_games_played",
        round_half_away(F.col("avg_home_pts")).alias("avg_home_pts"),
        round_half_away(F.col("avg_opponent_pts")).alias("avg_opponent_pts"),
        round_half_away(F.col("avg_home_margin")).alias("avg_home_margin"),
    )
    return (
        rounded.orderBy(F.desc_nulls_last("avg_home_margin"), F.asc("home_team_id"))
        .limit(k)
        .select("team", "home_games_played", "avg_home_pts", "avg_opponent_pts", "avg_home_margin")
    )


def home_advantage_by_season(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Mean home margin and home games per team and season (inner join to teams)."""
    per = _home_means(games, ["season", "home_team_id"])
    return per.join(_nicknames(teams), "home_team_id", "inner").select(
        "season",
        "home_team_id",
        "team",
        "home_games_played",
        round_half_away(F.col("avg_home_margin")).alias("avg_home_margin"),
    )


def season_scoring(games: DataFrame, min_season: int = 2004) -> DataFrame:
    """Mean combined, home and away points per season, over fully scored games.

    The season filter prunes stored partitions. Self-games stay. A season
    without a fully scored game has no row. Ascending by season.
    """
    scored = games_from_season(games, min_season).filter(both_scored())
    return (
        scored.groupBy("season")
        .agg(
            round_half_away(F.avg(F.col("pts_home") + F.col("pts_away"))).alias("avg_combined_score"),
            round_half_away(F.avg("pts_home")).alias("avg_home_score"),
            round_half_away(F.avg("pts_away")).alias("avg_away_score"),
        )
        .orderBy("season")
    )


def scoring_trend_series(season_means: DataFrame) -> DataFrame:
    """The plotted trend as a long table: combined and home means per season."""
    return season_means.unpivot(
        "season", ["avg_combined_score", "avg_home_score"], "series", "value"
    ).orderBy("season", "series")


def season_scoring_volatility(games: DataFrame, min_season: int = 2004) -> DataFrame:
    """Fully scored games and the sample standard deviation of combined score per season."""
    scored = games_from_season(games, min_season).filter(both_scored())
    return scored.groupBy("season").agg(
        F.count(F.lit(1)).alias("scored_games"),
        F.stddev_samp(F.col("pts_home") + F.col("pts_away")).alias("stddev_combined"),
    )


def all_pairs_head_to_head(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Wins of each side and meetings for every pair of distinct teams that met.

    Each non-self game is keyed by its (lower id, higher id) pair and summed
    with a partial aggregate, so a team in many games never gathers them in
    one task. Both ids must be stored teams (semi-joins against the ids).
    """
    lo = F.least("home_team_id", "visitor_team_id")
    hi = F.greatest("home_team_id", "visitor_team_id")
    home_won = F.col("home_team_wins") == 1
    a_won = F.when(lo == F.col("home_team_id"), home_won).otherwise(F.col("home_team_wins") == 0)
    pairs = exclude_self_games(games).select(
        lo.alias("team_a_id"), hi.alias("team_b_id"), a_won.alias("_a_won")
    )
    tallies = pairs.groupBy("team_a_id", "team_b_id").agg(
        F.sum(case_indicator(F.col("_a_won"))).cast("bigint").alias("team_a_wins"),
        F.count(F.lit(1)).alias("total_games"),
    )
    ids = teams.select("team_id")
    out = tallies.join(ids.withColumnRenamed("team_id", "team_a_id"), "team_a_id", "left_semi")
    out = out.join(ids.withColumnRenamed("team_id", "team_b_id"), "team_b_id", "left_semi")
    return out.select(
        "team_a_id",
        "team_b_id",
        "team_a_wins",
        (F.col("total_games") - F.col("team_a_wins")).alias("team_b_wins"),
        "total_games",
    )


def season_standings(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Games, wins, losses and home wins per team and season, self-games left out."""
    sides = appearances(exclude_self_games(games), ["season", "home_team_wins"])
    won = F.when(F.col("is_home"), F.col("home_team_wins") == 1).otherwise(
        F.col("home_team_wins") == 0
    )
    tallies = sides.groupBy("season", "team_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(case_indicator(won)).cast("bigint").alias("wins"),
        F.sum(case_indicator(won & F.col("is_home"))).cast("bigint").alias("home_wins"),
    )
    ids = teams.select("team_id")
    return tallies.join(ids, "team_id", "left_semi").select(
        "season",
        "team_id",
        "games",
        "wins",
        (F.col("games") - F.col("wins")).alias("losses"),
        "home_wins",
    )


def calendar_date(text: Column) -> Column:
    """YYYY-MM-DD, alone or before a T, or MM/DD/YYYY as a date; NULL for anything else."""
    iso = F.when(text.rlike(r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?\z"), F.substring(text, 1, 10))
    american = F.when(
        text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"),
        F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 1, 2), F.substring(text, 4, 2)),
    )
    return F.coalesce(iso, american).try_cast("date")


def longest_win_streaks(games: DataFrame) -> DataFrame:
    """Each team's longest run of wins by date and game id, the earliest of equal ones.

    Wins with equally many losses before them form one run. Losses are summed per
    team and day first, so that only one row a day, not every game, is put in
    order for a team. Self-games and games without a valid date are left out.
    """
    sides = appearances(exclude_self_games(games), ["game_id", "game_date", "home_team_wins"])
    won = F.col("is_home") == (F.col("home_team_wins") == 1)
    played = sides.select("team_id", calendar_date(F.col("game_date")).alias("date"), "game_id", won.alias("won"))
    played = played.where("date is not null")
    days = played.groupBy("team_id", "date").agg(F.count_if(~F.col("won")).alias("lost"))
    earlier = Window.partitionBy("team_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("team_id", "date", F.coalesce(F.sum("lost").over(earlier), F.lit(0)).alias("before"))
    same_day = Window.partitionBy("team_id", "date").orderBy("game_id").rowsBetween(Window.unboundedPreceding, 0)
    runs = (
        played.withColumn("today", F.count_if(~F.col("won")).over(same_day))
        .join(days, ["team_id", "date"])
        .where("won")
        .groupBy("team_id", (F.col("before") + F.col("today")).alias("losses"))
        .agg(
            F.count(F.lit(1)).alias("wins"),
            F.min(F.struct("date", "game_id")).alias("first"),
            F.max(F.struct("date", "game_id")).alias("last"),
        )
    )
    best = runs.groupBy("team_id").agg(F.min(F.struct((-F.col("wins")).alias("less"), "first", "last")).alias("run"))
    return best.select(
        "team_id",
        (-F.col("run.less")).alias("wins"),
        F.col("run.first.date").alias("first_date"),
        F.col("run.first.game_id").alias("first_game_id"),
        F.col("run.last.date").alias("last_date"),
        F.col("run.last.game_id").alias("last_game_id"),
    )


def solve_ratings(season: pd.DataFrame) -> pd.DataFrame:
    """Ratings of one season from (season, team_id, opponent_id, games, margin), one row per ordered pair.

    Solves rating = mean margin + mean opponent rating by conjugate gradients, and
    shifts every group of linked teams to a mean of 100.
    """
    teams, side = np.unique(season["team_id"], return_inverse=True)
    other = np.searchsorted(teams, season["opponent_id"])
    met = season["games"].to_numpy(dtype=float)
    total = lambda values: np.bincount(side, weights=values, minlength=len(teams))
    games = total(met)

    rating = np.zeros(len(teams))
    rest = total(season["margin"].to_numpy(dtype=float))
    enough = 1e-13 * np.abs(rest).max()
    step, size = rest / games, rest @ (rest / games)
    for _ in range(10 * len(teams)):
        if np.abs(rest).max() <= enough:
            break
        pull = games * step - total(met * step[other])
        length = size / (step @ pull)
        rating, rest = rating + length * step, rest - length * pull
        before, size = size, rest @ (rest / games)
        step = rest / games + size / before * step

    group, seen = np.arange(len(teams)), None
    while not np.array_equal(group, seen):
        seen = group.copy()
        np.minimum.at(group, side, seen[other])
    mean = np.bincount(group, weights=rating) / np.maximum(np.bincount(group), 1)
    return pd.DataFrame(
        {"season": season["season"].iloc[0], "team_id": teams, "games": games.astype(int), "rating": rating - mean[group] + 100}
    )


def team_ratings(games: DataFrame) -> DataFrame:
    """Ratings per season by margin, adjusted for the opponents met; 100 is a group's mean.

    Games are first summed per pair of teams, so what one task solves for a season
    grows with the pairs that met and not with the games.
    """
    scored = exclude_self_games(games).where(both_scored())
    margin = F.col("pts_home").cast("double") - F.col("pts_away").cast("double")
    home = F.struct(F.col("home_team_id").alias("team_id"), F.col("visitor_team_id").alias("opponent_id"), margin.alias("margin"))
    away = F.struct(F.col("visitor_team_id").alias("team_id"), F.col("home_team_id").alias("opponent_id"), (-margin).alias("margin"))
    pairs = (
        scored.select("season", F.explode(F.array(home, away)).alias("side"))
        .groupBy("season", "side.team_id", "side.opponent_id")
        .agg(F.count(F.lit(1)).alias("games"), F.sum("side.margin").alias("margin"))
    )
    return pairs.groupBy("season").applyInPandas(solve_ratings, "season long, team_id long, games long, rating double")


def home_win_share_by_season(games: DataFrame) -> DataFrame:
    """Per season: games between two teams, home wins by the flag, and the home win share.

    The league-wide home advantage by results rather than points; the share
    is unrounded. Self-games are left out, since neither side is the guest.
    """
    played = exclude_self_games(games)
    return (
        played.groupBy("season")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.sum(case_indicator(F.col("home_team_wins") == 1)).cast("bigint").alias("home_wins"),
        )
        .select(
            "season",
            "games",
            "home_wins",
            (F.col("home_wins").cast("double") / F.col("games").cast("double")).alias("home_win_share"),
        )
    )


def game_count_by_season(games: DataFrame) -> DataFrame:
    """All, fully scored and self-games per season."""
    return games.groupBy("season").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(case_indicator(both_scored())).cast("bigint").alias("scored_games"),
        F.sum(case_indicator(F.col("home_team_id") == F.col("visitor_team_id")))
        .cast("bigint")
        .alias("self_games"),
    )


def approx_home_margin_quantiles(games: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of the home margin per home team over its scored games.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, built
    map-side, so a team with a third of all games is summarised in pieces.
    Each quartile is one of the team's own margins; ``n`` is exact.
    """
    margin = (F.col("pts_home") - F.col("pts_away")).alias("m")
    scored = games.filter(both_scored()).select("home_team_id", margin)
    q = F.percentile_approx("m", [0.25, 0.5, 0.75], accuracy)
    return scored.groupBy("home_team_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "home_team_id",
        "n",
        F.col("_q")[0].cast("bigint").alias("q25"),
        F.col("_q")[1].cast("bigint").alias("q50"),
        F.col("_q")[2].cast("bigint").alias("q75"),
    )


def approx_distinct_opponents(games: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Home games (exact) and an estimate of distinct visitors per season and home team.

    The HyperLogLog++ sketch merges map-side partials, so the estimate costs
    a fixed few kilobytes per group however many games a team hosts.
    """
    return games.groupBy("season", "home_team_id").agg(
        F.count(F.lit(1)).alias("home_games"),
        F.approx_count_distinct("visitor_team_id", rsd).alias("distinct_visitors"),
    )
