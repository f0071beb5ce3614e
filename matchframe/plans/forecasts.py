"""Forecasts of games from the results of earlier seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.relational import exclude_self_games

# Forecasts stay this far from certainty.
MARGIN = 0.01


def team_effects(games: DataFrame, role: str, share: float) -> DataFrame:
    """How much each team in ``role`` (a team id column) moves the home side's chance from ``share``.

    A team's mean difference is shrunk by the part that chance explains: the spread
    between teams beyond that of coin tosses tells how much to trust a given number of
    games. Teams with few games thus stay near zero.
    """
    results = games.groupBy(role).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(F.col("home_team_wins") - F.lit(share)).alias("excess")
    )
    chance = share * (1 - share)
    beyond_chance = F.sum(F.col("excess") * F.col("excess")) - F.sum("n") * F.lit(chance)
    spread = max(0.0, results.agg(beyond_chance / F.sum(F.col("n") * F.col("n"))).first()[0])
    effect = F.try_divide(F.col("excess") * F.lit(spread), F.lit(chance) + F.col("n") * F.lit(spread))
    return results.select(role, effect.alias(f"{role}_effect"))


def home_win_forecast(games: DataFrame) -> DataFrame:
    """The home side's chance of winning each game of the latest season, from all seasons before.

    It is the earlier share of home wins, moved by what both teams' earlier games show.
    A team without any moves nothing. Scores and flags of the latest season are not used.
    Self-games are left out, and without an earlier season there are no rows. Only one
    row per team and a few totals are shuffled.
    """
    played = exclude_self_games(games)
    latest = played.agg(F.max("season")).first()[0]
    earlier = played.filter(F.col("season") < F.lit(latest))
    upcoming = played.filter(F.col("season") == F.lit(latest)).select(
        "game_id", "home_team_id", "visitor_team_id", "home_team_wins"
    )
    share = earlier.agg(F.avg("home_team_wins")).first()[0]
    if share is None:
        return upcoming.select("game_id", "home_team_wins", F.lit(0.5).alias("home_win_probability")).limit(0)
    chance = F.lit(share)
    for role in ("home_team_id", "visitor_team_id"):
        upcoming = upcoming.join(team_effects(earlier, role, share), role, "left")
        chance = chance + F.coalesce(f"{role}_effect", F.lit(0.0))
    bounded = F.greatest(F.lit(MARGIN), F.least(F.lit(1 - MARGIN), chance))
    return upcoming.select("game_id", "home_team_wins", bounded.alias("home_win_probability"))
