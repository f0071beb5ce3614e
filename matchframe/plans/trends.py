"""How sure and how lasting the reports' findings are: redrawn leaderboards and levels of scoring."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.expressions import round_half_away
from matchframe.operators.relational import both_scored, games_from_season

#: How often the leaderboard is drawn anew. Quantiles are then off by about 2 % of their distance.
DRAWS = 2_000


def level_stretches(sums: list[int], counts: list[int], price: float) -> list[tuple[int, int, float]]:
    """Cut a series of means into level stretches: (first place, length, level) of each.

    The means are ``sums`` by ``counts``. The cut has the least total of squared differences from
    the stretches' levels and ``price`` for each stretch; of equal ones that with the fewest stretches, then the
    earliest second stretch, and so on. Fractions keep equal totals equal.
    """
    means = [Fraction(total, n) for total, n in zip(sums, counts, strict=True)]

    # For each place: the least total from there on, the number of stretches, and where they end.
    following: dict[int, tuple[Fraction, int, tuple[int, ...]]] = {len(means): (Fraction(0), 0, ())}
    for start in range(len(means) - 1, -1, -1):
        options, total, squares = [], Fraction(0), Fraction(0)
        for end in range(start + 1, len(means) + 1):
            total, squares = total + means[end - 1], squares + means[end - 1] ** 2
            rest, stretches, ends = following[end]
            options.append((squares - total**2 / (end - start) + Fraction(price) + rest, stretches + 1, (end, *ends)))
        following[start] = min(options)
    ends = following[0][2]
    starts = (0, *ends[:-1])
    return [(a, b - a, float(sum(means[a:b]) / (b - a))) for a, b in zip(starts, ends, strict=True)] if means else []


def scoring_level_shifts(games: DataFrame, min_season: int = 2004, price: float = 25) -> DataFrame:
    """The stretches of seasons over which combined scoring kept one level.

    One row per stretch: first_season, last_season, seasons and level (the mean of the seasons'
    means). ``price`` is what a further stretch must save in squared points. Games are summed per season
    in Spark; the cut takes one row per season.
    """
    points = F.sum((F.col("pts_home") + F.col("pts_away")).cast("decimal(38,0)")).cast("string").alias("points")
    seasons = games_from_season(games, min_season).where(both_scored()).groupBy("season").agg(points, F.count("*").alias("games"))

    def cut(seasons: pd.DataFrame) -> pd.DataFrame:
        seasons = seasons.sort_values("season")
        names = seasons["season"].tolist()
        found = level_stretches(list(map(int, seasons["points"])), seasons["games"].tolist(), price)
        rows = [(names[first], names[first + n - 1], n, level) for first, n, level in found]
        return pd.DataFrame(rows, columns=["first_season", "last_season", "seasons", "level"])

    return seasons.groupBy().applyInPandas(cut, "first_season long, last_season long, seasons long, level double")


def home_advantage_certainty(games: DataFrame, teams: DataFrame, more_than: int = 50, k: int = 5, draws: int = DRAWS) -> DataFrame:
    """A range for each team's mean home margin, and its chance of a place among the first ``k``.

    Each team's scored home games are drawn anew, as many as it has and with replacement,
    ``draws`` times. How often it had each margin is all that this takes, so one scan sums up the
    games and a team is as small as its range of margins. Every draw is then ranked by the rules of
    ``home_advantage``. margin_low and margin_high are the 2.5 % and 97.5 % quantiles, NULL without scored games.
    Draws are seeded by team id, so running again gives the same rows.
    """
    margins = games.groupBy("home_team_id", (F.col("pts_home") - F.col("pts_away")).alias("margin")).agg(F.count("*").alias("n"))

    def redraw(team: pd.DataFrame) -> pd.DataFrame:
        columns = ["home_team_id", "games", "points", "margin_low", "margin_high", "drawn"]
        if team["n"].sum() <= more_than:
            return pd.DataFrame(columns=columns)
        name, scored = int(team["home_team_id"].iloc[0]), team[team["margin"].notna()].sort_values("margin")
        margin, n = scored["margin"].to_numpy(dtype=np.int64), scored["n"].to_numpy()
        if not len(n):
            return pd.DataFrame([(name, 0, None, None, None, [None] * draws)], columns=columns)
        rng = np.random.default_rng(name % (1 << 64))
        drawn = rng.multinomial(n.sum(), n / n.sum(), size=draws) @ margin
        low, high = np.quantile(drawn / n.sum(), [0.025, 0.975])
        return pd.DataFrame([(name, n.sum(), margin @ n, low, high, drawn)], columns=columns)

    schema = "home_team_id long, games long, points long, margin_low double, margin_high double, drawn array<long>"
    redrawn = margins.groupBy("home_team_id").applyInPandas(redraw, schema)
    redrawn = redrawn.join(teams.select(F.col("team_id").alias("home_team_id")), "home_team_id", "left_semi")
    mean = lambda total: round_half_away(F.try_divide(F.col(total).cast("double"), F.col("games").cast("double")))
    each = redrawn.select("home_team_id", "games", F.posexplode("drawn").alias("draw", "total"))
    rank = Window.partitionBy("draw").orderBy(F.desc_nulls_last("margin"), "home_team_id")
    places = each.withColumn("margin", mean("total")).withColumn("place", F.row_number().over(rank)).where(F.col("place") <= k)
    tops = places.groupBy("home_team_id").agg((F.count("*") / draws).alias("top_share"))
    return redrawn.join(tops, "home_team_id", "left").select(
        "home_team_id", mean("points").alias("avg_home_margin"), "margin_low", "margin_high", F.coalesce("top_share", F.lit(0.0)).alias("top_share")
    )
