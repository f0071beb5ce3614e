"""Tables of what happened over time: versions of team details, game logs, and games under two dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.operators.relational import appearances, exclude_self_games
from matchframe.plans.reports import calendar_date
from matchframe.specs import TEAM_COLUMNS, TEAM_KEY

TEAM_DETAILS = [c for c in TEAM_COLUMNS if c not in TEAM_KEY]


def _changes(records: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The records whose ``details`` differ from those of the record before, and each group's first."""
    before = F.lag("details").over(Window.partitionBy(*group).orderBy(*order))
    return records.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("details"))).drop("before")


def team_versions(records: DataFrame, order: Sequence[str]) -> DataFrame:
    """Every version of each team's details, with the time from which and up to which it held.

    ``records`` are well-formed team records with ``received_at`` and the position columns
    ``order``, the file before the line. A version begins with a team's first record and with each record
    that differs from the one before it, so a team that returns to old details gets a new version. NULLs
    are equal to each other. Repetitions within a file go first, so that a team that
    one file lists very often is not put in order as a whole.
    """
    details = F.struct(*TEAM_DETAILS).alias("details")
    kept = records.select("team_id", *order, "received_at", details).dropDuplicates(["team_id", *order])
    kept = _changes(kept, ["team_id", *order[:-1]], order[-1:])
    kept = _changes(kept, ["team_id"], order)
    versions = Window.partitionBy("team_id").orderBy(*order)
    return kept.select(
        "team_id",
        F.row_number().over(versions).cast("long").alias("version"),
        "details.*",
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(versions).alias("valid_to"),
    )


def team_game_logs(games: DataFrame) -> DataFrame:
    """Every team's games in order, home and away, with running wins and days of rest.

    Games of a season are ordered by date and id, those without a valid date last. Wins go
    by the win flag. Days are summed per team first, so that a team's season is put in order by its
    days, and only the games of one day by their ids. Self-games are left out.
    """
    values = ["season", "game_id", "game_date", "home_team_id", "visitor_team_id", "pts_home", "pts_away", "home_team_wins"]
    sides = appearances(exclude_self_games(games), values)
    seen = lambda home, away: F.when(F.col("is_home"), F.col(home)).otherwise(F.col(away))
    played = sides.select(
        "season",
        "team_id",
        "game_id",
        calendar_date(F.col("game_date")).alias("date"),
        seen("visitor_team_id", "home_team_id").alias("opponent_id"),
        F.col("is_home").alias("at_home"),
        seen("pts_home", "pts_away").alias("points"),
        seen("pts_away", "pts_home").alias("opponent_points"),
        (F.col("is_home") == (F.col("home_team_wins") == 1)).alias("won"),
    )
    team = ["season", "team_id"]
    days = played.groupBy(*team, "date").agg(F.count("*").alias("games"), F.count_if("won").alias("wins"))
    in_order = Window.partitionBy(*team).orderBy(F.asc_nulls_last("date"))
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    before = lambda total: F.coalesce(F.sum(total).over(earlier), F.lit(0))
    days = days.select(
        *[F.col(c).alias(f"day_{c}") for c in (*team, "date")],
        before("games").alias("games_before"),
        before("wins").alias("wins_before"),
        F.date_diff("date", F.lag("date").over(in_order)).alias("since"),
    )
    today = Window.partitionBy(*team, "date").orderBy("game_id")
    number = F.row_number().over(today)
    so_far = F.count_if("won").over(today.rowsBetween(Window.unboundedPreceding, 0))
    same_day = [F.col(c).eqNullSafe(F.col(f"day_{c}")) for c in (*team, "date")]
    rest = F.when(F.col("date").isNotNull(), F.when(F.col("number") == 1, F.col("since")).otherwise(0))
    return (
        played.withColumn("number", number)
        .withColumn("so_far", so_far)
        .join(days, same_day)
        .select(
            *team,
            "game_id",
            (F.col("games_before") + F.col("number")).alias("game_no"),
            "opponent_id",
            "at_home",
            "points",
            "opponent_points",
            "won",
            (F.col("wins_before") + F.col("so_far")).alias("wins"),
            rest.cast("long").alias("rest_days"),
        )
    )


def write_by_team(log: DataFrame, path: str) -> None:
    """Write a table to the new folder ``path`` so that one team's rows lie together in few row groups."""
    order = [c for c in ("team_id", "season", "game_no", "version") if c in log.columns]
    log.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)


def redated_games(games: DataFrame) -> DataFrame:
    """Pairs of games of the same home and visiting team at most one day apart.

    They may be one match that was delivered under two dates or in two forms of a date. Each game
    looks for others on its own day and the next by an equality join. Games without a valid date are
    left out. ``same_result`` tells whether scores and flag agree, NULLs being equal to each other.
    """
    result = F.struct("pts_home", "pts_away", "home_team_wins").alias("result")
    dated = games.select("game_id", "home_team_id", "visitor_team_id", calendar_date(F.col("game_date")).alias("day"), result)
    dated = dated.where("day is not null")
    ahead = F.explode(F.array(F.lit(0), F.lit(1))).alias("days_apart")
    first = dated.select(F.col("game_id").alias("first_id"), "home_team_id", "visitor_team_id", "day", F.col("result").alias("first_result"), ahead)
    first = first.withColumn("day", F.date_add("day", F.col("days_apart")))
    pairs = first.join(dated, ["home_team_id", "visitor_team_id", "day"])
    pairs = pairs.where((F.col("days_apart") == 1) | (F.col("first_id") < F.col("game_id")))
    return pairs.select(
        F.least("first_id", "game_id").alias("game_id"),
        F.greatest("first_id", "game_id").alias("other_game_id"),
        F.col("days_apart").cast("long").alias("days_apart"),
        _equal(F.col("first_result"), F.col("result")).alias("same_result"),
    )


def _equal(a: Column, b: Column) -> Column:
    return a["pts_home"].eqNullSafe(b["pts_home"]) & a["pts_away"].eqNullSafe(b["pts_away"]) & (a["home_team_wins"] == b["home_team_wins"])
