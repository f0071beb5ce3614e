"""Small column expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def case_indicator(condition: Column) -> Column:
    """1 when the condition holds; 0 when it is false or NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def round_half_away(c: Column, places: int = 2) -> Column:
    """Round a mean to ``places`` decimals, halves away from zero (Spark's ``round``)."""
    return F.round(c, places)


def team_won(is_home: Column, home_team_wins: Column) -> Column:
    """The side won: at home with flag 1, or away with flag 0. Scores are not consulted."""
    return (is_home & (home_team_wins == 1)) | (~is_home & (home_team_wins == 0))
