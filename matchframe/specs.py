"""Declared schemas, feed headers and keys of the two stored tables.

``teams`` is the dimension (one row per team id); ``games`` is the fact table
that refers to teams as home and visitor. Both keys of ``games`` are unique:
``game_id`` and the natural key ``(game_date, home_team_id, visitor_team_id)``,
which is ordered, so swapping the teams on one date is another game.
"""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType

TEAMS_SCHEMA = StructType(
    [
        StructField("team_id", LongType(), False),
        StructField("abbreviation", StringType(), False),
        StructField("nickname", StringType(), False),
        StructField("city", StringType(), False),
        StructField("arena", StringType(), True),
        StructField("arena_capacity", LongType(), True),
    ]
)

GAMES_SCHEMA = StructType(
    [
        StructField("game_id", LongType(), False),
        StructField("game_date", StringType(), False),
        StructField("season", LongType(), False),
        StructField("home_team_id", LongType(), False),
        StructField("visitor_team_id", LongType(), False),
        StructField("pts_home", LongType(), True),
        StructField("pts_away", LongType(), True),
        StructField("home_team_wins", LongType(), False),
    ]
)

TEAM_COLUMNS = [f.name for f in TEAMS_SCHEMA.fields]
GAME_COLUMNS = [f.name for f in GAMES_SCHEMA.fields]

# Feed headers read by the loads, by name; other feed fields are ignored.
TEAM_FEED_HEADERS = ["TEAM_ID", "ABBREVIATION", "NICKNAME", "CITY", "ARENA", "ARENACAPACITY"]
GAME_FEED_HEADERS = [
    "GAME_ID",
    "GAME_DATE_EST",
    "SEASON",
    "HOME_TEAM_ID",
    "VISITOR_TEAM_ID",
    "PTS_home",
    "PTS_away",
    "HOME_TEAM_WINS",
]

TEAM_KEY = ["team_id"]
GAME_KEY = ["game_id"]
GAME_NATURAL_KEY = ["game_date", "home_team_id", "visitor_team_id"]

# Arrival order of feed records: file name (names sort in arrival order), then line.
FEED_POSITION = ["feed_file", "feed_line"]
DROP_POSITION = ["feed_file", "line_no"]
