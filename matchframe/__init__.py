"""matchframe: a PySpark engine for loading and analysing basketball match feeds.

The package turns raw team and game feed records into typed, constrained
tables (first arrival wins, keys are unique, team references are enforced)
and answers match questions over them: head-to-head records, home-advantage
leaderboards, season scoring trends and data-quality audits.

Every function takes and returns Spark DataFrames; only ``sources.store`` and
``streaming`` touch paths, and no table is collected to the Spark driver.
"""

__version__ = "0.1.0"
