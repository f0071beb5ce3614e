"""Ways to name, carry and drop whole rows without relying on their columns."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.session import written

#: The six characters that separate words: space, tab, line feed, vertical tab, form feed, return.
SPACES = r"[ \t-\r]"
NOT_SPACES = r"[^ \t-\r]"


def located(docs: DataFrame) -> DataFrame:
    """``docs`` as one struct column ``row``, with the ``file`` and ``position`` it is stored at.

    The pair is unique even among repeated rows and null ids, and is the same at
    every read. Rows that do not come straight from Parquet files are written
    to the shared folder first, as joins, unions and generators can repeat stored rows.
    """
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("position")]
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    if not _is_plain_scan(docs):
        docs = written(docs, "rows")
    return docs.select(row, *place)


def _is_plain_scan(docs: DataFrame) -> bool:
    """Whether ``docs`` holds each row of some Parquet files at most once."""
    steps = re.findall(r"^[ :+-]*(\w+)(.*)$", docs._jdf.queryExecution().analyzed().toString(), re.MULTILINE)
    source = steps[-1][0] == "Relation" and steps[-1][1].endswith(" parquet")
    return source and all(step in ("Project", "Filter", "SubqueryAlias") for step, _ in steps[:-1])


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``located`` rows of ``docs`` less those whose (file, position) is in ``dropped``."""
    return docs.join(dropped.select("file", "position"), ["file", "position"], "left_anti").select("row.*")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)
