"""Raw feed sources.

Feeds land either as tables of header-addressed text records (one string
column per CSV header plus ``feed_file`` and ``feed_line``), or as raw CSV
text: one row per line, ``(feed_file, received_at, line_no, line)``. Raw
lines are parsed here into the same header-addressed records, with the
file's first line as its header, so one typing path serves both.

CSV dialect: fields split at commas outside double quotes; a quoted field
loses its outer quotes and a doubled quote becomes one, and text after the
closing quote belongs to the field; a line feed inside quotes belongs to it too (``join_lines``); one
trailing carriage return is not data; blank lines are skipped; a record shorter than the header
has NULL for the missing fields while a present empty field is ''; surplus
fields are dropped. Parsing is pure column expressions (regex tokenising and
array functions), so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.session import written

# One CSV field after its leading comma: a quoted field with doubled quotes
# inside, or any run of non-comma characters. Lines are prefixed with a comma
# so every field, including an empty first one, has a non-empty match. The
# quantifiers are possessive so a long quoted field is matched without
# backtracking (a backtracking group recurses once per character).
QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"([^,]*+)'
FIELD_PATTERN = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
# A line that leaves a quoted field open: whole fields, then one that is never closed.
OPEN_PATTERN = r'^(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]++|"")*+\z'

# Lines that are put in order in one task to see where records begin.
LINES_A_PART = 100_000
# Lines that a record may have. More mean that a quote was never closed.
MOST_LINES = 10_000

# Header order of the later game drop files.
DROP_HEADERS = [
    "GAME_ID",
    "GAME_DATE_EST",
    "HOME_TEAM_ID",
    "VISITOR_TEAM_ID",
    "SEASON",
    "PTS_home",
    "PTS_away",
    "HOME_TEAM_WINS",
    "GAME_STATUS_TEXT",
]


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a landed feed table ``{folder}/{name}.parquet``.

    Typing a feed is CPU-bound pattern matching fused into the scan. A feed
    written as a few large row groups scans in fewer tasks than the cluster
    has cores, so it is then spread round-robin over the default parallelism
    first; a feed that already splits widely is left as it is.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return (CRLF files)."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(text: Column) -> Column:
    """Split one CSV line into its unquoted text fields (array<string>); a line without quotes is only cut at its commas."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)

    def unquote(x: Column) -> Column:
        inner, after = (F.regexp_extract(x, QUOTED_PATTERN, i) for i in (1, 2))
        quoted = x.startswith('"') & x.rlike(f"^{QUOTED_PATTERN}")
        return F.when(quoted, F.concat(F.replace(inner, F.lit('""'), F.lit('"')), after)).otherwise(x)

    return F.when(text.contains('"'), F.transform(raw, unquote)).otherwise(F.split(text, ",", -1))


def missing_headers(lines: DataFrame, headers: Sequence[str]) -> DataFrame:
    """(feed_file, missing_field) for every needed header that a file's line 1 lacks.

    ``lines`` has ``feed_file``, ``line_no`` and ``line``. Names match exactly; a
    file without a line 1 lacks them all. Only first lines are shuffled.
    """
    first = F.max(F.when(F.col("line_no") == 1, strip_cr(F.col("line"))))
    files = lines.groupBy("feed_file").agg(first.alias("_text"))
    names = F.coalesce(split_fields(F.col("_text")), F.array().cast("array<string>"))
    needed = F.array(*[F.lit(h) for h in headers])
    return files.select("feed_file", F.explode(F.array_except(needed, names)).alias("missing_field"))


def _place(header: Column, name: str) -> Column:
    """Where the field under header ``name`` stands, from 1 (the last one if the name repeats); NULL if absent."""
    from_end = F.array_position(F.reverse(header), F.lit(name))
    return F.when(from_end > 0, (F.size(header) - from_end + 1).cast("int"))


def parse_lines(
    lines: DataFrame,
    headers: Sequence[str],
    position: Sequence[str] = ("feed_file", "line_no"),
    strict: bool = False,
) -> DataFrame:
    """Header-addressed text records from raw CSV lines.

    ``lines`` has ``feed_file``, ``line_no`` and ``line``; line 1 of each file
    is its header and binds fields by name. Output: the position columns,
    any of ``received_at`` present, and one string column per requested
    header (NULL when the file has no such header or the record is short).
    With ``strict``, reading a record of a file that lacks a header fails.

    Where a file's header has the fields is found once per file. Each record meets these places
    through a join on ``feed_file``; they are written first, one row per file, so that Spark knows their
    size and broadcasts them while they are small.
    """
    text = lines.withColumn("_text", strip_cr(F.col("line")))
    file_headers = text.filter(F.col("line_no") == 1).select(
        "feed_file", split_fields(F.col("_text")).alias("_header")
    )
    places = [_place(F.col("_header"), h).alias(f"_place{i}") for i, h in enumerate(headers)]
    needed = F.array(*[F.lit(h) for h in headers])
    lacking = F.array_join(F.array_except(needed, F.col("_header")), ", ").alias("_lacking")
    file_headers = written(file_headers.select("feed_file", *places, lacking), "file-headers")
    records = text.filter((F.col("line_no") > 1) & (F.col("_text") != ""))
    joined = records.join(file_headers, "feed_file", "inner").withColumn("_fields", split_fields(F.col("_text")))
    if strict:
        message = F.concat(F.lit("file "), "feed_file", F.lit(" lacks the headers "), "_lacking")
        checked = F.when(F.col("_lacking") == "", F.col("_fields")).otherwise(F.raise_error(message))
        joined = joined.withColumn("_fields", checked)
    extra = ["received_at"] if "received_at" in lines.columns else []
    return joined.select(
        *position,
        *extra,
        *[F.try_element_at("_fields", F.col(f"_place{i}")).alias(h) for i, h in enumerate(headers)],
    )


def number_lines(raw: DataFrame) -> DataFrame:
    """Exact line numbers for lines read from splittable text files.

    ``raw`` comes straight from ``scanned_lines``: ``_block`` is the byte offset of
    the file split that the line was read from, and before any shuffle a split's
    lines are consecutive and in file order, so row ids taken here keep that order.
    The rows are written with their ids, so that no later read takes other ids.
    Each split's line count and first row id give one row per split, and a running
    sum over a file's splits gives each split's first line number. No file is ever
    gathered into one task.
    """
    raw = written(raw.withColumn("_row", F.monotonically_increasing_id()), "lines")
    splits = raw.groupBy("feed_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first_row")
    )
    before = Window.partitionBy("feed_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "feed_file", "_block", "_first_row", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = raw.join(written(offsets, "split-offsets"), ["feed_file", "_block"], "inner")
    line_no = F.col("_offset") + (F.col("_row") - F.col("_first_row")) + F.lit(1)
    rest = [c for c in raw.columns if c not in ("feed_file", "_block", "_row", "line")]
    return numbered.select("feed_file", line_no.cast("bigint").alias("line_no"), *rest, "line")


def _before(rows: DataFrame, group: Sequence[str], order: str) -> DataFrame:
    """``rows`` with what is known about the quotes before each of them in its group.

    Each row either leaves the reader inside or outside of quotes whatever came before (``sets``), or
    it ``turns`` one into the other, or it changes nothing. So the state before a row is that after the last row
    that sets it (``known``, else NULL), turned as often as rows have turned it since (``odd``).
    """
    earlier = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_turns", F.coalesce(F.count_if("turns").over(earlier), F.lit(0)))
    last = F.last(F.when(F.col("sets").isNotNull(), F.struct("sets", "_turns")), ignorenulls=True).over(earlier)
    rows = rows.withColumn("_last", last)
    odd = (F.col("_turns") - F.coalesce("_last._turns", F.lit(0))) % 2 == 1
    return rows.withColumns({"known": F.col("_last.sets") != odd, "odd": odd}).drop("_turns", "_last")


def _changes(quotes: DataFrame) -> DataFrame:
    """The lines at which a record that spans lines begins or ends, in turns, with ``opens`` for the former.

    ``quotes`` are the lines with quotes. Whether one begins inside quotes depends on all before it. Files are cut
    into parts of consecutive lines; each part tells what it does to either state, which is carried over the parts,
    so no file is read in one task.
    """
    marked = written(_before(quotes, ["feed_file", "part"], "line_no"), "quotes")
    state = F.struct("sets", "turns", "known", "odd")
    parts = marked.groupBy("feed_file", "part").agg(F.max_by(state, "line_no").alias("end")).select("feed_file", "part", "end.*")
    parts = parts.withColumn("sets", F.coalesce("sets", F.col("known") != F.col("turns")))
    parts = parts.select("feed_file", "part", "sets", (F.col("sets").isNull() & (F.col("odd") != F.col("turns"))).alias("turns"))
    starts = _before(parts, ["feed_file"], "part").select("feed_file", "part", F.coalesce("known", "odd").alias("starts_inside"))
    opens = ~F.coalesce("known", F.col("starts_inside") != F.col("odd"))
    placed = marked.join(written(starts, "parts"), ["feed_file", "part"]).withColumn("opens", opens)
    leaves_open = F.when(F.col("opens"), F.col("outside")).otherwise(F.col("inside"))
    return placed.where(F.col("opens") == leaves_open).select("feed_file", "part", "line_no", "opens")


def _spans(changes: DataFrame) -> DataFrame:
    """(feed_file, line_no, record) for every line of the records that span lines; ``record`` is the first one's number.

    A record ends at the next change, which may lie in a later part. One that never ends gets more than
    ``MOST_LINES`` lines, as does any that is longer.
    """
    firsts = changes.groupBy("feed_file", "part").agg(F.min("line_no").alias("first"))
    later = F.lead("first").over(Window.partitionBy("feed_file").orderBy("part")).alias("later")
    following = F.lead("line_no").over(Window.partitionBy("feed_file", "part").orderBy("line_no"))
    ends = changes.withColumn("next", following).join(firsts.select("feed_file", "part", later), ["feed_file", "part"])
    last = F.least(F.coalesce("next", "later"), F.col("line_no") + MOST_LINES)
    return ends.where("opens").select("feed_file", F.col("line_no").alias("record"), F.explode(F.sequence("line_no", last)).alias("line_no"))


def join_lines(lines: DataFrame) -> DataFrame:
    """One row per CSV record from numbered lines: a line feed inside quotes doesn't end a record.

    ``lines`` has ``feed_file``, ``line_no`` and ``line``; the result has the same columns, with the
    number of a record's first line and its lines joined by line feeds. The records are the same however a
    file is divided. Only lines with quotes can begin or end a record that spans lines, so only these are put in
    order (``_changes``). Which lines belong to such records is kept in a table of bits, 64 lines a row; all other
    lines are records as they are, and aren't shuffled while that table is small enough to broadcast. A record of more than
    ``MOST_LINES`` lines, whose quote was probably never closed, fails the read.
    """
    leaves_open = lambda text: text.rlike(OPEN_PATTERN)
    # What a line does if it begins outside of quotes, and if it begins inside.
    outside, inside = leaves_open(F.col("line")), leaves_open(F.concat(F.lit('"'), "line"))
    part = (F.col("line_no") / LINES_A_PART).cast("long").alias("part")
    quotes = lines.where(F.col("line").contains('"')).select("feed_file", "line_no", part, outside.alias("outside"), inside.alias("inside"))
    quotes = quotes.select("*", F.when(F.col("outside") == F.col("inside"), F.col("outside")).alias("sets"), F.expr("outside and not inside").alias("turns"))
    quotes = written(quotes, "lines-with-quotes")
    if quotes.where("outside").isEmpty():
        return lines
    spans = written(_spans(_changes(quotes)), "spans")
    word, bit = F.shiftright("line_no", 6).alias("_word"), F.expr("shiftleft(1L, cast(line_no & 63 as int))")
    bits = written(spans.groupBy("feed_file", word).agg(F.bit_or(bit).alias("_bits")), "spanned-lines")
    found = lines.select("*", word).join(bits, ["feed_file", "_word"], "left")
    spanned = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))

    message = F.concat(F.lit("a quote opened in line "), "record", F.lit(" of "), "feed_file", F.lit(" is not closed"))
    line = F.when(F.col("line_no") - F.col("record") < MOST_LINES, F.col("line")).otherwise(F.raise_error(message))
    rest = [c for c in lines.columns if c not in ("feed_file", "line_no", "line")]
    together = F.array_sort(F.collect_list(F.struct("line_no", line.alias("line"))))
    records = found.where(spanned).join(spans, ["feed_file", "line_no"])
    records = records.groupBy("feed_file", F.col("record").alias("line_no")).agg(*[F.first(c).alias(c) for c in rest], together.alias("lines"))
    records = records.withColumn("line", F.array_join("lines.line", "\n")).select(*lines.columns)
    return found.where(~spanned).select(*lines.columns).union(records)


def scanned_lines(lines: DataFrame, name: Column | None = None) -> DataFrame:
    """File name, modification time and split offset of each line of a text scan.

    ``lines`` is a text source, batch or stream, read with ``lineSep="\\n"`` (a
    carriage return stays in the line and is removed by the parser). ``name`` says how files are
    called if not by their own names.
    """
    return lines.select(
        (F.col("_metadata.file_name") if name is None else name).alias("feed_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` with exact line numbers, read splittably."""
    return number_lines(scanned_lines(spark.read.option("lineSep", "\n").text(path)))


def csv_records(spark: SparkSession, path: str, headers: Sequence[str]) -> DataFrame:
    """Header-addressed text records of the CSV files under ``path``.

    ``feed_file`` is the file name, ``line_no`` the number of a record's first line in it and
    ``received_at`` its modification time. Large files are read in splits
    like any text file, also if quoted fields span lines. A file that lacks one of
    ``headers`` fails the read.
    """
    return parse_lines(join_lines(read_lines(spark, path)), headers, ("feed_file", "line_no"), strict=True)
