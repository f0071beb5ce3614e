"""Exact deduplication of texts with a streaming index that never forgets.

Documents are fingerprinted into a landing folder. A stream keeps one entry per
digest in a disk-backed state store without expiry: how many texts had it, and the
identifier and storage place of the best one so far. Given a folder to keep the index
in, ``best_by_digest`` reads later deliveries alone and they meet all that came before;
``duplicate_groups`` starts a new index for the documents at hand. Texts whose digest was hit are then
compared byte for byte, so a digest collision never merges different texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.rows import located, without
from matchframe.session import fresh_dir, written

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Memory that all state stores of an executor share; the rest of the index is on its disk.
STATE_MEMORY_MB = 200


def normalised(text: Column) -> Column:
    """``text`` without ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for space in " \n\t\r\x0b\x0c":
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def best_by_digest(landing: str, template: DataFrame, bytes_per_batch: int = 100 << 30, kept_in: str | None = None) -> DataFrame:
    """The stream's index over all files in ``landing``: (digest, best, group_size).

    ``best`` is the least ``rank``. Runs until the landed files are used up, in
    micro-batches of about ``bytes_per_batch``; each writes the entries that it
    changed to a folder of its own, so a repeated batch replaces what it wrote.

    The index stays in the folder ``kept_in``, which all executors must reach. The next
    call with the same ``landing`` and ``kept_in`` reads only files landed since then.
    """
    spark = template.sparkSession
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # Each partition has a store of its own; without this, every one reserves megabytes of disk.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB", STATE_MEMORY_MB)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    kept_in = kept_in or fresh_dir(spark, "digest-index")
    out = f"{kept_in}/entries"

    def commit(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out}/batch={batch}")

    index = (
        session.readStream.schema(template.schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(landing)
        .groupBy("digest")
        .agg(F.min("rank").alias("best"), F.count("*").alias("group_size"))
    )
    entries = index._jdf.schema().toDDL()
    spark.createDataFrame([], entries).write.mode("ignore").parquet(f"{out}/batch=-1")  # there may be no batch at all
    query = (
        index.writeStream.outputMode("update")
        .option("checkpointLocation", f"{kept_in}/state")
        .foreachBatch(commit)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # An entry's size only grows, so the latest state is the largest.
    latest = F.max_by("best", "group_size").alias("best"), F.max("group_size").alias("group_size")
    return spark.read.schema(f"{entries}, batch int").parquet(out).groupBy("digest").agg(*latest)


def duplicate_groups(docs: DataFrame, digest=sha256) -> DataFrame:
    """For every row of ``docs`` (doc_id, text, any more): which row of its group stays.

    Texts are equal if they are so without white space. The row with the most code
    points in the original text stays, then that with the smallest doc_id (null
    last), then the first stored, so repeated rows leave exactly one. Returns
    doc_id, file, position, keep_id, group_size, kept and digest. ``digest`` maps
    a normalised text to its digest.
    """
    return _groups(located(docs), digest)


def _groups(rows: DataFrame, digest) -> DataFrame:
    text = normalised(F.col("row.text"))
    rank = F.struct(
        (-F.length(F.coalesce("row.text", F.lit("")))).alias("shortness"),
        F.col("row.doc_id").isNull().alias("unnamed"),
        F.col("row.doc_id").alias("doc_id"),
        "file",
        "position",
    )
    spark = rows.sparkSession
    landing = fresh_dir(spark, "landing")
    prints = rows.select(digest(text).alias("digest"), rank.alias("rank"))
    prints.write.parquet(landing)
    prints = spark.read.schema(prints.schema).parquet(landing)
    groups = written(best_by_digest(landing, prints), "groups")

    # Texts are fetched by their places, which are all different, so the copies of one text come in many tasks,
    # and each passes it on once.
    places = prints.join(groups.where("group_size > 1"), "digest").select("digest", "rank.file", "rank.position")
    texts = rows.select(text.alias("text"), "file", "position").join(written(places, "hits"), ["file", "position"])
    ends = texts.groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b"))
    clashes = written(ends.where("a <> b").select("digest"), "clashes")
    found = prints.join(groups, "digest")
    if not clashes.isEmpty():
        # Different texts under one digest: group these by the text itself.
        clashing = texts.join(clashes, "digest").join(prints.select("rank", "rank.file", "rank.position"), ["file", "position"])
        split = clashing.groupBy("digest", "text").agg(F.min("rank").alias("best"), F.count("*").alias("group_size"))
        split = clashing.select("digest", "text", "rank").join(split, ["digest", "text"])
        found = found.join(clashes, "digest", "left_anti").unionByName(split.drop("text"))
    return found.select(
        "rank.doc_id",
        "rank.file",
        "rank.position",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("rank") == F.col("best")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, columns unchanged."""
    rows = located(docs)
    dropped = _groups(rows, sha256).where("not kept").select("file", "position")
    return without(rows, written(dropped, "dropped"))
