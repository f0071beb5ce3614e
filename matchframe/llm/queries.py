"""The corpus operators applied to a folder of tables.

Every function takes (spark, folder), reads whole tables from ``folder`` and returns
one row for each document, page or piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm import (
    exact_duplicates,
    exact_search,
    hilbert_shards,
    near_duplicates,
    quality_model,
    quality_rules,
    sequence_packing,
    source_mixing,
    tokenizing,
    toxicity_model,
    warc_archive,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Every fifth document by checksum of its id; classifiers never learn from these."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most two bits.

    Columns: doc_id, fingerprint (16 hex digits), component_id (the smallest doc_id of
    the group).
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    groups = near_duplicates.near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that a document is of good quality: doc_id, held_out, score, predicted."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return quality_model.score_quality(docs, labels, held_out(F.col("doc_id")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """40 shards of equally many documents along a Hilbert curve over source, language and size.

    Columns: doc_id, size (UTF-8 bytes and 16 more), text_crc32, law (``rows``: row
    counts are at most one apart), shard, slot (the place in the shard) and grown_shard
    (null, as this law says nothing about more shards); then the source and lang that a
    reader can prune by.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        "source",
        "lang",
    )
    placed = hilbert_shards.hilbert_shards(docs, ["source", "lang", "size"], shards=40, tie=["doc_id"])
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
        "lang",
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal text but for white space, and which one of each stays.

    Columns: doc_id, keep_id, group_size, kept, text_sha256 (of the text without white space).
    """
    groups = exact_duplicates.duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages written to WARC archives and read back.

    Columns: page_id, payload_bytes, payload_digest, record_type (response or revisit),
    refers_to (the page whose payload a revisit repeats).
    """
    return warc_archive.archived_pages(_table(spark, folder, "pages"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into sequences of 2048 tokens.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    docs = _table(spark, folder, "documents")
    return sequence_packing.pack(sequence_packing.token_pieces(docs, capacity=2048), capacity=2048)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that a document is toxic: doc_id, held_out, score, predicted."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return toxicity_model.score_toxicity(docs, labels, held_out(F.col("doc_id")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document: doc_id, n_bytes, n_tokens, over_limit (more than 512)."""
    return tokenizing.token_counts(_table(spark, folder, "documents"), limit=512)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes.

    Sources weigh 3, 1 and 2 in turn and share half as many words again as there are; none
    gets more than twice its own. Columns: doc_id, size, source_size, target, taken.
    """
    mixed = source_mixing.mixed_amounts(_table(spark, folder, "documents"), share=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass quality rules with certified cutoffs for each language.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept; then the statistics that the rules judge.
    """
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    verdicts = quality_rules.assess_quality(docs, labels)
    return verdicts.select("doc_id", *quality_rules.BASE_COLUMNS, "base_failed", "kept", *quality_rules.CUTOFFS)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors most similar to every fiftieth one: query_id, rank, vec_id, score.

    The score is the inner product of the vectors in steps of 1/256. Vectors that are null or hold a
    null, an infinity or not a number take no part.
    """
    stored = _table(spark, folder, "embeddings")
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = stored.select("vec_id", F.when(F.forall("embedding", number), steps).alias("vector"))
    return exact_search.nearest_by_product(vectors, F.col("vec_id") % 50 == 0, k=5)
