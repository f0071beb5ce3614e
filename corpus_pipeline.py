"""A training corpus from raw documents: filter, deduplicate, mix and pack.

Each stage is a function of (spark, docs, folder) that returns a DataFrame. It is
written as Parquet and read again as the next stage's ``docs``. All but the last
return the columns of ``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchframe.llm import exact_duplicates, near_duplicates, quality_rules, sequence_packing, source_mixing
from matchframe.session import written


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the certified quality rules reject."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return exact_duplicates.drop_exact_duplicates(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group within two bits of their SimHash fingerprints."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out or repeat documents so that sources reach their target weights."""
    return source_mixing.mix(docs, share=1.5, most=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048, ready to train on: each piece has its token ids."""
    return sequence_packing.pack(sequence_packing.token_pieces(docs, capacity=2048, with_ids=True), capacity=2048)


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact dedup", keep_distinct_documents),
    ("near dedup", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
