"""Near-duplicate texts by SimHash fingerprints and deletion-variant signatures.

A fingerprint has 64 bits; a bit is set if more than half of the text's shingle
hashes have it. Two texts are linked if their fingerprints differ in at most
``max_distance`` bits. To find the links without comparing all pairs, the 64 bits
are cut into just so many segments that one of them differs in at most one bit.
Every fingerprint is then indexed under each segment with each single bit blanked
out, and fingerprints that share such a variant are compared.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.components import connected_components
from matchframe.llm.rows import located, without
from matchframe.session import written

BITS = 64
#: Fingerprints under one variant that are compared pair by pair; more are linked through midpoints.
CROWD = 8
#: Hashes whose bits are counted at a time, to bound the memory for long texts.
BLOCK = 1 << 16


def fingerprint_of(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned fingerprint of one text.

    A-Z is lower-cased and words are runs of anything but ASCII white space. A text
    of fewer words than a shingle is one shingle; null or no words give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    else:
        shingles = iter([b" ".join(words)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), BLOCK):
        block = hashes[start : start + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of ``text`` as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint_of(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return of(text)


def fingerprint_links(classes: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) that join up all of the distinct ``fingerprint`` within ``max_distance`` bits.

    Fingerprints are compared pair by pair where few share a variant. Where many do,
    they are joined through midpoints instead: two fingerprints are within two bits
    exactly if flipping at most one bit of each can make them equal, so all that
    reach one midpoint are linked to the smallest of them. That keeps the rows in
    proportion to the fingerprints and loses no connection.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    segments = max_distance // 2 + 1
    width = BITS // segments
    # For each blanked bit, the mask that leaves the other bits of its segment.
    masks = [((1 << width) - 1 << bit // width * width) & ~(1 << bit) for bit in range(BITS)]
    mask = F.array(*(F.lit(int(np.uint64(m).astype(np.int64))) for m in masks))
    variants = classes.select("fingerprint", F.posexplode(mask).alias("bit", "mask")).select(
        "fingerprint", "bit", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("variant")
    )
    shared = variants.groupBy("bit", "variant").agg(F.count("*").alias("members")).where("members > 1")
    # Spark takes the variants to be as few as the fingerprints and would broadcast them.
    index = written(variants.join(shared.hint("merge"), ["bit", "variant"]), "variants")

    few = index.where(F.col("members") <= CROWD)
    differing = F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint")))
    compared = (
        few.alias("x")
        .join(few.alias("y"), ["bit", "variant"])
        .where(F.col("x.fingerprint") < F.col("y.fingerprint"))
        .where(differing <= max_distance)
        .select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b"))
        .distinct()
    )
    crowded = index.where(F.col("members") > CROWD).select("fingerprint").distinct()
    return compared.union(_through_midpoints(crowded, max_distance))


def _through_midpoints(classes: DataFrame, max_distance: int) -> DataFrame:
    """Links of fingerprints to the smallest one that reaches the same midpoint.

    For one bit, a midpoint is the fingerprint with one bit blanked; for two, it is
    the fingerprint itself or one with a single bit flipped.
    """
    bits = F.array(*(F.lit(-(1 << 63) if b == 63 else 1 << b) for b in range(BITS)))
    if max_distance == 1:
        reached = classes.select("fingerprint", F.posexplode(bits).alias("bit", "flip")).withColumn(
            "point", F.col("fingerprint").bitwiseAND(F.bitwise_not("flip"))
        )
    else:
        flips = F.concat(F.array(F.lit(0).cast("long")), bits)
        reached = classes.select("fingerprint", F.lit(0).alias("bit"), F.explode(flips).alias("flip")).withColumn(
            "point", F.col("fingerprint").bitwiseXOR(F.col("flip"))
        )
    reached = reached.select("fingerprint", "bit", "point")
    least = reached.groupBy("bit", "point").agg(F.min("fingerprint").alias("least"), F.count("*").alias("n"))
    return (
        reached.join(least.where("n > 1").hint("merge"), ["bit", "point"])
        .where("fingerprint > least")
        .select(F.col("fingerprint").alias("a"), F.col("least").alias("b"))
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` (doc_id, text, any more columns) with ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest doc_id that can be reached over links, the row's
    own included; it is null only if no row of the group has an id. Null and empty
    texts share the fingerprint zero and are linked like any other. Only fingerprints,
    each once, take part in the search, so equal texts cost nothing more. ``text``
    and columns named like the new ones are left out of the result.
    """
    kept = [c for c in docs.columns if c not in ("text", "fingerprint", "component_id", "root")]
    prints = written(docs.select(*kept, fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "prints")
    classes = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "classes")
    parts = connected_components(fingerprint_links(classes, max_distance)).withColumnRenamed("node", "fingerprint")
    labelled = classes.join(parts, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    labelled = written(labelled, "parts")
    firsts = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = written(labelled.join(firsts, "root").select("fingerprint", "root", "component_id"), "components")
    return prints.join(component, "fingerprint").select(*kept, "fingerprint", "component_id", "root")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest doc_id.

    Ids that are null come last, and among rows with the same id the first stored stays.
    """
    rows = located(docs)
    narrow = rows.select("row.doc_id", "row.text", "file", "position")
    groups = written(near_duplicate_groups(narrow, shingle_words, max_distance), "groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "file", "position")
    first = written(groups.groupBy("root").agg(F.min(order).alias("first")), "firsts")
    dropped = groups.join(first, "root").where(order != F.col("first"))
    return without(rows, written(dropped.select("file", "position"), "dropped"))
