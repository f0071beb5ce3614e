import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from matchframe.llm import exact_duplicates, near_duplicates
from matchframe.llm.components import connected_components
from matchframe.session import written

SCHEMA = "doc_id long, text string, kept string, file string, root string"


def docs_of(spark, texts):
    """Made-up documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "a", "b", None) for i, t in texts], SCHEMA)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b É", "b É d")]
    assert near_duplicates.fingerprint_of("A  b\tÉ\nd") == hashes[0] & hashes[1]
    assert near_duplicates.fingerprint_of("One two") == xxhash.xxh64_intdigest("one two", 42)
    assert near_duplicates.fingerprint_of(None) == near_duplicates.fingerprint_of(" \n") == 0


@pytest.mark.parametrize("distance", [1, 2])
def test_links_join_up_what_all_pairs_would(spark, distance):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(30)]
    prints = {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centres for _ in range(3)}
    crowd = rng.getrandbits(64)  # many fingerprints around one, as near copies of one text have
    prints |= {crowd ^ (1 << a) ^ (1 << b) for a in range(0, 64, 3) for b in range(0, 64, 7)}
    values = np.array(sorted(prints), dtype=np.uint64)
    rows = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    found = connected_components(near_duplicates.fingerprint_links(rows, distance)).collect()
    root = {r["node"]: r["root"] for r in found}
    group = {int(v): {int(v)} for v in values.view(np.int64)}
    for i, v in enumerate(values):
        for w in values[i + 1 :][np.bitwise_count(values[i + 1 :] ^ v) <= distance]:
            a, b = group[int(v.view(np.int64))], group[int(w.view(np.int64))]
            if a is not b:
                a |= b
                for x in b:
                    group[x] = a
    assert all(root.get(x, x) == min(members) for x, members in group.items())


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(50)] + [(7, 7), (200, 201), (201, 200)]
    roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(50)} | {200: 200, 201: 200}


def test_near_duplicates_keep_one_of_each_group(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    texts = [(3, long), (2, long.upper()), (None, long), (5, None), (4, ""), (9, "alone here now"), (9, "alone here now")]
    docs = docs_of(spark, texts)
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert groups == {3: 2, 2: 2, None: 2, 5: 4, 4: 4, 9: 9}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 4, 9]
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_exact_duplicates_keep_the_longest_then_the_lowest_id(spark):
    texts = [(1, "a b"), (2, "a  b"), (3, "a \tb"), (4, None), (5, ""), (6, "A b"), (7, "é"), (7, "é"), (None, "ab"), (8, "a b")]
    docs = docs_of(spark, texts)
    found = exact_duplicates.duplicate_groups(docs).collect()
    rows = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in found}
    assert rows == {
        (1, 2, 4, False), (2, 2, 4, True), (3, 2, 4, False), (None, 2, 4, False), (4, 4, 2, True), (5, 4, 2, False),
        (6, 6, 1, True), (7, 7, 2, True), (7, 7, 2, False), (8, 8, 1, True),
    }
    assert {r["digest"] for r in found if r["doc_id"] == 1} == {hashlib.sha256(b"ab").hexdigest()}
    kept = exact_duplicates.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 4, 6, 7, 8]
    assert exact_duplicates.duplicate_groups(docs.limit(0)).count() == 0


def test_texts_that_share_a_digest_are_told_apart(spark):
    docs = docs_of(spark, [(1, "aa"), (2, "bb"), (3, "b b"), (4, "a a"), (5, "c")])
    found = exact_duplicates.duplicate_groups(docs, digest=lambda text: F.length(text).cast("string"))
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in found.collect()} == {
        1: (4, 2), 4: (4, 2), 2: (3, 2), 3: (3, 2), 5: (5, 1)
    }


def test_later_deliveries_meet_earlier_ones(spark, tmp_path):
    landing = str(tmp_path / "landing")
    prints = spark.createDataFrame([("x", 2), ("y", 5)], "digest string, rank int")
    prints.write.parquet(landing)
    spark.createDataFrame([("x", 1)], "digest string, rank int").write.mode("append").parquet(landing)
    index = exact_duplicates.best_by_digest(landing, prints, bytes_per_batch=1)  # a batch for each file
    assert {tuple(r) for r in index.collect()} == {("x", 1, 2), ("y", 5, 1)}


def test_a_kept_index_reads_a_later_delivery_alone(spark, tmp_path):
    landing, kept_in = str(tmp_path / "landing"), str(tmp_path / "index")
    deliver = lambda rows: spark.createDataFrame(rows, "digest string, rank int").write.mode("append").parquet(landing)
    deliver([("x", 2), ("y", 5)])
    prints = spark.read.parquet(landing)
    entries = lambda: {tuple(r) for r in exact_duplicates.best_by_digest(landing, prints, kept_in=kept_in).collect()}
    assert entries() == {("x", 2, 1), ("y", 5, 1)}
    deliver([("x", 1), ("z", 3)])
    assert entries() == {("x", 1, 2), ("y", 5, 1), ("z", 3, 1)}
    changed = spark.read.parquet(f"{kept_in}/entries").where("batch > 0").select("digest", "group_size")
    assert {tuple(r) for r in changed.collect()} == {("x", 2), ("z", 1)}
    assert entries() == {("x", 1, 2), ("y", 5, 1), ("z", 3, 1)}  # nothing new has landed


def test_rows_that_a_frame_repeats_are_duplicates(spark, scratch):
    spark.createDataFrame([(1, "one text here"), (2, "another text there")], "doc_id long, text string").write.parquet(scratch + "/docs")
    stored = spark.read.parquet(scratch + "/docs")
    for repeated in (stored.select("*", F.explode(F.array(F.lit(1), F.lit(2))).alias("copy")).drop("copy"), stored.union(stored)):
        for drop in (exact_duplicates.drop_exact_duplicates, near_duplicates.drop_near_duplicates):
            assert sorted(row["doc_id"] for row in drop(repeated).collect()) == [1, 2]


def test_shared_variants_are_not_broadcast(spark, monkeypatch):
    plans = {}

    def noted(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return written(df, label)

    monkeypatch.setattr(near_duplicates, "written", noted)
    near_duplicates.fingerprint_links(written(spark.range(9).toDF("fingerprint"), "prints"))
    assert "SortMergeJoin" in plans["variants"] and "Broadcast" not in plans["variants"]


@pytest.mark.parametrize("distance", [1, 2])
def test_midpoints_are_not_broadcast(spark, distance):
    links = near_duplicates._through_midpoints(written(spark.range(9).toDF("fingerprint"), "prints"), distance)
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
