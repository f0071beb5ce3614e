import io
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from matchframe.llm import hilbert_shards, sequence_packing, source_mixing, tokenizing, warc_archive

TEXTS = [
    None, "", " ", "a", "two words", "  lead and trail  ", "it's  1 2\n\n x\t y", "naïve 東京 🙂 don't",
    "a<|endoftext|> b <|endoftext|>", "x" * 5000, "word " * 3000, "  odd   spaces \x1c here",
]


@pytest.mark.parametrize(("dims", "bits"), [(2, 3), (3, 2), (1, 4)])
def test_hilbert_curve_visits_each_cell_by_single_steps(spark, dims, bits):
    cells = spark.range(1 << dims * bits)
    axes = [F.shiftright("id", bits * d).bitwiseAND(F.lit((1 << bits) - 1)) for d in range(dims)]
    found = cells.select(F.array(*axes).alias("x")).select("x", hilbert_shards.hilbert_index(F.col("x"), dims, bits).alias("i"))
    rows = sorted(found.collect(), key=lambda r: r["i"])
    assert [r["i"] for r in rows] == list(range(1 << dims * bits))
    assert all(sum(abs(a - b) for a, b in zip(p["x"], q["x"], strict=True)) == 1 for p, q in zip(rows, rows[1:], strict=False))


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(i % 300, "hot" if i % 3 else None, i % 7, "s") for i in range(1003)]
    docs = spark.createDataFrame(rows, "id int, source string, size int, slot string")
    placed = hilbert_shards.hilbert_shards(docs, ["source", "size"], shards=10, bits=3).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
    assert sorted(len(s) for s in slots.values()) == [100] * 7 + [101] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert hilbert_shards.hilbert_shards(docs.limit(0), ["source"], shards=10).count() == 0


def test_token_ids_are_those_of_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    encoder = tokenizing.PieceEncoder(tokenizing.vocabulary(path))
    for _ in range(2):  # the second time from memory
        got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(TEXTS)]
        assert got == [plain.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_remembered_pieces_stay_bounded(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED", 10)
    encoder = tokenizing.PieceEncoder(tokenizing.vocabulary())
    texts = [" ".join(f"w{i}x{j}" for j in range(8)) for i in range(9)]
    assert [len(x) for x in encoder.encode(texts)] == [len(x) for x in tokenizing.PieceEncoder(tokenizing.vocabulary()).encode(texts)]
    assert len(encoder.known) <= 10


def test_words_remembered_without_their_marks_stay_bounded(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED", 10)
    encoder = tokenizing.PieceEncoder(tokenizing.vocabulary())
    for i in range(9):
        list(encoder.encode([" ".join(f"w{i}x{j}y!" for j in range(8))]))
    assert len(encoder.known) <= 10


def test_packing_round_trip(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS * 3)], "doc_id long, text string, length int")
    packed = sequence_packing.pack(sequence_packing.token_pieces(docs, capacity=64, with_ids=True), capacity=64).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in packed:
        assert r["length"] == len(r["ids"]) // 4 and r["ids_crc32"] == zlib.crc32(r["ids"])
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        texts[r["doc_id"]].append((r["piece"], r["start"], bytes(r["ids"])))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    encoder = tokenizing.PieceEncoder(tokenizing.vocabulary())
    for i, ids in enumerate(encoder.encode(TEXTS * 3)):
        pieces = sorted(texts[i])
        assert b"".join(p[2] for p in pieces) == ids + b"\0\0\0\0"
        assert all(len(p[2]) == 256 for p in pieces[1:])
    empty = sequence_packing.token_pieces(docs.limit(0))
    assert sequence_packing.pack(empty).count() == 0


def test_the_packed_corpus_holds_the_tokens_themselves(spark, scratch):
    docs = spark.createDataFrame([(None, "two words"), (None, "another text")], "doc_id long, text string")
    packed = corpus_pipeline.pack_sequences(spark, docs, scratch).orderBy("sequence_id", "offset").collect()
    encoder = tokenizing.PieceEncoder(tokenizing.vocabulary())
    assert {bytes(r["ids"]) for r in packed} == {ids + b"\0\0\0\0" for ids in encoder.encode(["two words", "another text"])}


def fewest(lengths, capacity):
    """The least number of sequences, by trying every place for every piece."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for j, room in enumerate(rooms):
            if room >= lengths[i] and room not in rooms[:j]:
                place(i + 1, [*rooms[:j], room - lengths[i], *rooms[j + 1 :]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    lengths = sorted(lengths, reverse=True)
    place(0, [])
    return best


def test_dominance_reduction_never_costs_a_sequence():
    rng = random.Random(5)
    for _ in range(300):
        capacity = rng.choice([10, 17, 30])
        lengths = [rng.randint(rng.choice([1, capacity // 5, capacity // 3]), capacity) for _ in range(rng.randint(1, 9))]
        left = np.bincount(lengths, minlength=capacity + 1)
        plan = sequence_packing.PackingPlan(left, np.zeros(capacity + 1, dtype=np.int64))
        for length in range(capacity, 0, -1):
            while left[length] and (found := sequence_packing._dominating_set(left, length, capacity)):
                plan.fix(found)
        rest = [size for size, n in enumerate(left) for _ in range(n)]
        assert plan.sequences + fewest(rest, capacity) == fewest(lengths, capacity)
        whole = sequence_packing.plan_packing(Counter(lengths), capacity)
        assert not whole.left.any() and whole.sequences <= fewest(lengths, capacity) + 1


def test_mix_reaches_targets_without_excess(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice(["a", "a", "a", "b", "c", None]), 0) for i in range(3000)]
    rows += [(None, "null id", "a", 0), (5000, None, "only empty", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, block int")
    first = source_mixing.mixed_amounts(docs, shards=5).collect()
    assert len(first) == len(rows)
    taken, target = Counter(), {}
    for r in first:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in first))
    assert all(abs(taken[s] - t) <= 60 for s, t in target.items())
    blocks = Counter(shard for r in first for shard in r["shards"])
    assert set(blocks) == set(range(5))
    mixed = source_mixing.mix(docs, shards=5)
    assert mixed.columns == docs.columns
    copies = Counter(r["doc_id"] for r in mixed.collect())
    assert all(copies[r["doc_id"]] == len(r["shards"]) for r in first)
    assert source_mixing.mix(docs.limit(0)).count() == 0


def test_amounts_are_those_of_the_rows_dealt_out(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "two words", "ab"[i % 2]) for i in range(200)], "doc_id long, text string, source string")
    deal = source_mixing._dealt
    monkeypatch.setattr(source_mixing, "_dealt", lambda *args: deal(*args).where("row.doc_id >= 100"))
    taken = {r["doc_id"]: r["taken"] for r in source_mixing.mixed_amounts(docs).collect()}
    assert len(taken) == 200 and not any(taken[i] for i in range(100)) and any(taken.values())


def test_splitting_tree_deals_out_every_block_evenly():
    table = source_mixing.split_over_shards(np.array([700, 30, 0, 5]), 7, np.random.default_rng(1))
    assert table.sum(axis=0).tolist() == [700, 30, 0, 5] and set(table.sum(axis=1)) == {105}


PAGES = [(1, "http://a/", "<p>x"), (2, "http://b/\r\nX: y", "<p>x"), (3, None, None), (4, "u", ""), (None, "u", "<p>x"), (5, "u", "WARC/1.1\r\n\r\nü" * 99)]


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, payload string")
    records = warc_archive.read_archives(spark, warc_archive.write_archives(pages), with_payload=True).collect()
    found = {r["page_id"]: (r["record_type"], r["refers_to"], r["payload_bytes"]) for r in records}
    assert found == {
        1: ("revisit", 2, 4), 2: ("response", None, 4), 3: ("revisit", 4, 0), 4: ("response", None, 0),
        None: ("response", None, 4), 5: ("response", None, 1386),
    }
    html = {p[0]: (p[2] or "").encode() for p in PAGES}
    assert all(r["payload_digest"] == warc_archive.payload_digest(html[r["page_id"]]) for r in records)
    assert all(bytes(r["payload"]) == html[r["page_id"]] for r in records if r["record_type"] == "response")
    assert warc_archive.archived_pages(pages.limit(0)).count() == 0


class Opened(io.BytesIO):
    def size(self):
        return len(self.getvalue())


@pytest.mark.parametrize("packed", [True, False])
def test_damage_costs_only_the_damaged_records(packed):
    # The damage is made up for the test: a flipped byte, a cut record and junk in between.
    rng = random.Random(7)
    records = [warc_archive.encode_record(i, "u", rng.randbytes(500), None, "2026-01-01T00:00:00Z") for i in range(8)]
    parts = [zlib.compress(r, wbits=31) if packed else r for r in records]
    parts[2] = parts[2][:-100] + bytes([parts[2][-100] ^ 255]) + parts[2][-99:]
    parts[4] = parts[4][:200]
    parts[6] = b"\x1f\x8b\x08 junk WARC/1." + parts[6]
    parts[7] = parts[7][:-30]
    found = list(warc_archive.salvage(Opened(b"".join(parts))))
    assert [r["page_id"] for r in found if "gap" not in r] == [0, 1, 3, 5, 6]
    starts = np.cumsum([0, *map(len, parts)])
    gaps = [(r["start"], r["end"]) for r in found if "gap" in r]
    junk = len(b"\x1f\x8b\x08 junk WARC/1.")
    assert gaps == [(starts[2], starts[3]), (starts[4], starts[5]), (starts[6], starts[6] + junk), (starts[7], starts[8])]


@pytest.mark.parametrize("packed", [True, False])
def test_a_url_may_end_like_a_version_line(packed):
    # The damage is made up for the test: records cut inside a url and inside a field's name.
    url = "https://example.org/specs/WARC/1.1"
    records = [warc_archive.encode_record(i, url, b"<p>", None, "2026-01-01T00:00:00Z") for i in range(5)]
    records[1] = records[1][: records[1].index(b"/specs")]
    records[3] = records[3][: records[3].index(b"-Date")]
    found = list(warc_archive.salvage(Opened(b"".join(zlib.compress(r, wbits=31) if packed else r for r in records))))
    assert [(r["page_id"], r["url"]) for r in found if "gap" not in r] == [(0, url), (2, url), (4, url)]
    assert sum("gap" in r for r in found) == 2


def test_a_page_with_a_very_long_url_is_read_back():
    url = "https://example.org/?q=" + "x" * (1 << 21)
    record = warc_archive.encode_record(1, url, b"<p>", None, "2026-01-01T00:00:00Z")
    assert [r.get("url") for r in warc_archive.salvage(Opened(zlib.compress(record, wbits=31)))] == [url]


def test_texts_with_a_common_start_are_kept_apart(spark):
    rows = [(i, f"common_crawl_{2000 + i % 8}") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    placed = hilbert_shards.hilbert_shards(docs, ["source"], shards=8, tie=["doc_id"])
    assert placed.select("shard", "source").distinct().count() == 8
    assert hilbert_shards.hilbert_shards(docs.limit(0), ["source"], shards=9).isEmpty()


def test_salvage_logs_gaps_and_reads_long_headers(spark, scratch):
    record = lambda page_id, url: warc_archive.encode_record(page_id, url, b"page", None, "2020-01-01T00:00:00Z")
    parts = [record(1, "a"), b"made-up damage" * 9, record(2, "u" * (1 << 21)), record(3, "b")]
    with open(f"{scratch}/damaged.warc", "wb") as file:
        file.write(b"".join(parts))
    files = spark.createDataFrame([(f"file:{scratch}/damaged.warc",)], "file string")
    found = warc_archive.salvaged_records(spark, files, f"{scratch}/gaps")
    assert sorted(row["page_id"] for row in found.collect()) == [1, 2, 3]
    gap = spark.read.parquet(f"{scratch}/gaps").collect()
    assert [(row["start"], row["end"]) for row in gap] == [(len(parts[0]), len(parts[0]) + len(parts[1]))]
