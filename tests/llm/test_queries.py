"""Every query over a small folder of tables, held against plain Python; all rows are made up for the tests."""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from matchframe.llm import queries

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
NICE = "the river runs past an open garden where seven people read their morning paper in good light".split()
JUNK = "buy # now $$ click >> win | free %% cash & best <<".split()
RUDE = "grobnik scumwad".split()


def words(text):
    return re.findall("[^ \t-\r]+", text or "")


def made_up_rows():
    rng = random.Random(3)
    docs, labels = [], []
    for i in range(400):
        good, toxic = i % 4 > 0, i % 7 == 0
        text = [rng.choice(NICE if good else JUNK) + rng.choice(["", "s", "ly"]) for _ in range(rng.randrange(25, 90))]
        if toxic:
            text[3::9] = [rng.choice(RUDE) for _ in text[3::9]]
        docs.append((i, " ".join(text), rng.choice(["en", "de", None]), rng.choice(["a", "a", "b", None]), None))
        labels.append((i, int(good), int(toxic)))
    copied = docs[5][1]
    odd = [None, "", " \n\t", "one", "ONE", copied.replace(" ", "  ", 3), copied.upper(), copied, copied + " once", "naïve 東京 🙂 <|endoftext|>",
           " ".join(f"w{i}" for i in range(6000))]
    docs += [(1000 + i, text, "en", "c", 7) for i, text in enumerate(odd)]
    html = [None, "", "<p>a</p>", "<p>a</p>", "<p>WARC/1.0\r\n\r\n</p>", "é" * 70_000, "é" * 70_000, "<p>b</p>"]
    pages = [(i, f"https://example.org/{i}" if i % 3 else None, text) for i, text in enumerate(html)]
    vectors = [(i, [rng.gauss(0, 1) for _ in range(8)], 0) for i in range(120)]
    vectors += [(150, None, 0), (151, [float("nan")] * 8, 0), (200, vectors[7][1], None)]
    return {"documents": docs, "labels": labels, "pages": pages, "embeddings": vectors}


@pytest.fixture(scope="module")
def tables():
    return made_up_rows()


def store_tables(spark, folder, tables):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables[name], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tables, tmp_path_factory):
    return store_tables(spark, tmp_path_factory.mktemp("corpus"), tables)


@pytest.fixture(scope="module")
def texts(tables):
    return {row[0]: row[1] for row in tables["documents"]}


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def fingerprint(text):
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]
    shingles = [" ".join(lower[i : i + 3]) for i in range(max(1, len(lower) - 2))] if lower else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_documents(spark, folder, texts):
    prints = {i: fingerprint(t) for i, t in texts.items()}
    least = dict(zip(prints, prints))
    while True:
        new = {i: min(least[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if new == least:
            break
        least = new
    found = by_id(queries.near_duplicate_documents(spark, folder))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in found.items()} == {i: (f"{prints[i]:016x}", least[i]) for i in prints}


@pytest.mark.parametrize(("query", "mark", "cutoff"), [(queries.document_quality, 1, 0.3), (queries.document_toxicity, 2, 0.5)])
def test_classifiers_tell_held_out_documents_apart(spark, folder, tables, texts, query, mark, cutoff):
    found = by_id(query(spark, folder))
    assert found.keys() == texts.keys()
    for i, r in found.items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= cutoff)
    right = [found[row[0]]["predicted"] == row[mark] for row in tables["labels"] if found[row[0]]["held_out"]]
    assert len(right) > 50 and sum(right) >= 0.95 * len(right)


def test_document_shards(spark, folder, texts):
    slots = defaultdict(list)
    for i, r in by_id(queries.document_shards(spark, folder)).items():
        text = (texts[i] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(text) + 16, zlib.crc32(text), "rows", None)
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(40))
    assert {len(s) for s in slots.values()} == {len(texts) // 40, len(texts) // 40 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_exact_duplicate_documents(spark, folder, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups["".join(words(text))].append((-len(text or ""), i))
    found = by_id(queries.exact_duplicate_documents(spark, folder))
    for text, members in groups.items():
        keep = min(members)[1]
        for _, i in members:
            assert tuple(found[i]) == (i, keep, len(members), i == keep, hashlib.sha256(text.encode()).hexdigest())


def test_archived_pages(spark, folder, tables):
    payloads = {row[0]: (row[2] or "").encode() for row in tables["pages"]}
    last = {payload: i for i, payload in sorted(payloads.items())}
    found = by_id(queries.archived_pages(spark, folder), "page_id")
    assert found.keys() == payloads.keys()
    for i, payload in payloads.items():
        kind, target = ("response", None) if last[payload] == i else ("revisit", last[payload])
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert tuple(found[i])[:5] == (i, len(payload), digest, kind, target)


def token_ids(texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {i: library.encode(text or "", add_special_tokens=False).ids for i, text in texts.items()}


def test_document_token_counts(spark, folder, texts):
    found = by_id(queries.document_token_counts(spark, folder))
    ids = token_ids(texts)
    assert {i: tuple(r) for i, r in found.items()} == {
        i: (i, len((texts[i] or "").encode()), len(ids[i]), len(ids[i]) > 512) for i in texts
    }


def test_packed_sequences(spark, folder, texts):
    ids = {i: [*found, 0] for i, found in token_ids(texts).items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == texts.keys()
    for i, found in pieces.items():
        start = 0
        for number, piece in enumerate(sorted(found)):
            part = ids[i][start : start + piece[2]]
            assert piece == (number, start, len(part), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part)))
            assert piece[2] == 2048 or number == 0
            start += len(part)
        assert start == len(ids[i]) and len(found) == -(-start // 2048)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= -(-sum(map(len, ids.values())) // 2048) + 1


def test_source_mix(spark, folder, tables):
    sizes = Counter()
    for _, text, _, source, _ in tables["documents"]:
        sizes[source] += len(words(text))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, target, open_sources = 1.5 * sum(sizes.values()), {}, set(order)
    while open_sources:
        share = {s: left * weight[s] / sum(weight[t] for t in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] for s in full} if full else share
        left -= sum(2 * sizes[s] for s in full)
        open_sources = open_sources - full if full else set()
    found = by_id(queries.source_mix(spark, folder))
    taken, longest = Counter(), defaultdict(int)
    for i, text, _, source, _ in tables["documents"]:
        r = found[i]
        assert (r["size"], r["source_size"]) == (len(words(text)), sizes[source])
        assert r["target"] == pytest.approx(target[source]) and r["taken"] <= 2 * r["size"]
        taken[source] += r["taken"]
        longest[source] = max(longest[source], r["size"])
    assert all(abs(taken[s] - target[s]) <= longest[s] for s in order)
    assert found == by_id(queries.source_mix(spark, folder))


def test_quality_rule_verdicts(spark, folder, texts):
    found = by_id(queries.quality_rule_verdicts(spark, folder))
    for i, text in texts.items():
        r = found[i]
        assert r["n_words"] == len(words(text)) and r["word_chars"] == sum(map(len, words(text)))
        assert r["n_symbols"] == len(re.findall("[#*$%&|<>]", text or ""))
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])


def test_pipeline_keeps_one_clean_copy_of_each_text(spark, folder, texts):
    packed = corpus_pipeline.run(spark, folder).collect()
    kept = {r["doc_id"] for r in packed}
    alike = [i for i, text in texts.items() if "".join(words(text)).lower() == "".join(words(texts[5])).lower()]
    assert len(alike) > 3 and len(kept & set(alike)) <= 1
    assert not kept & {1000, 1001, 1002, 1003}  # too short for the quality rules
    assert len(kept) > 150


def test_empty_tables_give_empty_results(spark, tmp_path):
    folder = store_tables(spark, tmp_path, dict.fromkeys(SCHEMAS, []))
    every = [f for name, f in vars(queries).items() if getattr(f, "__module__", "") == queries.__name__ and name not in ("_table", "held_out")]
    assert len(every) == 11
    for query in [*every, corpus_pipeline.run]:
        assert query(spark, folder).count() == 0, query.__name__
