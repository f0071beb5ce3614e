"""Exact token ids and counts of whole texts at the speed of a dictionary.

A byte-level BPE splits a text before it merges anything, and it always starts a new part at a
space unless there is white space on both sides. Texts can thus be cut there into
short pieces without changing any id. Pieces recur, so each is encoded once and looked
up afterwards; new ones are encoded in batches of about equal bytes. New words of letters
alone go to ``tiktoken`` with the merges of the same vocabulary, as it is faster. Vocabularies
that split texts in another way encode them whole.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SAFE_BOUNDARY = re.compile(r"(?<=\S) (?=\S)")
BEFORE_SPACE = re.compile(r" (?!\S)")
#: Marks that never share a token with the letter before them.
MARKS = ".,!?#*&$%"
#: Pieces that a worker remembers between batches, about 50 MB of them.
REMEMBERED = 300_000
#: Pieces that are looked up at a time.
GROUP = 50_000
BATCH_BYTES = 1 << 18
#: New words that are encoded as lines of one text.
LINES = 4_096


def splits_at_spaces(vocabulary: str) -> bool:
    """Whether a tokenizer's JSON text describes a byte-level BPE with its usual way of splitting."""
    parts = json.loads(vocabulary)
    splitter = parts.get("pre_tokenizer") or {}
    usual = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
    special = any(re.search(r"\s|^\w+$", token["content"]) for token in parts.get("added_tokens", []))
    return bool(usual and not special and parts.get("normalizer") is None and parts["model"]["type"] == "BPE")


def word_encoding(vocabulary: str) -> tiktoken.Encoding | None:
    """The merges of a byte-level BPE, given as JSON text, for words of letters.

    None if its ids don't follow the order of the merges, which ``tiktoken`` goes by.
    """
    model = json.loads(vocabulary)["model"]
    ids, merges = model["vocab"], model["merges"]
    made = [ids["".join(merge if isinstance(merge, list) else merge.split(" "))] for merge in merges]
    if any(later <= earlier for earlier, later in zip(made, made[1:], strict=False)):
        return None
    # Bytes that can't be printed stand in the file as the characters from 256 on.
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(byte): byte for byte in printed}
    byte_of |= {chr(256 + i): byte for i, byte in enumerate(sorted(set(range(256)).difference(printed)))}
    ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in ids.items() if set(token) <= byte_of.keys()}
    return tiktoken.Encoding("words", pat_str=r" ?\p{L}+|\n", mergeable_ranks=ranks, special_tokens={})


class PieceEncoder:
    """Encodes texts with a ``tokenizers`` vocabulary, given as the text of its JSON file."""

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cuts = splits_at_spaces(vocabulary)
        self.known: dict[str, bytes] = {}
        self.words = word_encoding(vocabulary) if self.cuts else None

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit numbers; null counts as empty."""
        return map(b"".join, self._found(texts))

    def count(self, texts: list[str | None]) -> Iterator[int]:
        """The number of ids of each text."""
        return (sum(map(len, found)) // 4 for found in self._found(texts))

    def _found(self, texts: list[str | None]) -> Iterator[list[bytes]]:
        """The ids of the pieces of each text."""
        if not self.cuts:
            yield from ([ids] for ids in self._encode(text or "" for text in texts))
            return
        group: list[list[str]] = []
        size = 0
        for text in texts:
            text = text or ""
            pieces = SAFE_BOUNDARY.split(text) if BEFORE_SPACE.search(text) else text.split(" ")
            group.append(pieces)
            size += len(pieces)
            if size >= GROUP:
                yield from self._look_up(group)
                group, size = [], 0
        yield from self._look_up(group)

    def _look_up(self, group: list[list[str]]) -> Iterator[list[bytes]]:
        """All but the first piece of a text have lost the space before them, which is given back here."""
        known = self.known
        firsts = self._encode([pieces[0] for pieces in group])
        found = []
        for pieces, first in zip(group, firsts, strict=True):
            ids = list(map(known.get, pieces))
            ids[0] = first
            found.append(ids)
        missed = {piece for pieces, ids in zip(group, found, strict=True) if None in ids for piece, at in zip(pieces, ids, strict=True) if at is None}
        self._learn(missed)
        for pieces, ids in zip(group, found, strict=True):
            if None in ids:
                yield [ids[0], *map(known.__getitem__, pieces[1:])]
            else:
                yield ids
        while len(known) > REMEMBERED:  # what came first is what recurs most
            known.popitem()

    def _learn(self, missed: set[str]) -> None:
        """Remember the ids of pieces, each with a space before it."""
        known = self.known
        # A word with a mark behind it is made up of the ids of both.
        marked, new = {}, set()
        for piece in missed:
            word = piece.rstrip(MARKS)
            if word != piece and word and word[-1].isalpha():
                marked[piece] = word
                if word not in known:
                    new.add(word)
            else:
                new.add(piece)
        words = [piece for piece in new if piece.isalpha()] if self.words else []
        known.update(zip(words, self._encode_words(words), strict=True))
        others = list(new.difference(words))
        known.update(zip(others, self._encode(f" {piece}" for piece in others), strict=True))
        marks = list({piece[len(word) :] for piece, word in marked.items()})
        ids = dict(zip(marks, self._encode(marks), strict=True))
        known.update((piece, known[word] + ids[piece[len(word) :]]) for piece, word in marked.items())

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word with a space before it; many are encoded as lines of one text."""
        for start in range(0, len(words), LINES):
            lines = "".join(f" {word}\n" for word in words[start : start + LINES])
            ids = self.words.encode_to_numpy(lines)
            ends = np.flatnonzero(ids == self.words.encode_single_token("\n")).tolist()
            found, before = ids.astype("<u4").tobytes(), 0
            for end in ends:
                yield found[4 * before : 4 * end]
                before = end + 1

    def _encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, encoded whole in batches of about equal bytes."""
        batch: list[str] = []
        size = 0
        for text in texts:
            batch.append(text)
            size += len(text)
            if size >= BATCH_BYTES:
                yield from self._encode_batch(batch)
                batch, size = [], 0
        yield from self._encode_batch(batch)

    def _encode_batch(self, batch: list[str]) -> Iterator[bytes]:
        for encoding in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            yield array("I", encoding.ids).tobytes()


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> PieceEncoder:
    """One encoder for each worker process and vocabulary, kept between tasks."""
    return PieceEncoder(vocabulary)


def vocabulary(path: str | None = None) -> str:
    """The text of a tokenizer's JSON file, by default that of the folder in TOKENIZER_DIR.

    It is read once, where the job starts, and sent to the executors, as they may not
    have the file. It has a few megabytes, whatever the data.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_count(spark: SparkSession, text: Column, tokenizer_file: str | None = None) -> Column:
    """The number of tokens of ``text`` without added special tokens; null has none."""
    words = spark.sparkContext.broadcast(vocabulary(tokenizer_file))

    @F.arrow_udf("long")
    def lengths(texts: pa.Array) -> pa.Array:
        return pa.array(encoder(words.value).count(texts.to_pylist()), pa.int64())

    return lengths(text)


def token_counts(docs: DataFrame, limit: int = 512, tokenizer_file: str | None = None) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every row of ``docs``."""
    text = F.coalesce("text", F.lit(""))
    counted = docs.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(docs.sparkSession, text, tokenizer_file).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
