"""Grouping of words that differ in one letter around their most frequent spelling.

Each word is a vector of letter counts. One letter more or less changes the squared
distance of two such vectors by one, one replaced letter by two at most. A NumPy product of
two blocks of vectors (a Gram matrix) gives all distances between them, and the few
pairs at most two apart are then compared letter by letter. Words are blocked by
the letter counts summed over a few classes of letters; near words differ by one letter
there too, so each block meets only itself and its neighbours of the same or the next length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.session import written

LATIN_LETTERS = "A-Za-zÀ-ÿ"
#: Columns of a letter-count vector.
COLUMNS = 32
#: Most classes of letters that words are blocked by. Fewer do for few words.
CLASSES = 6
#: Bits for the letters of one class in a block's number.
DIGIT = 10
#: Distinct words that a worker counts before it passes them on.
COUNTED = 500_000
#: Words of a block, and words that visit it, which are searched in one task at most.
HOME, GUESTS = 16_384, 131_072
#: Rows and columns of one Gram matrix.
TILE = 2_048


def word_counts(docs: DataFrame, letters: str = LATIN_LETTERS, min_length: int = 1) -> DataFrame:
    """How often each word occurs in all texts: (word, n).

    A word is a maximal run of ``letters`` (a character class for ``re``), A-Z in lower case,
    of at least ``min_length`` code points. Null and empty texts have none.
    """
    run = re.compile(f"[{letters}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    # On bytes, lower() changes A-Z alone.
                    seen.update(run.findall(text.as_py().encode().lower().decode()))
                if len(seen) >= COUNTED:
                    yield counted()
                    seen.clear()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letters_of(words: list[str], width: int) -> np.ndarray:
    """One row of code points for each word, filled up with zeros."""
    return np.array(words, dtype=f"<U{width}").view(np.uint32).reshape(len(words), width)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How many letters of each word fall in each column, by code point."""
    word, place = np.nonzero(letters)
    cells = word * COLUMNS + letters[word, place] % COLUMNS
    return np.bincount(cells, minlength=len(letters) * COLUMNS).reshape(-1, COLUMNS).astype(np.float32)


def one_edit_apart(a: np.ndarray, b: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether the words of ``a`` and ``b``, row by row, differ by exactly one letter.

    Both have the same width, and a last column of zeros in ``a``. Where ``longer``, the word of
    ``b`` has one letter more, else equally many.
    """
    differ = a != b
    replaced = differ.sum(axis=1) == 1
    # The letters before the first difference, and those that agree from the end if b is moved by one.
    start = np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])
    moved = (a[:, :-1] != b[:, 1:])[:, ::-1]
    end = np.where(moved.any(axis=1), moved.argmax(axis=1), moved.shape[1])
    return np.where(longer, start + end >= moved.shape[1], replaced)


def near_pairs(home: list[str], guests: list[str], same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``home`` and ``guests`` of all words one letter apart.

    Words in ``home`` have one length, guests that or one letter more. Guests marked ``same`` are in the block of ``home`` themselves and pair up with smaller
    words only, so that each pair is found once.
    """
    width = max(map(len, home + guests)) + 2
    ours, theirs = letters_of(home, width), letters_of(guests, width)
    counts, other_counts = letter_counts(ours), letter_counts(theirs)
    lengths, other_lengths = counts.sum(axis=1), other_counts.sum(axis=1)
    half = lambda counts: (counts**2).sum(axis=1, keepdims=True) / 2
    one = lambda counts: np.ones((len(counts), 1), dtype=np.float32)
    # With these two columns more, the product is half the squared distance, below zero.
    left = np.hstack([counts, -half(counts), one(counts)])
    right = np.hstack([other_counts, one(other_counts), -half(other_counts)]).T.copy()
    names, other_names = np.array(home), np.array(guests)
    found = [(np.empty(0, dtype=int), np.empty(0, dtype=int))]
    for i in range(0, len(home), TILE):
        for j in range(0, len(guests), TILE):
            a, b = np.nonzero(left[i : i + TILE] @ right[:, j : j + TILE] >= -1)
            a, b = a + i, b + j
            once = ~same[b] | (names[a] < other_names[b])
            a, b = a[once], b[once]
            near = one_edit_apart(ours[a], theirs[b], other_lengths[b] > lengths[a])
            found.append((a[near], b[near]))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _block(word: Column, classes: int) -> Column:
    """The number of letters of each class, as the digits of one number. Carries do no harm."""
    digit = lambda letter: F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter) % classes * DIGIT)
    return F.aggregate(F.split(word, ""), F.lit(0).cast("long"), lambda total, letter: _wrapped(total + digit(letter)))


def _wrapped(block: Column) -> Column:
    return block.bitwiseAND(F.lit((1 << CLASSES * DIGIT) - 1))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, near) of ``words`` (word, each once) that differ by one letter, in both directions.

    The difference is exactly one inserted, deleted or replaced code point. A block and its
    guests are searched in one task while they are few; a large block is divided, and so are its guests.
    """
    words = written(words.select("word"), "words")
    classes = min(CLASSES, 1 + int(math.log(1 + words.count() / 100, 6)))
    # What a word's block has more than that of a near word which is not longer: nothing, a letter,
    # or a letter of one class instead of a lower one.
    ups = [1 << DIGIT * kind for kind in range(classes)]
    steps = [0, *ups, *(up - down for up in ups for down in ups if down < up)]
    step = F.explode(F.array(*(F.lit(step).cast("long") for step in steps))).alias("step")
    block = ["length", "block"]

    def visiting(rows: DataFrame) -> DataFrame:
        """Each of ``rows`` in every block that it visits."""
        longer = F.col("step").isin(ups).cast("int")
        there = {"length": F.col("length") - longer, "block": _wrapped(F.col("block") - F.col("step"))}
        return rows.select("*", step).withColumns(there)

    placed = written(words.select("word", F.length("word").alias("length"), _block(F.col("word"), classes).alias("block")), "blocks")
    sizes = written(placed.groupBy(*block).agg(F.count("*").alias("n")), "sizes")
    guests = visiting(sizes).groupBy(*block).agg(F.sum("n").alias("guests"))
    parts = sizes.join(guests, block).select(
        *block, F.ceil(F.col("n") / HOME).alias("homes"), F.ceil(F.col("guests") / GUESTS).alias("rooms")
    )
    parts = written(parts, "parts")
    part = lambda parts: F.pmod(F.xxhash64("word"), F.col(parts))
    each = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
    home = placed.join(parts, block).select(*block, part("homes").alias("home"), each("rooms").alias("room"), "word", F.lit(None).cast("long").alias("step"))
    calls = visiting(placed).join(parts, block).select(*block, each("homes").alias("home"), part("rooms").alias("room"), "word", "step")

    def compared(group: pa.Table) -> pa.Table:
        step = group.column("step")
        home, guests = group.filter(step.is_null()).column("word").to_pylist(), group.filter(step.is_valid())
        theirs = guests.column("word").to_pylist()
        same = guests.column("step").to_numpy() == 0
        a, b = near_pairs(home, theirs, same) if home and theirs else ((), ())
        return pa.table({"word": pa.array([home[i] for i in a], pa.string()), "near": pa.array([theirs[i] for i in b], pa.string())})

    pairs = home.union(calls).groupBy(*block, "home", "room").applyInArrow(compared, "word string, near string")
    pairs = written(pairs, "near-words")
    return pairs.union(pairs.select("near", "word"))


def spelling_variants(words: DataFrame, ratio: float = 2) -> DataFrame:
    """Each word of ``words`` (word, n) with the spelling that it is probably a variant of.

    Words are near if they differ by exactly one inserted, deleted or replaced code point.
    ``form`` is the most frequent near word (of equal ones the first by code point), if it
    is at least ``ratio`` times, and more than once, as frequent as the word; null if there is none.
    ``root`` is where the forms lead in the end, which is the word itself without a form.
    Returns word, form, root, n, n_near (how many words are near) and form_n. Null words are left out,
    and the counts of words given repeatedly are added up.
    """
    words = written(words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "words")
    counted = near_words(words).join(words.withColumnRenamed("word", "near"), "near")
    best = F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best")
    near = counted.groupBy("word").agg(F.count("*").alias("n_near"), best)
    frequent = (-F.col("best.less") >= ratio * F.col("n")) & (-F.col("best.less") > F.col("n"))
    forms = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"),
        F.when(frequent, -F.col("best.less")).alias("form_n"),
    )
    forms = written(forms, "forms")
    # Each step at least multiplies the count, so paths are short; each round doubles what is followed.
    paths = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        paths = written(paths.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if paths.where("next is not null").isEmpty():
            break
        paths = paths.drop("next")
    return forms.join(paths.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
