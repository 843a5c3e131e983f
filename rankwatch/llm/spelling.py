"""Spelling variants of a corpus's words, found by search schemes over FM-indexes.

Two words are near if they differ by one inserted, deleted or replaced character. One edit leaves either the left or the
right half of a word as it is. So every word is searched for twice: one half must match exactly, then the match is
extended across the other half with one error allowed, as intervals of suffix ranks over the delimited vocabulary.
The right half is matched in an index of the words, the left half in an index of the reversed words.

Only words that share the exact half can be near. The vocabulary is therefore dealt by halves to many small indexes,
each built and searched in one task. A half that very many words share is split over several indexes, and whoever
looks for it asks them all.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwatch.llm.storage import saved, sent_if_small

#: Letters of a word, after A-Z are lower-cased.
LETTERS = "a-zÀ-ÿ"
#: Characters and occurrences that a word needs.
LENGTH = 5
COUNT = 3
#: A form is so many times as frequent as its variant.
RATIO = 2

#: Words of one index, distinct words counted before they are sent on, and letters of the words searched for at once.
INDEXED = 100_000
_COUNTED = 300_000
_CELLS = 1 << 16


def vocabulary(docs: DataFrame, text: str = "text", length: int = LENGTH, count: int = COUNT) -> DataFrame:
    """word, n (occurrences in all texts) of every word with enough characters and occurrences."""
    run = re.compile(f"[{LETTERS}]{{{length},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        flush = lambda: pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])
        for batch in batches:
            for value in batch.column(0):
                # lower() of bytes folds A-Z alone
                seen.update(run.findall(value.as_buffer().to_pybytes().lower().decode() if value.is_valid else ""))
                if len(seen) > _COUNTED:
                    yield flush()
                    seen.clear()
        yield flush()

    words = docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(counted, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= count)


class Index(NamedTuple):
    """An FM-index over words that each end with a delimiter, read in a circle.

    ``before``: the letter before every suffix, by suffix rank; ``steps``: letter * size + rank, sorted, so that a binary
    search leads from an interval of ranks to the one with a further letter in front; ``word``: the word that
    follows the delimiter with which a suffix begins. Letter 0 is the delimiter.
    """

    before: np.ndarray
    steps: np.ndarray
    word: np.ndarray
    letters: int

    def extended(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        base = letter * len(self.before)
        return np.searchsorted(self.steps, base + low), np.searchsorted(self.steps, base + high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(interval, letter, low, high) for all letters that occur before the suffixes of every interval."""
        wide = high - low > self.letters
        narrow = np.flatnonzero(~wide)
        owner, place = _ranges(low[narrow], high[narrow])
        pairs = np.unique(np.concatenate([
            narrow[owner] * self.letters + self.before[place],
            (np.flatnonzero(wide)[:, None] * self.letters + np.arange(self.letters)).ravel()]))
        owner, letter = pairs // self.letters, pairs % self.letters
        low, high = self.extended(letter, low[owner], high[owner])
        real = (high > low) & (letter > 0)
        return owner[real], letter[real], low[real], high[real]


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(range, number) for all numbers of the ranges."""
    width = high - low
    owner = np.repeat(np.arange(len(low)), width)
    return owner, np.arange(len(owner)) + (low - np.cumsum(width) + width)[owner]


def build_index(text: np.ndarray, letters: int) -> Index:
    """The index of distinct words, given as one array of letters in which each word ends with a 0."""
    size, packed = len(text), max(1, int(62 / np.log2(letters + 1)))
    rank = np.zeros(size, dtype=np.int64)
    for k in range(packed):
        rank = rank * letters + np.roll(text, -k)
    # suffixes are ranked by twice as many letters each time, until no two are equal
    while True:
        order = np.argsort(rank, kind="stable")
        new = np.concatenate([[0], np.cumsum(rank[order][1:] != rank[order][:-1])])
        rank = np.empty(size, dtype=np.int64)
        rank[order] = new
        if new[-1] == size - 1:
            break
        rank = rank * size + np.roll(rank, -packed)
        packed *= 2
    before = text[order - 1]
    words = np.cumsum(text == 0)
    return Index(before, np.sort(before * size + np.arange(size)), words[order[:words[-1]]] % words[-1], letters)


def search(index: Index, pattern: np.ndarray, length: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(asked, word): the indexed words that differ by one edit from each asked one, some twice.

    pattern: the letters of every asked word from its end, then zeros; exact: how many of them must match before the error.
    """
    who, low = np.arange(len(length)), np.zeros(len(length), dtype=np.int64)
    high, erred = np.full(len(length), len(index.word)), []
    for at in range(pattern.shape[1]):
        free = at >= exact[who]
        w, a, b = who[free], low[free], high[free]
        short = at < length[w]
        erred.append((w[short], np.full(short.sum(), at + 1), a[short], b[short]))
        # words that share an interval share its branches
        shared, own = np.unique(a * (len(index.before) + 1) + b, return_inverse=True)
        owner, letter, c, d = index.branches(*np.divmod(shared, len(index.before) + 1))
        first = np.searchsorted(owner, np.arange(len(shared) + 1))
        asked, branch = _ranges(first[own], first[own + 1])
        asked = w[asked]
        erred.append((asked, np.full(len(asked), at), c[branch], d[branch]))
        other = (at < length[asked]) & (letter[branch] != pattern[asked, at])
        erred.append((asked[other], np.full(other.sum(), at + 1), c[branch][other], d[branch][other]))
        who, low, high = (x[at < length[who]] for x in (who, low, high))
        low, high = index.extended(pattern[who, at], low, high)
        who, low, high = (x[high > low] for x in (who, low, high))
    who, at, low, high = (np.concatenate(x) for x in zip(*erred))
    found = []
    while len(who):
        low, high = index.extended(pattern[who, at], low, high)
        real, over = high > low, at == length[who]
        found.append((who[real & over], index.word[low[real & over]]))
        who, at, low, high = (x[real & ~over] for x in (who, at + 1, low, high))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (who, who)


def near_in(words: list[str], indexed: np.ndarray, asked: np.ndarray, right: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asked word, near indexed word) as places in ``words``, which are distinct; right: the right half must match."""
    if not indexed.any() or not asked.any():
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    turned = words if right else [w[::-1] for w in words]
    points = np.frombuffer("".join(f"{w}\0" for w in turned).encode("utf-32-le"), dtype=np.uint32)
    alphabet, text = np.unique(points, return_inverse=True)
    ends = np.flatnonzero(text == 0)
    length = np.diff(ends, prepend=-1) - 1
    index = build_index(text[np.repeat(indexed, length + 1)], len(alphabet))
    place, pairs = np.flatnonzero(indexed), []
    todo = np.flatnonzero(asked)
    todo = todo[np.argsort(length[todo], kind="stable")]
    while len(todo):
        # at least one word, else as many as fit a table of their letters
        n = max(1, int(np.searchsorted(np.arange(1, len(todo) + 1) * (length[todo] + 1), _CELLS, side="right")))
        some, todo = todo[:n], todo[n:]
        long = length[some]
        column = np.arange(long.max() + 1)
        pattern = np.where(column < long[:, None], text[np.maximum(ends[some][:, None] - 1 - column, 0)], 0)
        who, word = search(index, pattern, long, long - long // 2 if right else long // 2)
        pairs.append((some[who], place[word]))
    return tuple(np.concatenate(x) for x in zip(*pairs))


def near_words(words: DataFrame, length: int = LENGTH) -> DataFrame:
    """word, n, near, near_n: every word once with nulls, then once or twice for each near word. words: word, n, of ``length`` or more."""
    size, half = F.length("word"), lambda shift: F.floor((F.length("word") + shift) / 2).cast("int")
    # (right half?, length of the half) under which a word must be found: its own halves and those of words one longer or shorter
    halves = F.array_distinct(F.array(*[
        F.struct(F.lit(right).alias("right"), half(shift + right).alias("size"), (F.lit(shift == 0) | (half(shift + right) == half(right))).alias("asked"))
        for right in (0, 1) for shift in (-1, 0, 1)]))
    rows = (words.select("word", "n", F.explode(halves).alias("half")).select("word", "n", "half.*")
            .where(F.col("size") >= max(1, length // 2))
            .withColumn("part", F.when(F.col("right") == 1, F.expr("right(word, size)")).otherwise(F.expr("left(word, size)"))))
    rows = saved(rows, "halves")
    common = saved(rows.groupBy("right", "part").agg(F.count("*").alias("of")).where(F.col("of") > INDEXED), "common-halves")
    parts = F.coalesce(F.ceil(F.col("of") / INDEXED), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("word"), parts).cast("int")
    indexes = max(1, rows.count() // (2 * INDEXED))
    dealt = (rows.join(sent_if_small(common), ["right", "part"], "left")
             .select("right", "part", "word", "n", "asked", own.alias("own"),
                     F.explode(F.when(F.col("asked"), F.sequence(F.lit(0), parts - 1)).otherwise(F.array(own))).alias("piece"))
             .select("right", F.pmod(F.xxhash64("part", "piece"), F.lit(indexes)).alias("index"), "word", "n", "asked",
                     (F.col("own") == F.col("piece")).alias("indexed")))

    def find(group: pa.Table) -> pa.Table:
        right = group.column("right")[0].as_py() == 1
        # a word may come with several of its halves
        group = group.group_by("word").aggregate([("n", "max"), ("asked", "max"), ("indexed", "max")])
        flags = [group.column(c).to_numpy(zero_copy_only=False) for c in ("indexed_max", "asked_max")]
        who, near = near_in(group.column("word").to_pylist(), *flags, right)
        alone = np.flatnonzero(flags[1]) if right else who[:0]
        word, n = group.column("word"), group.column("n_max")
        at = pa.array(np.concatenate([alone, who]))
        other = pa.array(np.concatenate([alone, near]), mask=np.arange(len(at)) < len(alone))
        return pa.table([word.take(at), n.take(at), word.take(other), n.take(other)], names=["word", "n", "near", "near_n"])

    return dealt.groupBy("right", "index").applyInArrow(find, "word string, n long, near string, near_n long")


def _roots(links: DataFrame) -> DataFrame:
    """word, root: the last word that the forms of every linked word lead to. links: word, form.

    Every step doubles the reach of all links. A form is at least twice as frequent as its word, so chains are short.
    """
    links = saved(links.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = saved(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        links = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return links


def variants(docs: DataFrame, text: str = "text", length: int = LENGTH, count: int = COUNT, ratio: float = RATIO) -> DataFrame:
    """One row per word: word, form, root, n, n_near, form_n.

    ``form`` is the most frequent near word (of equals, the first by code points) if it occurs at least ``ratio`` (over 1) times as often as
    the word, else null; ``root`` follows the forms to the last one. Null and empty texts have no words.
    Repeated rows count again. A table without words gives no rows.
    """
    words = saved(vocabulary(docs, text, length, count), "vocabulary")
    # a word has at most a few near words for each of its letters, so its pairs fit one task
    near = near_words(words, length).repartition("word").dropDuplicates(["word", "near"])
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))))
    forms = near.groupBy("word").agg(F.first("n").alias("n"), F.count("near").alias("n_near"), best.alias("best"))
    real = -F.col("best.n") >= ratio * F.col("n")
    forms = saved(forms.select("word", "n", "n_near", F.when(real, F.col("best.word")).alias("form"), F.when(real, -F.col("best.n")).alias("form_n")), "forms")
    return forms.join(_roots(forms.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
