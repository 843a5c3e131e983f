"""Toxicity scores from a weighted finite-state pattern grammar.

Words become symbols: insult, threat, target, negation, reported speech, or nothing. One transducer for each of them reads
the symbols of a clause and puts its mark on the clause's end if it has met its own, wherever that stood. A sixth tells heaped insults
from a single one. All are composed into one machine, which so writes one kind for every clause. A document is scored by how many of its clauses insult or
threaten, and whether they are aimed at somebody, negated or reported, not by isolated words. The weights of the clause kinds and
further insult words and stems are learned from labelled rows.
"""

from __future__ import annotations

from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwatch.llm.storage import saved
from rankwatch.llm.words import WORDS, Hashed, chunks, hash_words, lists, map_texts, mix, packed

#: Labelled rows that the model is fitted on, at most; chosen by a hash of the id.
MAX_LABELLED = 40_000
#: Lengths of learned stems, in UTF-8 bytes.
STEMS = (4, 5, 6)

# Starting vocabulary in English, German, French and Spanish.
INSULT = """idiot idiots moron morons stupid loser losers scum trash worthless pathetic disgusting clown
fool filth vermin dumb idiotin dumm dummkopf abschaum widerlich trottel versager imbécile crétin ordure minable débile
idiota estúpido estúpida imbécil basura asqueroso patético inútil"""
THREAT = """kill hurt destroy murder shoot burn die strangle töten umbringen vernichten erschießen verbrennen tuer
détruire brûler mourir matar destruir quemar morir"""
TARGET = """you your they them he she these those du dich dein ihr euch toi vous tu ton ils elles tú vosotros
ustedes ellos ellas"""
NEGATION = "not never no nobody isn don nicht kein keine nie niemals pas jamais aucun nunca jamás ningún"
REPORT = """said says wrote called quoted claimed told reported sagte sagt schrieb nannte behauptete berichtete dit
écrit appelé déclaré dijo dice escribió llamó declaró"""

# Marks of a clause, and its end, which carries them. Then the symbols of words.
END = 0
INSULTS, THREATENS, AIMED, NEGATED, REPORTED, HEAPED = 1, 2, 4, 8, 16, 32
S_INSULT, S_THREAT, S_TARGET, S_NEGATION, S_REPORT, NONE = range(64, 70)
#: Clauses that insult or threaten, by their marks.
KINDS = [marks for marks in range(64) if marks & INSULTS or marks & (THREATENS | HEAPED) == THREATENS]

Machine = dict[tuple[int, int], tuple[int, int]]


def marker(trigger: int, mark: int, times: int = 1) -> Machine:
    """A transducer that hands words on and puts ``mark`` on the end of every clause with as many places of ``trigger``."""
    states = range(times + 1)
    words = {(state, symbol): (min(times, state + (symbol == trigger)), symbol) for state in states for symbol in range(S_INSULT, NONE)}
    return words | {(state, END + marks): (0, END + (marks | mark * (state == times))) for state in states for marks in range(64)}


def compose(first: Machine, second: Machine) -> Machine:
    """The transducer that feeds what ``first`` writes to ``second``."""
    width = 1 + max(state for state, _ in second)
    return {(a * width + b, symbol): (a2 * width + second[b, middle][0], second[b, middle][1])
            for (a, symbol), (a2, middle) in first.items() for b in range(width)}


GRAMMAR = reduce(compose, [marker(S_INSULT, INSULTS), marker(S_THREAT, THREATENS), marker(S_TARGET, AIMED),
                           marker(S_NEGATION, NEGATED), marker(S_REPORT, REPORTED), marker(S_INSULT, HEAPED, times=2)])


@cache
def _vocabulary() -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the starting vocabulary, sorted, and their symbols."""
    found: dict[int, int] = {}
    for words, symbol in ((TARGET, S_TARGET), (NEGATION, S_NEGATION), (REPORT, S_REPORT), (THREAT, S_THREAT), (INSULT, S_INSULT)):
        data = np.frombuffer(words.encode(), dtype=np.uint8)
        found |= dict.fromkeys(hash_words(data, np.array([0, len(data)]), WORDS).hashes.tolist(), symbol)
    keys = np.array(sorted(found), dtype=np.uint64)
    return keys, np.array([found[int(k)] for k in keys])


def _stem_hashes(words: Hashed, size: int) -> np.ndarray:
    """A number for the first ``size`` bytes of every word, A-Z folded; 0 for shorter words."""
    out = np.full(len(words.hashes), size, dtype=np.uint64)
    long = words.end - words.begin >= size
    for k in range(size):
        byte = words.data[np.where(long, words.begin + k, 0)].astype(np.uint64)
        out = out * np.uint64(257) + np.where((byte >= 65) & (byte <= 90), byte + np.uint64(32), byte)
    return np.where(long, mix(out), np.uint64(0))


def _is_in(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(values), dtype=bool)
    return keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values


def _symbols(words: Hashed, learned: dict) -> np.ndarray:
    keys, symbols = _vocabulary()
    at = np.minimum(np.searchsorted(keys, words.hashes), len(keys) - 1)
    found = np.where(keys[at] == words.hashes, symbols[at], NONE)
    insult = _is_in(words.hashes, learned[0])
    for size in STEMS:
        if len(learned[size]):
            insult |= _is_in(_stem_hashes(words, size), learned[size])
    found[insult & (found != S_THREAT)] = S_INSULT
    return found


_BREAK = np.zeros(256, dtype=np.int32)
_BREAK[list(b".,;:!?\n")] = 1


def clause_counts(words: Hashed, learned: dict) -> np.ndarray:
    """For each document of the chunk, how many clauses of each of KINDS the grammar finds."""
    out = np.zeros((len(words.first) - 1, len(KINDS)), dtype=np.int32)
    symbols = _symbols(words, learned)
    place = np.flatnonzero(symbols != NONE)
    doc = np.searchsorted(words.first, place, side="right") - 1
    loud = np.zeros(len(out), dtype=bool)
    loud[doc[np.isin(symbols[place], (S_INSULT, S_THREAT))]] = True
    place, doc = place[loud[doc]], doc[loud[doc]]
    if not len(place):
        return out
    clause = np.cumsum(_BREAK[words.data])[words.begin[place]]
    column, state, kinds = {kind: i for i, kind in enumerate(KINDS)}, 0, []
    last = np.append((doc[1:] != doc[:-1]) | (clause[1:] != clause[:-1]), True)
    for symbol, ends in zip(symbols[place].tolist(), last.tolist(), strict=True):
        state, _ = GRAMMAR[state, symbol]
        if ends:
            state, kind = GRAMMAR[state, END]
            kinds.append(column.get(kind, -1))
    kinds, doc = np.array(kinds), doc[last]
    np.add.at(out, (doc[kinds >= 0], kinds[kinds >= 0]), 1)
    return out


def _features(keep: list[str], docs: DataFrame, text: str | tuple[str, str], learned: dict) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(learned)

    def count(column: pa.Array) -> list[pa.Array]:
        rows = [clause_counts(words, sent.value) for _, _, words in chunks(column)]
        flat = np.concatenate(rows) if rows else np.zeros((0, len(KINDS)), dtype=np.int32)
        return [lists(flat.ravel(), np.full(len(flat), len(KINDS)), pa.int32())]

    return map_texts(docs, text, keep, "clauses array<int>", count)


def _learn_words(rows: DataFrame) -> dict:
    """Further insult words (key 0) and stems (key: length): those whose places lie in toxic texts far beyond chance.

    A word counts once for each pair of neighbours it stands between, so copies of one toxic text teach nothing. What is
    learned is bounded by MAX_LABELLED, the rows it is learned from.
    """
    sizes = (0, *STEMS)

    def totals(column: pa.Array, toxic: pa.Array) -> list[pa.Array]:
        # counted in every chunk, so that a worker never holds all words of a batch
        found, times, bad = {size: [] for size in sizes}, {size: [] for size in sizes}, toxic.to_numpy(zero_copy_only=False).astype(bool)
        for row, stop, words in chunks(column):
            mark = np.repeat(bad[row:stop], np.diff(words.first)).astype(np.uint64)
            for size in sizes:
                keys = _stem_hashes(words, size) if size else words.hashes
                key, n = np.unique(((keys >> np.uint64(1)) << np.uint64(1) | mark)[keys != 0], return_counts=True)
                found[size].append(key)
                times[size].append(n)
        keys, counts, kinds = [], [], []
        for size in sizes:
            key, at = np.unique(np.concatenate(found[size] or [np.zeros(0, np.uint64)]), return_inverse=True)
            n = np.bincount(at, np.concatenate(times[size] or [np.zeros(0)]), len(key)).astype(np.int64)
            keys, counts, kinds = [*keys, key], [*counts, n], [*kinds, np.full(len(key), size)]
        size = np.zeros(len(column), dtype=np.int64)
        size[:1] = sum(map(len, keys))
        return [lists(np.concatenate(x), size, pa.int64()) for x in ([k.view(np.int64) for k in keys], counts, kinds)]

    spark = rows.sparkSession
    seen = (map_texts(rows, "text", [], "key array<long>, n array<long>, size array<long>", totals, ["toxic"])
            .where("size(_found.key) > 0").select(F.explode(F.arrays_zip("_found.key", "_found.n", "_found.size")).alias("x"))
            .groupBy("x.size", F.expr("shiftrightunsigned(x.key, 1)").alias("half"))
            .agg(F.sum(F.when(F.expr("x.key & 1 = 1"), F.col("x.n"))).alias("bad"), F.sum("x.n").alias("n")))
    likely = seen.where("bad >= 3 and bad >= 0.6 * n").collect()
    halves = {size: np.unique(np.array([r["half"] for r in likely if r["size"] == size], dtype=np.uint64)) for size in sizes}
    sent = spark.sparkContext.broadcast(halves)

    def places(column: pa.Array, toxic: pa.Array) -> list[pa.Array]:
        out, size_of, counts = [], [], []
        for _, _, words in chunks(column):
            held = np.zeros(len(words.first) - 1, dtype=np.int64)
            around = np.concatenate([[0], words.hashes, [0]]).astype(np.uint64)
            near = mix(around[:-2] * np.uint64(3) + around[2:])
            doc = np.repeat(np.arange(len(held)), np.diff(words.first))
            rows = []
            for size in sizes:
                keys = _stem_hashes(words, size) if size else words.hashes
                at = np.flatnonzero(_is_in(keys >> np.uint64(1), sent.value[size]))
                rows.append(np.stack([doc[at], keys[at].view(np.int64), near[at].view(np.int64), np.full(len(at), size)]))
            rows = np.concatenate(rows, axis=1)
            rows = rows[:, np.argsort(rows[0], kind="stable")]
            out.append(rows[1:])
            counts.append(np.bincount(rows[0], minlength=len(held)))
        flat = np.concatenate(out, axis=1) if out else np.zeros((3, 0), dtype=np.int64)
        n = np.concatenate(counts) if counts else np.zeros(0, dtype=np.int64)
        return [lists(x, n, pa.int64()) for x in flat]

    share = rows.agg(F.avg("toxic").alias("x")).first()["x"] or 0.0
    kinds = max(1, seen.count())
    tested = (map_texts(rows, "text", ["toxic"], "key array<long>, near array<long>, size array<long>", places, ["toxic"])
              .select("toxic", F.explode(F.arrays_zip("_found.key", "_found.near", "_found.size")).alias("x"))
              .select("toxic", "x.*").distinct().groupBy("size", "key")
              .agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")))
    # log-likelihood of so many toxic places against chance, beyond the number of words that were tried
    surprise = F.col("bad") * F.log(F.col("bad") / F.col("n") / F.lit(max(share, 1e-9)))
    sure = (tested.where(f"bad >= 0.8 * n and {share} > 0").where(surprise > float(np.log(kinds)) + 3)
            .collect())
    return {size: np.unique(np.array([r["key"] for r in sure if r["size"] == size], dtype=np.int64).view(np.uint64)) for size in sizes}


def _fit(x: np.ndarray, y: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression with a small quadratic penalty, by Newton steps; the last is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weight, penalty = np.zeros(x.shape[1]), np.append(np.full(x.shape[1] - 1, 0.1), 1e-3)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weight, -30, 30)))
        slope = x.T @ (p - y) + penalty * weight
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        weight -= step
        if np.abs(step).max() < 1e-6:
            break
    return weight


def train(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id") -> dict:
    """A model from labelled documents: ``learned`` words and stems, ``weights`` of the clause kinds.

    ``labels`` has doc_id and toxic (0/1). At most MAX_LABELLED of its rows are used. Without a labelled
    document of both classes, the weights are fixed ones that call a plain insult or threat toxic.
    """
    known = labels.where(f"`{doc_id}` is not null and toxic is not null").groupBy(doc_id).agg(F.max("toxic").alias("toxic"))
    many = known.count()
    if many > MAX_LABELLED:
        share = int(0.95 * MAX_LABELLED / many * 1e6)
        known = known.where(F.pmod(F.xxhash64(doc_id), F.lit(1_000_000)) < share).limit(MAX_LABELLED)
    rows = saved(docs.select(F.col(f"`{doc_id}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
                 .join(F.broadcast(known.select(F.col(doc_id).alias("id"), "toxic")), "id").select("text", "toxic"), "labelled")
    learned = _learn_words(rows)
    seen = _features(["toxic"], rows, "text", learned).select("toxic", "_found.clauses").toPandas()
    weights = np.array([3.0 if kind < NEGATED else 1.0 for kind in KINDS] + [-2.0])
    if seen["toxic"].nunique() > 1:
        weights = _fit(np.log1p(np.stack(seen["clauses"].to_numpy()).astype(float)), seen["toxic"].to_numpy(dtype=float))
    return {"learned": learned, "weights": weights}


def _score(clauses: Column, weights: np.ndarray) -> Column:
    total = F.lit(float(weights[-1]))
    for i, weight in enumerate(weights[:-1]):
        total = total + F.log1p(clauses[i]) * float(weight)
    return 1 / (1 + F.exp(-total))


def score(docs: DataFrame, model: dict, keep: list[str], text: str | tuple[str, str] = "text") -> DataFrame:
    """Columns ``keep`` of every document, ``score`` (0 to 1) and ``clauses`` (counts by KINDS) in struct ``found``.

    Null and empty texts hold no clause and get the score of the intercept.
    """
    found = _features(keep, docs, text, model["learned"])
    clauses = F.col("_found.clauses")
    return found.withColumn("_found", F.struct(_score(clauses, model["weights"]).alias("score"), clauses.alias("clauses")))


def drop_toxic(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """The documents, with all their columns, that score under 0.5."""
    return score(packed(docs), model, ["row"], ("row", text)).where("_found.score < 0.5").select("row.*")
