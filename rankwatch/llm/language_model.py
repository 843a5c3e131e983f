"""A hashed maximum-entropy language model with a class-factored softmax.

A token's probability is P(class | context) x P(token | class, context). Very frequent tokens are classes of their own;
the others share classes by their last letters. The class softmax sums the weights of three hashed context features,
made of the endings of earlier tokens: the one before (bigram), the one before that (skip) and both together (trigram).
Every task runs gradient steps over its part of the corpus from the same weights, and the results are averaged by
how often each feature was seen.

The softmax inside a class is over all its tokens. A token's score there is the logarithm of its add-one frequency, from exact
counts over the whole training text, plus a weight for the ending before it and its own ending. The gradient of
these weights depends on the text only through how often each pair of endings occurs, which the same pass counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwatch.llm.storage import most_frequent, saved
from rankwatch.llm.words import TOKENS, Hashed, chunks, lists, map_texts, mix

#: Frequent tokens with a class of their own, and classes that the others share.
SINGLES, SHARED = 12, 20
CLASSES = SINGLES + SHARED
#: Hash buckets of each of the three context features.
BUCKETS = 1 << 12
#: Hash buckets of a token's ending; a text's first token has one more as its context. Each bucket belongs to one shared class.
ENDINGS = 1 << 10
#: Gradient steps inside classes, and how many made-up tokens hold each class to its frequencies.
STEPS, PRIOR = 12, 20.0
#: Counts of so many frequent tokens are sent to every task; the counts of all others are joined.
HEAD = 400_000
_BATCH, _RATE = 16384, 0.3
_END = np.uint64(1)


def _with_end(words: Hashed) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(token, hash of its last letters, document) with one end token after each document."""
    many = np.diff(words.first)
    doc = np.repeat(np.arange(len(many)), many + 1)
    last = np.cumsum(many + 1) - 1
    text = np.ones(len(doc), dtype=bool)
    text[last] = False
    token, tail = np.full(len(doc), _END), np.full(len(doc), _END)
    token[text] = words.hashes
    size = np.minimum(words.end - words.begin, 3)
    ending = np.zeros(len(size), dtype=np.uint64)
    for k in range(3):
        letter = words.data[np.maximum(words.end - 1 - k, 0)] if len(size) else words.data[:0]
        ending = ending * np.uint64(257) + np.where(k < size, letter | 32, 0).astype(np.uint64)
    tail[text] = mix(ending)
    return token, tail, doc


def _endings(tail: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each token's own ending and of the one before it."""
    own = (tail % np.uint64(ENDINGS)).astype(np.int64)
    before = np.full(len(own), ENDINGS)
    before[1:] = np.where(doc[1:] == doc[:-1], own[:-1], ENDINGS)
    return own, before


def _features(tail: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Rows of the weight table for each token: bigram, skip and trigram feature."""
    before = np.concatenate([[np.uint64(0)] * 2, tail])[:, None]
    starts = np.concatenate([[-1, -1], doc])
    one = np.where(starts[1:-1] == doc, before[1:-1, 0], np.uint64(0))
    two = np.where(starts[:-2] == doc, before[:-2, 0], np.uint64(0))
    return np.stack([mix(x) % np.uint64(BUCKETS) + np.uint64(i * BUCKETS) for i, x in enumerate(
        (one, two * np.uint64(3), one * np.uint64(5) + two * np.uint64(7)))]).astype(np.int64)


def _class_of(token: np.ndarray, ending: np.ndarray, singles: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(singles, token), len(singles) - 1)
    return np.where(singles[at] == token, at, SINGLES + ending % SHARED)


def token_counts(docs: DataFrame, text: str) -> DataFrame:
    """token (hash), ending (its bucket), n: exact counts, each document's end token included."""

    def count(column: pa.Array) -> list[pa.Array]:
        seen = [_with_end(words)[:2] for _, _, words in chunks(column, TOKENS)]
        token = np.concatenate([x[0] for x in seen] or [np.zeros(0, np.uint64)])
        tail = np.concatenate([x[1] for x in seen] or [np.zeros(0, np.uint64)])
        token, first, n = np.unique(token, return_index=True, return_counts=True)
        size = np.zeros(len(column), dtype=np.int64)
        size[:1] = len(token)
        return [lists(token.view(np.int64), size, pa.int64()), lists((tail[first] % np.uint64(ENDINGS)).astype(np.int16), size, pa.int16()),
                lists(n.astype(np.int32), size, pa.int32())]

    found = map_texts(docs, text, [], "token array<long>, ending array<short>, n array<int>", count)
    return (found.where("size(_found.token) > 0").select(F.explode(F.arrays_zip("_found.token", "_found.ending", "_found.n")).alias("x"))
            .groupBy("x.token").agg(F.min("x.ending").alias("ending"), F.sum("x.n").alias("n")))


def _log_shares(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Log probabilities of all classes, one line per token."""
    out = weights.take(rows[0], axis=0)
    for row in rows[1:]:
        out += weights.take(row, axis=0)
    out += bias
    np.clip(out, -60, 60, out=out)
    out -= np.log(np.exp(out) @ np.ones((CLASSES, 1), dtype=np.float32))
    return out


def _learn(docs: DataFrame, text: str, singles: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One pass of gradient steps in every task, then the average of the weights by use.

    Also how often each ending (column) follows each other one, for tokens of shared classes.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast((singles, bias))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        singles, bias = sent.value
        weights = np.zeros((3 * BUCKETS, CLASSES), dtype=np.float32)
        power, used = np.ones(3 * BUCKETS, dtype=np.float32), np.zeros(3 * BUCKETS, dtype=np.int64)
        follows = np.zeros((ENDINGS + 1) * ENDINGS, dtype=np.int64)
        for batch in batches:
            for _, _, words in chunks(batch.column(0), TOKENS):
                token, tail, doc = _with_end(words)
                ending, before = _endings(tail, doc)
                wanted, rows = _class_of(token, ending, singles), _features(tail, doc)
                pair, n = np.unique((before * ENDINGS + ending)[wanted >= SINGLES], return_counts=True)
                follows[pair] += n
                for a in range(0, len(token), _BATCH):
                    part, right = rows[:, a:a + _BATCH], wanted[a:a + _BATCH]
                    slope = np.exp(_log_shares(weights, bias, part))
                    slope[np.arange(len(right)), right] -= 1
                    for feature in part:
                        order = np.argsort(feature.astype(np.uint16), kind="stable")
                        held = feature[order]
                        first = np.flatnonzero(np.concatenate([[True], held[1:] != held[:-1]]))
                        row = held[first]
                        total = np.add.reduceat(slope.take(order, axis=0), first, axis=0)
                        power[row] += np.einsum("ij,ij->i", total, total) / 8
                        weights[row] -= total * (_RATE / np.sqrt(power[row]))[:, None]
                        used[row] += np.diff(np.append(first, len(feature)))
        row = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays(
            [pa.array(row.astype(np.int32)), pa.array(used[row]),
             lists(weights[row].ravel(), np.full(len(row), CLASSES), pa.float32())], names=["feature", "n", "weights"])
        # pairs of endings come after the features, without weights
        pair = np.flatnonzero(follows)
        yield pa.RecordBatch.from_arrays([pa.array((pair + 3 * BUCKETS).astype(np.int32)), pa.array(follows[pair]),
                                          pa.nulls(len(pair), pa.list_(pa.float32()))], names=["feature", "n", "weights"])

    parts = saved(docs.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")).mapInArrow(train, "feature int, n long, weights array<float>"), "steps")
    # float sums depend on their order, so each task's part is rounded to a whole number first
    summed = parts.where("weights is not null").groupBy("feature").agg(F.sum("n").alias("n"), *[
        F.sum(F.round(F.col("weights")[k] * F.col("n") * 1024).cast("long")).alias(f"w{k}") for k in range(CLASSES)]).toPandas()
    weights = np.zeros((3 * BUCKETS, CLASSES), dtype=np.float32)
    if len(summed):
        weights[summed["feature"]] = summed[[f"w{k}" for k in range(CLASSES)]].to_numpy() / 1024 / summed[["n"]].to_numpy()
    pairs = parts.where("weights is null").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    follows = np.zeros((ENDINGS + 1) * ENDINGS)
    follows[pairs["feature"].to_numpy(dtype=np.int64) - 3 * BUCKETS] = pairs["n"]
    return weights, follows.reshape(ENDINGS + 1, ENDINGS)


def _inner_weights(follows: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Log of how much likelier an ending is after another one than in its class at large.

    follows: how often each ending (column) follows each other one. share: each ending's part of its class. For every
    context, the parts of a class times the exponentials of the result add up to 1.
    """
    out = np.zeros(follows.shape, dtype=np.float32)
    for kind in range(SHARED):
        own = np.arange(kind, ENDINGS, SHARED)
        own = own[share[own] > 0]
        if not len(own):
            continue
        part, weight = share[own], np.zeros((len(follows), len(own)))
        wanted = follows[:, own] + PRIOR * part
        total = wanted.sum(axis=1, keepdims=True)
        chance = np.broadcast_to(part, weight.shape)
        for _ in range(STEPS):
            expected = total * chance
            # the slope of the log likelihood, scaled for each weight
            weight += 2 * (wanted - expected) / (wanted + expected)
            chance = part * np.exp(weight)
            sums = chance.sum(axis=1, keepdims=True)
            chance = chance / sums
        out[:, own] = weight - np.log(sums)
    return out


def train(docs: DataFrame, text: str = "text") -> dict:
    """The model of a training text: exact token counts (a table), class totals and class weights.

    Null texts count as empty; an empty table gives a model that has seen no token.
    """
    counts = saved(token_counts(docs, text), "token-counts")
    head = most_frequent(counts, HEAD).toPandas().sort_values(["n", "token"], ascending=[False, True], ignore_index=True)
    singles = np.sort(head["token"].to_numpy(dtype=np.int64)[:SINGLES].view(np.uint64))
    singles = np.concatenate([singles, np.full(SINGLES - len(singles), 2**64 - 1, dtype=np.uint64)])
    order = np.argsort(head["token"].to_numpy(dtype=np.int64).view(np.uint64))
    tokens, n = head["token"].to_numpy(dtype=np.int64).view(np.uint64)[order], head["n"].to_numpy(dtype=np.int64)[order]
    kinds, total, share = np.zeros(CLASSES), np.zeros(CLASSES), np.zeros(ENDINGS)
    for r in counts.groupBy("ending").agg(F.count("*").alias("kinds"), F.sum("n").alias("n")).collect():
        kinds[SINGLES + r["ending"] % SHARED] += r["kinds"]
        total[SINGLES + r["ending"] % SHARED] += r["n"]
        share[r["ending"]] = r["kinds"] + r["n"]
    for r in head[:SINGLES].itertuples():
        own = int(np.searchsorted(singles, np.uint64(np.int64(r.token).view(np.uint64))))
        kinds[own], total[own] = 1, r.n
        kinds[SINGLES + r.ending % SHARED] -= 1
        total[SINGLES + r.ending % SHARED] -= r.n
        share[r.ending] -= 1 + r.n
    share /= np.maximum((total + kinds)[SINGLES + np.arange(ENDINGS) % SHARED], 1)
    bias = np.log((total + 1) / (total + 1).sum()).astype(np.float32)
    weights, follows = _learn(docs, text, singles, bias)
    return {"counts": counts, "tokens": tokens, "n": n, "singles": singles, "kinds": kinds, "total": total, "bias": bias,
            "weights": weights, "inner": _inner_weights(follows, share)}


def score(docs: DataFrame, model: dict, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of every document and struct ``found``: n_tokens, n_known, base_score and score.

    Both scores are log10 probabilities of the whole text with its end token: the base from add-one token
    frequencies, the other from the model. Null counts as empty, which leaves the end token alone.
    """
    spark = docs.sparkSession
    light = {k: v for k, v in model.items() if k != "counts"}
    sent = spark.sparkContext.broadcast(light)
    base = np.log10(model["total"].sum() + model["kinds"].sum() + 1)

    def measure(column: pa.Array) -> list[pa.Array]:
        m, out, rare, sizes = sent.value, [np.zeros((4, 0))], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        inside = np.log10(m["total"] + m["kinds"] + 1)
        for _, _, words in chunks(column, TOKENS):
            token, tail, doc = _with_end(words)
            ending, before = _endings(tail, doc)
            wanted, rows, docs_here = _class_of(token, ending, m["singles"]), _features(tail, doc), len(words.first) - 1
            known, n = np.zeros(len(token), dtype=bool), np.zeros(len(token))
            if len(m["tokens"]):
                at = np.minimum(np.searchsorted(m["tokens"], token), len(m["tokens"]) - 1)
                known = m["tokens"][at] == token
                n = np.where(known, m["n"][at], 0)
            shares = np.concatenate([
                _log_shares(m["weights"], m["bias"], rows[:, a:a + _BATCH])[np.arange(len(wanted[a:a + _BATCH])), wanted[a:a + _BATCH]]
                for a in range(0, len(token), _BATCH)])
            shares += np.where(wanted < SINGLES, 0, m["inner"][before, ending])
            seen = np.log10(n + 1)
            add = lambda x: np.bincount(doc, weights=x, minlength=docs_here)
            out.append(np.stack([add(np.ones(len(token))), add(known), add(seen - base), add(seen + shares / np.log(10) - inside[wanted])]))
            rare.append(token[~known])
            sizes.append(np.bincount(doc[~known], minlength=docs_here))
        tokens, known, plain, full = np.concatenate(out, axis=1)
        return [pa.array(tokens.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(plain), pa.array(full),
                lists(np.concatenate(rare).view(np.int64), np.concatenate(sizes), pa.int64())]

    fields = "n_tokens long, n_known long, base_score double, score double, rare array<long>"
    part = saved(map_texts(docs, text, keep, fields, measure).select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"), "_found", F.monotonically_increasing_id().alias("row")), "scored")
    # a rare token adds log10(n + 1) to both scores, and nothing where training never saw it
    rare = (part.select("row", F.explode("_found.rare").alias("token")).join(model["counts"], "token")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.round(F.log10(F.col("n") + 1) * 1e9).cast("long")).alias("gain")))
    more, gain = F.coalesce("more", F.lit(0)), F.coalesce(F.col("gain") / 1e9, F.lit(0.0))
    return part.join(rare, "row", "left").select("kept.*", F.struct(
        F.col("_found.n_tokens"), (F.col("_found.n_known") + more).alias("n_known"),
        (F.col("_found.base_score") + gain).alias("base_score"), (F.col("_found.score") + gain).alias("score")).alias("_found"))
