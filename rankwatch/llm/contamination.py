"""Find benchmark passages in documents with a prefix-filtered set join over item-sized windows.

An item's words are cut into windows of ``width`` consecutive words; a shorter item is one window. Words are
ordered by how often they occur in all documents. A window that lies whole in a document shares every word
with it, so its prefix is its one rarest word: only places where that word stands become candidates. Length
and position bounds drop windows that would leave the document, and the remaining ones are compared word by
word. Items are a stated query set. They are matched in blocks of bounded size, each block against all documents
in the same pass over the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwatch.llm.storage import saved
from rankwatch.llm.words import chunks, lists, map_texts, packed

#: Windows matched at once; bounds what is sent to every task (about 100 bytes a window).
BLOCK_WINDOWS = 200_000

_FOUND = "n_words long, spans array<struct<begin: int, end: int>>, items array<string>"


def item_windows(items: DataFrame, text: str, item_id: str, width: int) -> DataFrame:
    """One row per window and item: item_id (as text) and the hashes of the window's words."""

    def cut(column: pa.Array) -> list[pa.Array]:
        rows = []
        for _, _, words in chunks(column):
            for a, b in zip(words.first[:-1], words.first[1:], strict=True):
                own = words.hashes[a:b].view(np.int64)
                rows.append([own[i:i + width].tolist() for i in range(max(1, len(own) - width + 1)) if len(own)])
        return [pa.array(rows, type=pa.list_(pa.list_(pa.int64())))]

    return map_texts(items, text, [item_id], "windows array<array<long>>", cut).select(
        F.col(f"`{item_id}`").cast("string").alias("item"), F.explode("_found.windows").alias("window"))


def word_counts(docs: DataFrame, text: str, wanted: np.ndarray) -> DataFrame:
    """How often each of the wanted words occurs in all documents: word (hash), n."""
    sent = docs.sparkSession.sparkContext.broadcast(np.unique(wanted))

    def count(column: pa.Array) -> list[pa.Array]:
        known, total = sent.value, np.zeros(len(sent.value), dtype=np.int64)
        for _, _, words in chunks(column):
            at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
            total += np.bincount(at[known[at] == words.hashes], minlength=len(known))
        # the batch's counts stand on its first row
        seen = np.flatnonzero(total)
        size = np.zeros(len(column), dtype=np.int64)
        size[:1] = len(seen)
        return [lists(known[seen].view(np.int64), size, pa.int64()), lists(total[seen], size, pa.int64())]

    found = map_texts(docs, text, [], "word array<long>, n array<long>", count)
    return (found.where("size(_found.word) > 0").select(F.explode(F.arrays_zip("_found.word", "_found.n")).alias("x"))
            .groupBy("x.word").agg(F.sum("x.n").alias("n")))


def _index(rows: list, counts: dict[int, int]) -> dict:
    """Arrays of one block, ordered by each window's rarest word."""
    size = np.array([len(r["window"]) for r in rows])
    grams = np.zeros((len(rows), size.max()), dtype=np.int64)
    common = np.full(grams.shape, np.iinfo(np.int64).max)
    for i, r in enumerate(rows):
        grams[i, :size[i]] = r["window"]
        common[i, :size[i]] = [counts.get(w, 0) for w in r["window"]]
    at = common.argmin(axis=1)
    key = grams[np.arange(len(rows)), at].view(np.uint64)
    order = np.argsort(key, kind="stable")
    keys, first = np.unique(key[order], return_index=True)
    return {"keys": keys, "first": np.append(first, len(rows)), "at": at[order], "size": size[order],
            "grams": grams[order].view(np.uint64), "items": [rows[i]["items"] for i in order]}


def _match(words, index: dict) -> tuple[np.ndarray, np.ndarray]:
    """(first word, window) of every place where a window of the block stands whole."""
    keys = index["keys"]
    near = np.minimum(np.searchsorted(keys, words.hashes), len(keys) - 1)
    place = np.flatnonzero(keys[near] == words.hashes)
    key = near[place]
    many = index["first"][key + 1] - index["first"][key]
    window = np.repeat(index["first"][key] - np.cumsum(many) + many, many) + np.arange(many.sum())
    begin = np.repeat(place, many) - index["at"][window]
    doc = np.repeat(np.searchsorted(words.first, place, side="right") - 1, many)
    fits = (begin >= words.first[doc]) & (begin + index["size"][window] <= words.first[doc + 1])
    begin, window = begin[fits], window[fits]
    for k in range(index["grams"].shape[1]):
        inside = k < index["size"][window]
        same = ~inside | (words.hashes[np.where(inside, begin + k, 0)] == index["grams"][window, k])
        begin, window = begin[same], window[same]
    return begin, window


def find_passages(docs: DataFrame, items: DataFrame, keep: list[str], text: str = "text", item_text: str = "text",
                  item_id: str = "item_id", width: int = 10) -> DataFrame:
    """Columns ``keep`` of every document with ``found``: n_words, spans of hit words, ids of the items found.

    Spans are [begin, end) in words, merged where windows overlap or touch. Null and empty texts have no words
    and no hits; items without words are never found; an item id that is null is left out of ``items``.
    Repeated items and windows count once.
    """
    spark = docs.sparkSession
    windows = saved(item_windows(items, item_text, item_id, width).groupBy("window")
                    .agg(F.collect_set("item").alias("items")), "windows")
    total = windows.count()
    blocks = max(1, -(-total // BLOCK_WINDOWS))
    result = docs.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*keep, text])], F.lit(None).cast(
        "struct<n_words: long, spans: array<struct<begin: int, end: int>>, items: array<string>>").alias("_passages"))
    for block in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).collect()
        index = None
        if rows:
            counts = word_counts(docs, text, np.array([w for r in rows for w in r["window"]]).view(np.uint64))
            index = _index(rows, {r["word"]: r["n"] for r in counts.collect()})
        sent = spark.sparkContext.broadcast(index)

        def find(column: pa.Array, before: pa.Array, sent=sent) -> list[pa.Array]:
            index, n_words, spans, names = sent.value, [], [], []
            earlier = before.to_pylist() if before.null_count < len(before) else [None] * len(before)
            for row, _, words in chunks(column):
                begin, window = _match(words, index) if index else (np.zeros(0, dtype=np.int64),) * 2
                doc = np.searchsorted(words.first, begin, side="right") - 1
                n_words.extend(np.diff(words.first).tolist())
                own: dict[int, tuple[list, set]] = {}
                for d, b, w in zip(doc.tolist(), begin.tolist(), window.tolist(), strict=True):
                    held = own.setdefault(d, ([], set()))
                    b -= int(words.first[d])
                    held[0].append((b, b + int(index["size"][w])))
                    held[1].update(index["items"][w])
                for d in range(len(words.first) - 1):
                    found, ids = own.get(d, ([], set()))
                    if old := earlier[row + d]:
                        found = found + [(s["begin"], s["end"]) for s in old["spans"]]
                        ids = ids | set(old["items"])
                    spans.append(_merged(found))
                    names.append(sorted(ids))
            kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
            return [pa.array(n_words, pa.int64()), pa.array(spans, kind), pa.array(names, pa.list_(pa.string()))]

        result = map_texts(result, text, [c for c in result.columns if c != "_passages"], _FOUND, find,
                           ["_passages"]).withColumnRenamed("_found", "_passages")
    return result.select(*[F.col(f"`{c}`") for c in keep], F.col("_passages").alias("_found"))


def _merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], b)
        else:
            out.append({"begin": a, "end": b})
    return out


def contamination_report(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated."""
    found = find_passages(docs, items, [doc_id])
    n_hit = F.aggregate("_found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    ids = F.array_sort("_found.items")
    return found.select(
        F.col(f"`{doc_id}`").alias("doc_id"), F.col("_found.n_words").alias("n_words"), n_hit.alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The documents, with all their columns, in which no window of an item occurs."""
    return find_passages(packed(docs, text=text), items, ["row"]).where("size(_found.spans) = 0").select("row.*")
