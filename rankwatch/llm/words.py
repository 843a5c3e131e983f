"""Vectorised word splitting and hashing over Arrow text columns, for use inside Spark tasks.

A text is read as UTF-8 bytes. ``WORDS`` keeps digits, letters a-z (after folding A-Z) and every byte of a
non-ASCII character; ``TOKENS`` keeps everything but white space. Each word becomes one 64-bit hash, so
a batch of documents is a flat array of numbers plus one range per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

#: Bytes of text hashed at once; a longer document is a chunk of its own.
CHUNK_BYTES = 1 << 20
#: Documents hashed at once.
CHUNK_ROWS = 1000

_BASE = 0x9E3779B97F4A7C15
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_CODE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[_FOLD]

WORDS = np.zeros(256, dtype=bool)
WORDS[48:58] = WORDS[65:91] = WORDS[97:123] = WORDS[128:] = True
TOKENS = np.ones(256, dtype=bool)
TOKENS[9:14] = TOKENS[32] = False

_powers: dict[str, np.ndarray] = {}


class Hashed(NamedTuple):
    """Word hashes of some documents; document i of the chunk owns ``hashes[first[i]:first[i + 1]]``.

    ``begin`` and ``end`` are byte positions in ``data``, the chunk's text.
    """

    hashes: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def hash_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Hashed:
    """Split and hash the documents ``data[offsets[i]:offsets[i + 1]]``."""
    n = len(data)
    if n == 0:
        none = np.zeros(0, dtype=np.int64)
        return Hashed(np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64), none, none, data)
    cut = np.zeros(n + 1, dtype=bool)
    cut[offsets] = True
    held = np.zeros(n + 2, dtype=bool)
    held[1:-1] = inside[data]
    begin = np.flatnonzero(held[1:-1] & (cut[:-1] | ~held[:-2]))
    end = np.flatnonzero(held[1:-1] & (cut[1:] | ~held[2:])) + 1
    up, down = _power(n)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_CODE[data] * up[:n], out=total[1:])
    hashes = mix((total[end] - total[begin]) * down[begin] + (end - begin).astype(np.uint64))
    return Hashed(hashes, np.searchsorted(begin, offsets), begin, end, data)


def chunks(column: pa.Array, inside: np.ndarray = WORDS) -> Iterator[tuple[int, int, Hashed]]:
    """(first row, row after the last, hashed words) for consecutive documents; null counts as empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.fill_null("") if column.null_count else column
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, spans, buffer = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(spans, dtype=wide)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        stop = min(stop, row + CHUNK_ROWS, len(column))
        yield row, stop, hash_words(data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row], inside)
        row = stop


def combine(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for every run of n consecutive hashes (order matters)."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + hashes[k:k + count]
    return mix(out)


def packed(docs: DataFrame, **columns: str) -> DataFrame:
    """Every row whole in a struct ``row``, whose columns no new name can clash with, and some of its columns by new names."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *[F.col(f"`{c}`").alias(name) for name, c in columns.items()])


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = CHUNK_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that large results leave Python before the next are made."""
    for batch in batches:
        for row in range(0, len(batch), rows):
            yield batch.slice(row, rows)


def map_texts(df: DataFrame, text: str | tuple[str, str], keep: list[str], fields: str,
              make: Callable[[pa.Array], list], extra: list[str] | None = None, rows: int | None = None) -> DataFrame:
    """Columns ``keep`` of every row, then ``_found``: a struct of ``fields`` that ``make`` derives in Arrow batches.

    ``make`` gets the text column (null as empty), then the ``extra`` columns, and returns one Arrow array for
    each field. No kept column may be named ``_found``; use ``packed`` to keep all columns of a table. A pair names a kept
    struct and its field that holds the text. Kept columns are not sent to Python, so a worker holds nothing but the texts.

    ``rows`` limits how many texts ``make`` gets at once, so that large results leave Python before the next are made.
    Kept columns travel with the texts then, and the text of a pair, sent only once, stays null where it is null.
    """
    found = StructType.fromDDL(fields)
    kept, others = [F.col(f"`{c}`") for c in keep], [F.col(c) for c in extra or []]
    if rows is None:
        def derive(*columns: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(make(*columns), names=found.names)

        # Spark may run a deterministic function once for each use of its result
        udf = arrow_udf(derive, found).asNondeterministic()
        place = F.col(f"`{text}`") if isinstance(text, str) else F.col(f"`{text[0]}`.`{text[1]}`")
        return df.select(*kept, udf(F.coalesce(place, F.lit("")), *others).alias("_found"))

    place = None if isinstance(text, str) else (
        keep.index(text[0]), [n.lower() for n in df.schema[text[0]].dataType.names].index(text[1].lower()))
    packed = df.select(
        F.struct(*kept).alias("kept"),
        *([F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")] if place is None else []),
        *[c.alias(f"extra{i}") for i, c in enumerate(others)],
    )
    schema = StructType().add("kept", packed.schema["kept"].dataType).add("_found", found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, rows):
            made = make(*([batch.column(0).field(place[0]).field(place[1])] if place else []), *batch.columns[1:])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.StructArray.from_arrays(made, names=found.names)], names=["kept", "_found"])

    return packed.mapInArrow(run, schema).select("kept.*", "_found")


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A list column from flat values and the length of each list."""
    offsets = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))
