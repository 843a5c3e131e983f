"""SentencePiece encoding and decoding over a relational lattice.

Texts are cut into units that no piece crosses: a word with the space before it, a run of punctuation, or a run of spaces.
For frequent units, all substrings up to the longest piece's length are exploded and joined with the piece table. The
edges found are grouped by unit and folded with a higher-order aggregate. Scores of a unigram model are log
probabilities, and the fold keeps the best path to every position (Viterbi). Scores of a BPE model are merge
ranks, for which the best path is not the model's encoding, so the fold applies the merges in order instead. The
result has a fixed size bound and goes to every task. Rare units are folded by the same rule where they stand.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankwatch.llm.storage import most_frequent, saved
from rankwatch.llm.words import CHUNK_ROWS, lists, map_texts, small_batches

#: Frequent units that are encoded once and sent to every task, and the length from which a unit is left to its task.
FREQUENT, LONG = 200_000, 40
SPACE = "▁"
#: Kinds of byte: a space, punctuation, a control character, and everything that words are made of.
_SPACE, _MARK, _CONTROL, _LETTER = range(4)
_KIND = np.full(256, _LETTER, dtype=np.uint8)
_KIND[:32], _KIND[32] = _CONTROL, _SPACE
_KIND[33:48] = _KIND[58:65] = _KIND[91:97] = _KIND[123:127] = _MARK
_UNKNOWN = -1e10


class Model(NamedTuple):
    """Piece table: scores and ids by piece, the id of byte 0 (-1: no byte pieces), unknown id, and the kind of scores."""

    scores: dict[str, float]
    ids: dict[str, int]
    byte0: int
    unknown: int
    merges: bool
    longest: int


def load_model(path: str | None = None) -> Model:
    """The piece table of a model file; by default piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        p = sentencepiece.SentencePieceProcessor(model_proto=file.read())
    plain = [i for i in range(p.get_piece_size()) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))]
    scores = {p.id_to_piece(i): p.get_score(i) for i in plain}
    # a merge table's scores are whole numbers, each rank once
    merges = all(s == int(s) for s in scores.values())
    byte0 = p.piece_to_id("<0x00>")
    return Model(scores, {p.id_to_piece(i): i for i in plain}, byte0 if p.is_byte(byte0) else -1, p.unk_id(), merges,
                 max(map(len, scores)))


def text_units(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct units of some texts, which of them stands at every place, and the first place of each text and of the end.

    A text begins with one more space, and the model's own sign for a space counts as one. Empty texts have no units.
    """
    texts = pc.binary_join_element_wise(" ", pc.replace_substring(column.cast(pa.string()), SPACE, " "), "")
    texts = pc.if_else(pc.equal(column, ""), "", texts)
    _, spans, data = texts.buffers()
    ends = np.frombuffer(spans, dtype=np.int32)[:len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)[:ends[-1]]
    # a control character stands for the outside of a text
    kind = np.full(len(data) + 2, _CONTROL, dtype=np.uint8)
    kind[1:-1] = _KIND[data]
    before, own, after = kind[:-2].copy(), kind[1:-1], kind[2:].copy()
    inner = ends[(ends > 0) & (ends < len(data))]
    before[inner], after[inner - 1] = _CONTROL, _CONTROL
    solid = (own == _MARK) | (own == _LETTER)
    # the last of several spaces belongs to the word that follows
    begins = (own == _CONTROL) | (before == _CONTROL) | (solid & (before != _SPACE) & (before != own)) | (
        (own == _SPACE) & ((before != _SPACE) | (after == _MARK) | (after == _LETTER)))
    places = np.flatnonzero(begins).astype(np.int32)
    units = pa.Array.from_buffers(pa.string(), len(places), [None, pa.py_buffer(np.append(places, ends[-1])), pa.py_buffer(data)]).dictionary_encode()
    return pc.replace_substring(units.dictionary, " ", SPACE), units.indices.to_numpy(), np.searchsorted(places, ends)


def unit_counts(docs: DataFrame, text: str) -> DataFrame:
    """unit, n: how often every unit occurs. Each batch is counted before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, which, _ = text_units(batch.column(0))
            yield pa.RecordBatch.from_arrays([units, pa.array(np.bincount(which, minlength=len(units)), pa.int64())], names=["unit", "n"])

    counted = docs.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")).mapInArrow(count, "unit string, n long")
    return counted.groupBy("unit").agg(F.sum("n").alias("n"))


def lattice_cuts(units: DataFrame, model: Model) -> DataFrame:
    """unit, cuts: where the pieces of every unit begin and end. units: one row for each distinct unit."""
    spark = units.sparkSession
    table = spark.createDataFrame(list(model.scores.items()), "piece string, score double")
    size = F.length("unit")
    substrings = F.flatten(F.transform(F.sequence(F.lit(0), size - 1), lambda a: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(model.longest), size - a)),
        lambda n: F.struct(a.alias("a"), (a + n).alias("b"), F.substring("unit", a + 1, n).alias("piece")))))
    edges = (units.where("unit != ''").select("unit", F.explode(substrings).alias("e")).select("unit", "e.*")
             .join(F.broadcast(table), "piece", "left").where("score is not null or b = a + 1")
             .withColumn("score", F.coalesce("score", F.lit(_UNKNOWN))))
    if model.merges:
        # the next merge joins two pieces, so exactly one border lies inside
        inside = lambda cuts, e: F.filter(cuts, lambda x: (x > e["a"]) & (x < e["b"]))
        whole = lambda cuts, e: F.array_contains(cuts, e["a"]) & F.array_contains(cuts, e["b"])
        fold = F.aggregate("edges", F.sequence(F.lit(0), size), lambda cuts, e: F.when(
            whole(cuts, e) & (F.size(inside(cuts, e)) == 1), F.array_except(cuts, inside(cuts, e))).otherwise(cuts))
        order = F.struct((-F.col("score")).alias("rank"), "a", "b")
    else:
        # best[i]: score of the best path to position i, and the cuts on it
        start = F.array(F.struct(F.lit(0.0).alias("score"), F.array(F.lit(0)).alias("cuts")))
        path = lambda best, e: F.struct((best[e["a"]]["score"] + e["score"]).alias("score"), F.concat(best[e["a"]]["cuts"], F.array(e["b"])).alias("cuts"))
        fold = F.aggregate("edges", start, lambda best, e: F.when(F.size(best) == e["b"], F.concat(best, F.array(path(best, e)))).when(
            path(best, e)["score"] > best[e["b"]]["score"], F.concat(F.slice(best, F.lit(1), e["b"]), F.array(path(best, e)))).otherwise(best),
            lambda best: F.element_at(best, -1)["cuts"])
        order = F.struct("b", "a", "score")
    return edges.groupBy("unit").agg(F.array_sort(F.collect_list(order)).alias("edges")).select("unit", fold.alias("cuts"))


def cut(unit: str, model: Model) -> list[int]:
    """The same cuts for one unit, in place."""
    size, scores = len(unit), model.scores
    if not model.merges:
        best: list[tuple[float, int]] = [(0.0, 0)]
        for b in range(1, size + 1):
            best.append(max((best[a][0] + scores.get(unit[a:b], _UNKNOWN), -a) for a in range(max(0, b - model.longest), b)
                            if a == b - 1 or unit[a:b] in scores))
        cuts = [size]
        while cuts[-1]:
            cuts.append(-best[cuts[-1]][1])
        return cuts[::-1]
    # ends[a]: where the piece that begins at a ends; starts[b]: where the piece that ends at b begins
    ends, starts = list(range(1, size + 1)), list(range(-1, size))
    heap = [(-rank, a, a + 2) for a in range(size - 1) if (rank := scores.get(unit[a:a + 2])) is not None]
    heapify(heap)

    def offer(a: int) -> None:
        if a >= 0 and ends[a] < size and (rank := scores.get(unit[a:ends[ends[a]]])) is not None:
            heappush(heap, (-rank, a, ends[ends[a]]))

    while heap:
        _, a, b = heappop(heap)
        middle = ends[a]
        if 0 < middle < size and ends[middle] == b:
            ends[a], ends[middle], starts[b] = b, -1, a
            offer(a)
            offer(starts[a])
    cuts = [0]
    while cuts[-1] < size:
        cuts.append(ends[cuts[-1]])
    return cuts


def piece_ids(unit: str, cuts: list[int], model: Model) -> list[int]:
    """Ids of a unit's pieces; a character without a piece becomes its bytes, or the unknown id."""
    out: list[int] = []
    for a, b in zip(cuts, cuts[1:], strict=False):
        found = model.ids.get(unit[a:b])
        if found is not None:
            out.append(found)
        elif model.byte0 >= 0:
            out.extend(model.byte0 + byte for byte in unit[a:b].encode())
        else:
            out.append(model.unknown)
    return out


def piece_bytes(model: Model) -> dict[int, bytes]:
    known = {i: piece.encode() for piece, i in model.ids.items()} | {model.unknown: " ⁇ ".encode()}
    return known | ({model.byte0 + b: bytes([b]) for b in range(256)} if model.byte0 >= 0 else {})


def _packed_ids(unit: str, cuts: list[int], model: Model) -> bytes:
    """``piece_ids`` as 32-bit numbers in a row, which take a quarter of a list's memory."""
    return array("i", piece_ids(unit, cuts, model)).tobytes()


def _encoder(docs: DataFrame, text: str | tuple[str, str], model: Model) -> Callable[[pa.Array], pa.ListArray]:
    """A function from texts to their piece ids, for use inside tasks. Frequent units of ``docs`` are encoded beforehand."""
    texts = docs.select((F.col(f"`{text}`") if isinstance(text, str) else F.col(f"`{text[0]}`")[text[1]]).alias("text"))
    counts = saved(unit_counts(texts, "text"), "units")
    frequent = most_frequent(counts, FREQUENT).where(F.length("unit") < LONG).select("unit")
    known = {r["unit"]: _packed_ids(r["unit"], r["cuts"], model) for r in saved(lattice_cuts(frequent, model), "lattice").toLocalIterator()}
    sent = docs.sparkSession.sparkContext.broadcast((known, model))

    def encoded(column: pa.Array) -> pa.ListArray:
        known, model = sent.value
        units, which, first = text_units(column)
        ids = [known.get(unit) or _packed_ids(unit, cut(unit, model), model) for unit in units.to_pylist()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        placed = lists(np.frombuffer(b"".join(ids), dtype=np.int32), sizes, pa.int32()).take(pa.array(which))
        return pa.ListArray.from_arrays(placed.offsets.take(pa.array(first)), placed.values)

    return encoded


def encode(docs: DataFrame, keep: list[str], model: Model, text: str | tuple[str, str] = "text") -> DataFrame:
    """Columns ``keep`` of every document and struct ``_found`` with its piece ids (array). Null and empty texts have no pieces.

    A pair names a kept struct and its field that holds the text, which must not be null; such a text is sent to Python once.
    """
    encoded = _encoder(docs, text, model)
    return map_texts(docs, text, keep, "ids array<int>", lambda column: [encoded(column)], rows=CHUNK_ROWS)


def _decoder(spark: SparkSession, model: Model) -> Callable[[pa.ListArray], pa.Array]:
    """A function from lists of piece ids to texts, for use inside tasks."""
    known = piece_bytes(model)
    sent = spark.sparkContext.broadcast(pa.array([known.get(i, b"") for i in range(max(known) + 1)] + [b""], pa.binary()))

    def decoded(ids: pa.ListArray) -> pa.Array:
        pieces = sent.value
        each = ids.flatten().to_numpy(zero_copy_only=False)
        each = np.where((each < 0) | (each >= len(pieces)), len(pieces) - 1, each)
        # pieces in a row lie side by side, so a text is the span from its first piece to its last
        _, spans, data = pieces.take(pa.array(each)).buffers()
        spans = np.frombuffer(spans, dtype=np.int32)[:len(each) + 1] if len(each) else np.zeros(1, np.int32)
        ends = np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy()))
        texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(spans[ends].copy()), data or pa.py_buffer(b"")])
        try:
            texts = texts.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.string())
        return pc.utf8_slice_codeunits(pc.replace_substring(texts, SPACE, " "), 1)

    return decoded


def decode(rows: DataFrame, model: Model, ids: str = "ids", text: str = "text") -> DataFrame:
    """All columns of rows and the text of each row's piece ids, which takes the place of any column of that name.

    Null and empty lists give an empty text, and ids that the model lacks give nothing. The character that marks spaces becomes
    a space. Bytes that are no UTF-8 become replacement characters.
    """
    decoded = _decoder(rows.sparkSession, model)
    kept = [c for c in rows.columns if c != text]
    source = rows.select(F.struct(F.lit(0), *[F.col(f"`{c}`") for c in kept]).alias("kept"), F.coalesce(F.col(f"`{ids}`"), F.array().cast("array<int>")).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), decoded(batch.column(1))], names=["kept", "text"])

    schema = StructType().add("kept", source.schema["kept"].dataType).add("text", "string")
    return source.mapInArrow(run, schema).select(*[F.col(f"kept.`{c}`") for c in kept], F.col("text").alias(text))


def encode_and_decode(docs: DataFrame, key: str, model: Model, text: str = "text") -> DataFrame:
    """The key of every document, ids, the text decoded from them, and round_trip: whether that is the original (null counts as empty).

    Only a text that holds the model's own sign for a space, or a character that the model can't write, comes back changed.
    Each task decodes its ids where it made them, so that a text and its ids pass to and from Python once.
    """
    encoded, decoded = _encoder(docs, text, model), _decoder(docs.sparkSession, model)

    def run(column: pa.Array) -> list[pa.Array]:
        ids = encoded(column)
        texts = decoded(ids)
        return [ids, texts, pc.equal(texts, column)]

    return map_texts(docs, text, [key], "ids array<int>, text string, round_trip boolean", run, rows=CHUNK_ROWS).select(F.col(f"`{key}`"), "_found.*")
