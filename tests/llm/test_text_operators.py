"""Text operators against brute force, on small rows made up for the tests, odd ones included."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rankwatch.llm.words import chunks, map_texts, packed
from rankwatch.llm import (
    contamination, content_sort, fixity, language_model, licenses, near_duplicates, pieces, sharding, toxicity,
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LONG = " ".join(f"word{i}" for i in range(60))
# made-up texts: null, empty, blank, repeated rows, repeated ids, near copies and one very long word
TEXTS = [(1, None), (2, ""), (3, " \n\t"), (4, LONG), (4, LONG), (5, LONG + " "), (6, LONG.upper()), (7, LONG.replace("word59", "other")),
         (8, "a b"), (9, "a  b"), (None, "Grüße, 東京!"), (10, "x" * 30_000), (11, "under the MIT\nlicense; MIT License")]
SCHEMA = "doc_id long, text string, kept string, row long, found int"


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "k", 7, 1) for i, t in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_content_sort_keeps_the_longest_then_the_smallest_id(docs, none):
    rows = content_sort.duplicate_report(docs).collect()
    groups = {}
    for i, t in TEXTS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    want = Counter((i, min(g)[1], len(g)) for g in groups.values() for _, i in g)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in rows) == want
    assert sum(r.kept for r in rows) == len(groups)
    kept = content_sort.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert content_sort.duplicate_report(none).count() == 0


def test_near_duplicates_link_similar_shingle_sets(docs, none):
    found = {(r.doc_id, r.class_id) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert {(4, 4), (5, 4), (6, 4), (7, 4), (8, 8), (9, 8), (1, 1), (2, 2), (3, 3), (10, 10)} <= found
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3, 4, 8, None, 10, 11}
    assert near_duplicates.near_duplicate_classes(none).count() == 0


def test_texts_with_equal_shingles_are_linked_however_often_they_repeat_a_line(spark):
    # made-up texts: each pair has the same shingles, but one text repeats its last line a hundred times
    texts = []
    for i in range(40):
        start, line = " ".join(f"w{i}x{k}" for k in range(80)), " ".join(f"l{i}x{k}" for k in range(20))
        texts += [(2 * i, " ".join([start, line, line])), (2 * i + 1, " ".join([start] + [line] * 100))]
    rows = near_duplicates.near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: i - i % 2 for i in range(80)}


def brute_force_classes(texts, width=5, least=0.8):
    """The smallest id of each document's class, from the similarity of all pairs."""
    words = {i: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t)) for i, t in texts}
    sets = {i: {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} for i, w in words.items()}
    top = {i: i for i in sets}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
                top[max(find(a), find(b))] = min(find(a), find(b))
    return {i: find(i) for i in sets}


def test_near_duplicate_classes_equal_a_comparison_of_all_pairs(spark):
    # made-up texts: groups of near copies of different sizes and distances, and texts that share half their words
    rng = np.random.default_rng(5)
    texts, common = [], [f"common{k}" for k in range(80)]
    for size in (1, 2, 3, 5, 120, 40):
        for edits in (1, 4, 8):
            base = [f"w{rng.integers(10**9)}" for _ in range(120)]
            for _ in range(size):
                words = list(base)
                for at in rng.integers(0, len(words), edits):
                    words[at] = f"v{rng.integers(10**9)}"
                texts.append((len(texts), " ".join(words)))
    texts += [(len(texts) + k, " ".join(common + [f"u{rng.integers(10**9)}" for _ in range(25)])) for k in range(40)]
    rows = near_duplicates.near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    want = brute_force_classes(texts)
    assert {r.doc_id: r.class_id for r in rows} == want
    sizes = Counter(want.values())
    assert all(r.class_size == sizes[r.class_id] and r.kept == (r.doc_id == r.class_id) for r in rows)


def test_filters_keep_columns_that_are_named_like_their_own(spark):
    docs = spark.createDataFrame([(1, LONG, 1, 2, 3, 4), (2, LONG + " more", 1, 2, 3, 4), (3, "clean text", 5, 6, 7, 8)],
                                 "doc_id long, text string, _found int, _passages int, kept int, row int")
    items = spark.createDataFrame([(1, " ".join(LONG.split()[:10]))], "item_id long, text string")
    model = {"learned": {size: np.zeros(0, np.uint64) for size in (0, *toxicity.STEMS)}, "weights": np.zeros(len(toxicity.KINDS) + 1) - 1}
    for kept, ids in ((toxicity.drop_toxic(docs, model), {1, 2, 3}), (content_sort.drop_duplicates(docs), {1, 2, 3}),
                      (near_duplicates.drop_near_duplicates(docs), {1, 3}), (contamination.drop_contaminated(docs, items), {3})):
        rows = kept.collect()
        assert kept.columns == docs.columns and {r.doc_id for r in rows} == ids and {r._found for r in rows if r.doc_id == 3} == {5}


def test_sketches_agree_as_often_as_the_similarity_says():
    rng = np.random.default_rng(3)
    both, own = rng.integers(1, 2**63, 800, dtype=np.uint64), rng.integers(1, 2**63, 200, dtype=np.uint64)
    element = np.concatenate([both, own[:100], both, own[100:]])
    signs = near_duplicates.sketch(np.repeat([0, 1], 900), element, np.ones(1800), 2, registers=4096)
    assert (signs[0] == signs[1]).mean() == pytest.approx(0.8, abs=0.03)


def test_passages_are_found_word_for_word(spark, docs, none):
    words = LONG.split()
    items = spark.createDataFrame([(1, " ".join(words[5:17])), (2, "MIT license"), (3, None), (4, "never seen " * 6), (2, "MIT license")],
                                  "item_id long, text string")
    rows = {r.doc_id: r for r in contamination.contamination_report(docs, items).collect()}
    assert (rows[4].n_hit, rows[4].n_items, rows[6].n_hit, rows[11].n_hit, rows[1].n_words) == (12, 1, 12, 4, 0)
    assert [i for i, r in rows.items() if r.contaminated] == [4, 5, 6, 7, 11]
    assert contamination.drop_contaminated(docs, items).columns == docs.columns
    assert contamination.contamination_report(none, items).count() == 0
    assert not any(r.contaminated for r in contamination.contamination_report(docs, items.where("false")).collect())


def test_blocks_of_windows_add_up(spark, docs, monkeypatch):
    items = spark.createDataFrame([(i, " ".join(LONG.split()[i:i + 10])) for i in range(0, 50, 5)], "item_id long, text string")
    whole = contamination.contamination_report(docs, items).collect()
    monkeypatch.setattr(contamination, "BLOCK_WINDOWS", 4)
    assert Counter(contamination.contamination_report(docs, items).collect()) == Counter(whole)


def test_license_phrases_are_counted_across_line_ends(docs, none):
    rows = licenses.find_licenses(docs, ["doc_id"]).collect()
    found = {r.doc_id: r._found for r in rows}
    assert len(rows) == len(TEXTS) and [tuple(p) for p in sorted(found[11].places)] == [(2, "mit"), (4, "mit")]
    assert found[1].n_words == 0 and found[1].score == 0 and not found[4].places
    assert licenses.find_licenses(none, ["doc_id"]).count() == 0


def clause_kinds(texts):
    """The kinds of the clauses in each text, by the grammar."""
    learned = {size: np.zeros(0, np.uint64) for size in (0, *toxicity.STEMS)}
    counts = np.concatenate([toxicity.clause_counts(words, learned) for _, _, words in chunks(pa.array(texts, pa.string()))])
    return [Counter({kind: int(n) for kind, n in zip(toxicity.KINDS, row) if n}) for row in counts]


def test_a_clause_is_marked_as_a_whole_and_counts_once():
    t = toxicity
    # made-up sentences for the grammar to tell apart
    assert clause_kinds(["I will kill you", "the idiot idiot idiot idiot", "He said: you are no idiot. Stupid!", "you never said that", None]) == [
        {t.THREATENS | t.AIMED: 1}, {t.INSULTS | t.HEAPED: 1}, {t.INSULTS | t.AIMED | t.NEGATED: 1, t.INSULTS: 1}, {}, {}]


def test_clause_kinds_equal_a_plain_reading():
    t, rng = toxicity, np.random.default_rng(4)
    lists_ = [(t.INSULT, t.INSULTS), (t.THREAT, t.THREATENS), (t.TARGET, t.AIMED), (t.NEGATION, t.NEGATED), (t.REPORT, t.REPORTED)]
    marks = {word: mark for words, mark in reversed(lists_) for word in words.split()}
    some = [*rng.choice(sorted(marks), 40), *(f"plain{i}" for i in range(40)), ".", ",", "!", "\n"]
    texts = [" ".join(rng.choice(some, rng.integers(0, 60))) for _ in range(300)] + ["", " ".join(rng.choice(some, 60_000))]
    want = []
    for text in texts:
        clauses = [[marks.get(w, 0) for w in clause.split()] for clause in re.split(r"[.,;:!?\n]", text)]
        kinds = [sum(set(found)) + t.HEAPED * (found.count(t.INSULTS) > 1) for found in clauses]
        want.append(Counter(kind for kind in kinds if kind & 3))
    assert clause_kinds(texts) == want


def test_clause_grammar_learns_from_labels(spark, none):
    # made-up texts: the invented word "grumbly" stands for an insult
    rng = np.random.default_rng(1)
    word = lambda: f"w{rng.integers(400)}"
    texts = [(i, " ".join(["grumbly" if i % 4 == 0 and k % 5 == 2 else word() for k in range(20)])) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    model = toxicity.train(docs.where("doc_id < 300"), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int"))
    rows = toxicity.score(docs.where("doc_id >= 300"), model, ["doc_id"]).collect()
    assert all((r._found.score >= 0.5) == (r.doc_id % 4 == 0) for r in rows)
    assert toxicity.score(none, model, ["doc_id"]).count() == 0


def test_language_model_counts_every_token(docs, none):
    model = language_model.train(docs)
    split = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for _, t in TEXTS]
    counts = Counter(w for words in split for w in words)
    total = sum(counts.values())
    want = sorted(round(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), 5) for words in split)
    rows = language_model.score(docs, model, ["doc_id"]).collect()
    assert sorted(round(r._found.base_score, 5) for r in rows) == pytest.approx(want, abs=1e-4)
    assert all(r._found.n_known == r._found.n_tokens and r._found.score < 0 for r in rows)
    assert language_model.score(docs, language_model.train(none), ["doc_id"]).count() == len(TEXTS)


def test_language_model_learns_what_follows_an_ending(spark):
    # made-up texts in two invented languages, whose words share classes but not endings
    rng = np.random.default_rng(6)
    words = [[f"{k}x{end}" for k in range(60)] for end in ("ona", "ite")]
    texts = [(i, " ".join(rng.choice(words[i % 2], 40))) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    model = language_model.train(docs.where("doc_id < 300"))
    rows = language_model.score(docs.where("doc_id >= 300"), model, ["doc_id"]).collect()
    gain = np.mean([(r._found.score - r._found.base_score) / r._found.n_tokens for r in rows])
    assert gain > 0.15  # knowing the language halves the choice: log10(2) = 0.3 at best


def test_weights_inside_classes_give_the_observed_shares():
    m, rng = language_model, np.random.default_rng(2)
    share = rng.random(m.ENDINGS) * (rng.random(m.ENDINGS) < 0.7)
    kind = np.arange(m.ENDINGS) % m.SHARED
    share /= np.bincount(kind, weights=share)[kind]
    follows = rng.integers(0, 50, (m.ENDINGS + 1, m.ENDINGS)) * (share > 0)
    follows[3] = 0
    chance = share * np.exp(m._inner_weights(follows, share))
    for k in range(m.SHARED):
        own = kind == k
        assert np.allclose(chance[:, own].sum(axis=1), 1, atol=1e-4) and np.allclose(chance[3, own], share[own], atol=1e-4)
        want = (follows[:, own] + m.PRIOR * share[own]) / (follows[:, own].sum(axis=1, keepdims=True) + m.PRIOR)
        assert np.allclose(chance[:, own], want, atol=1e-3)


def test_frequent_and_joined_tokens_get_the_same_scores(spark, monkeypatch):
    # made-up texts in which every token has a frequency of its own, so that the most frequent ones are the same in both runs
    docs = spark.createDataFrame([(i, " ".join(f"t{k}" for k in range(i, 40))) for i in range(40)], "doc_id long, text string")
    sent = language_model.score(docs, language_model.train(docs), ["doc_id"]).orderBy("doc_id").collect()
    monkeypatch.setattr(language_model, "HEAD", language_model.SINGLES + 2)
    joined = language_model.score(docs, language_model.train(docs), ["doc_id"]).orderBy("doc_id").collect()
    assert np.allclose([tuple(r._found) for r in sent], [tuple(r._found) for r in joined], atol=1e-3)


def test_every_notice_block_is_reported_also_in_a_text_shorter_than_the_notice(spark):
    whole = "licensed under the apache license version 2 0"
    texts = [(1, f"{whole} {'x ' * 20}{whole}"), (2, "licensed under the apache license version 2"), (3, "apache license")]
    rows = licenses.find_licenses(spark.createDataFrame(texts, "doc_id long, text string"), ["doc_id"]).collect()
    found = {r.doc_id: [(b.start, b.length, b.share) for b in r._found.blocks if b.label == "apache-notice"] for r in rows}
    # one word further on, 7 of 8 words are still there
    assert found == {1: [(0, 8, 1.0), (1, 8, 0.875), (27, 8, 0.875), (28, 8, 1.0)], 2: [(0, 7, 0.875)], 3: []}


def test_shards_fit_and_hold_every_row(spark, none):
    # made-up rows: one key holds a third of them, and one text alone is over the limit
    docs = spark.createDataFrame([(0 if i % 3 == 0 else i, "x" * (5000 if i == 1 else 100)) for i in range(300)], "doc_id long, text string")
    rows = sharding.assign_shards(docs, limit=1000).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.bytes
    assert len(rows) == 300 and all(sizes[r.shard] == r.shard_bytes for r in rows)
    assert [r.bytes for r in rows if not r.fits] == [5000] and not any(a != b and a.startswith(b) for a in sizes for b in sizes)
    assert sharding.assign_shards(none).count() == 0


def test_written_shards_hold_whole_rows_within_the_limit(spark, docs, none, tmp_path):
    texts = spark.createDataFrame([(i, "x" * 100, i, "s") for i in range(300)] + [(None, None, 0, "s"), (7, "x" * 100, 7, "s")],
                                  "doc_id long, text string, row int, shard string")
    written = sharding.write_shards(texts, str(tmp_path / "many"), limit=1000)
    rows = written.select("document", "bytes", "shard", "_metadata.file_path").collect()
    assert Counter(r.document for r in rows) == Counter(texts.collect())
    sizes, files = Counter(), {}
    for r in rows:
        sizes[r.shard] += r.bytes
        files.setdefault(r.shard, set()).add(r.file_path)
    assert max(sizes.values()) <= 1000 and len(sizes) > 30 and all(len(f) == 1 for f in files.values())
    one = sharding.write_shards(docs, str(tmp_path / "one")).collect()
    assert {r.shard for r in one} == {""} and len(one) == len(TEXTS)
    assert sharding.write_shards(none, str(tmp_path / "none")).count() == 0


def test_fixity_audit_finds_the_damaged_records(spark):
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", "y" * (i * 997 % 5000)) for i in range(900)] + [(None, None, None)],
                                  "page_id long, url string, html string")
    records = fixity.archive_records(pages, archive_bytes=1 << 20)
    changed = records.where("not record_id <=> 17").withColumn("record", F.when(F.col("record_id") == 400, "z").otherwise(F.col("record")))
    assert {(r.record_id, r.state) for r in fixity.audit(records, changed).collect()} == {(17, "missing"), (400, "changed")}
    assert fixity.audit(records, records).count() == 0


@pytest.mark.parametrize("merges", [True, False])
def test_lattice_and_place_by_place_folds_agree(spark, merges):
    scores = {"a": -6.0, "b": -7.0, "ab": -1.0, "abc": -3.0, "c": -8.0, "bc": -2.0, "▁a": -4.0, "▁": -9.0}
    model = pieces.Model(scores, {p: i for i, p in enumerate(scores)}, -1, 99, merges, 3)
    units = ["▁abc", "abcabc", "aabbcc", "▁", "x", "abxbc"]
    rows = pieces.lattice_cuts(spark.createDataFrame([(u,) for u in units], "unit string"), model).collect()
    assert {r.unit: r.cuts for r in rows} == {u: pieces.cut(u, model) for u in units}
    if not merges:
        assert pieces.cut("▁abc", model) == [0, 2, 4]


def test_pieces_equal_the_library_and_decode_to_the_text(docs, none):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = pieces.load_model()
    rows = pieces.encode(docs, ["text"], model).collect()
    assert len(rows) == len(TEXTS) and all(r._found.ids == library.encode(r.text or "") for r in rows)
    rows = pieces.encode_and_decode(docs, "doc_id", model).collect()
    assert all(r.round_trip and r.ids == library.encode(r.text) for r in rows)
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((i, t or "") for i, t in TEXTS)
    assert pieces.encode_and_decode(none, "doc_id", model).count() == 0


def test_ids_are_decoded_where_they_are_made(docs):
    found = pieces.encode_and_decode(docs, "doc_id", pieces.load_model())
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_decoding_takes_any_ids(spark):
    model = pieces.Model({"▁a": 0.0, "b": 0.0}, {"▁a": 3, "b": 4}, 5, 0, True, 2)
    # made-up ids: null and empty lists, ids that the model lacks, the bytes of "é", and a byte that is no text
    ids = [None, [], [3, 4, 3], [3, 999, -1, 4], [3, 5 + 0xC3, 5 + 0xA9], [3, 5 + 0xFF]]
    rows = spark.createDataFrame([(i, x, "old") for i, x in enumerate(ids)], "kept int, ids array<int>, text string")
    found = pieces.decode(rows, model)
    assert found.columns == rows.columns
    assert [r.text for r in found.orderBy("kept").collect()] == ["", "", "ab a", "ab", "aé", "a\ufffd"]


def test_units_follow_spaces_signs_and_control_characters():
    sign = pieces.SPACE
    texts = ["", "ab  c", "a,b  ", "", f"x{sign}é\n\n 7!?", " ", ""]
    units, which, first = pieces.text_units(pa.array(texts))
    found = [units[int(i)].as_py() for i in which]
    assert [found[a:b] for a, b in zip(first, first[1:], strict=False)] == [
        [], [sign + "ab", sign, sign + "c"], [sign + "a", ",", "b", sign * 2], [], [sign + "x", sign + "é", "\n", "\n", sign + "7", "!?"], [sign * 2], []]


def test_pipeline_runs_over_the_documents(spark, data_root):
    assert [len(stage) for stage in corpus_pipeline.STAGES] == [2] * 5
    out = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert 0 < out.count() and out.columns == ["doc_id", "ids"]


def test_packed_texts_are_encoded_in_large_batches(spark):
    model = pieces.Model({"▁a": 0.0, "b": 0.0}, {"▁a": 3, "b": 4}, 5, 0, True, 2)
    docs = spark.range(2500).coalesce(1).selectExpr("struct(id, concat('a', repeat('b', int(id % 5))) as text) as document")
    rows = pieces.encode(docs, ["document"], model, ("document", "text")).collect()
    assert {r.document.id: r._found.ids for r in rows} == {i: [3] + [4] * (i % 5) for i in range(2500)}


def test_kept_columns_stay_out_of_python(spark):
    docs = spark.createDataFrame([(1, "four", "a"), (2, None, "b"), (3, "to", None)], "doc_id long, text string, note string")
    found = map_texts(packed(docs), ("row", "text"), ["row"], "size int", lambda column: [pc.binary_length(column)]).where("_found.size != 2")
    assert {(r.row.note, r._found.size) for r in found.collect()} == {("a", 4), ("b", 0)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    # the text is measured once, although two steps use the result, and no operator sends whole rows
    assert plan.count("ArrowEvalPython") == 1 and "MapIn" not in plan
    assert re.search(r"ArrowEvalPython \[derive\(coalesce\(text#\d+, \)\)", plan)
