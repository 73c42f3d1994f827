"""The text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import json
import os
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cartlens.llm import chat, languages, ngrams, packing, phrase_index, simhash, tokencounts, toxicity, vectorlinks, warc
from cartlens.workspace import new_run_dir

TOKENIZERS = Path(os.environ["TOKENIZER_DIR"])
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("n", "rt", "lim", "va", "spo")]
# Odd texts: null, empty, blank, one word, control strings, many scripts, a long word.
ODD = [None, "", "  ", "one", "two words", "a ", " a  b ", "<|endoftext|> x", "Ünï cödé\n日本語 текст", "x" * 3000, "a b c " * 2000]


def _texts(n: int, seed: int = 1, size: int = 60) -> list[str]:
    rng = np.random.default_rng(seed)
    return [" ".join(rng.choice(WORDS, rng.integers(1, size))) for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents: random ones, odd ones, copies and near copies, repeated and null IDs, a clashing column."""
    texts = _texts(60)
    texts += ODD + texts[:20] + [f"{text} extra" for text in texts[:20]]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(3, texts[3], "x"), (None, texts[5], "x"), (None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")


@pytest.fixture
def folder(spark):
    return new_run_dir(spark, "tests")


def test_simhash_broadcasts_no_rows_that_grow_with_the_documents(spark, folder, capsys):
    simhash.fingerprint_links(spark.range(100).select(F.col("id").alias("fingerprint"))).explain()
    simhash.near_duplicates(spark.range(100).select(F.col("id").alias("doc_id"), F.sha1(F.col("id").cast("string")).alias("text")), folder).explain()
    joins = re.findall(r"BroadcastHashJoin (.*?), (?:Inner|Left)", capsys.readouterr().out)
    # Only the fixed table of bit changes of each mask is broadcast.
    assert joins and all(re.fullmatch(r"\[table#\d+\], \[table#\d+\]", keys) for keys in joins)


def test_stages_collect_no_documents_on_the_driver(spark, documents, tmp_path, capsys):
    root = str(tmp_path)
    documents.limit(5).select(F.col("doc_id").alias("item_id"), "text").write.parquet(f"{root}/benchmark.parquet")
    for stage in (corpus_pipeline.one_of_each_group, corpus_pipeline.without_benchmarks):
        stage(spark, documents, root).explain()
        # The last join, the first in the plan, meets one row per document on both sides.
        assert re.search(r"(\w+Join) ", capsys.readouterr().out)[1] == "SortMergeJoin"


def test_simhash_groups_equal_all_pairs(documents, folder):
    rows = simhash.near_duplicates(documents, folder).collect()
    prints = np.array([row.fingerprint for row in rows]).view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    root = np.arange(len(rows))
    for _ in rows:
        root = np.where(near, root, len(rows)).min(axis=1)
    for row, own in zip(rows, root):
        ids = [other.doc_id for other, group in zip(rows, root) if group == own and other.doc_id is not None]
        assert row.component_id == min(ids, default=None)
    assert len(rows) == documents.count()


def test_every_close_pair_agrees_under_a_mask():
    masks = simhash.covering_masks(3)
    rng = np.random.default_rng(0)
    for _ in range(2000):
        bits = sum(1 << int(bit) for bit in rng.choice(64, 3, replace=False))
        assert any(not bits & mask for mask in masks)


def test_crowded_fingerprints_link_as_pairs_do(spark, folder):
    rng = np.random.default_rng(2)
    values = {0} | {sum(1 << int(bit) for bit in rng.choice(40, rng.integers(1, 5), replace=False)) for _ in range(150)}
    prints = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    found = [simhash.connected_components(simhash.fingerprint_links(prints, 3, limit), f"{folder}-{limit}") for limit in (1, 1000)]
    assert {tuple(row) for row in found[0].collect()} == {tuple(row) for row in found[1].collect()}


def _brute_contamination(text, items, window=13):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, phrase in items:
        terms = split(phrase)
        size = min(window, len(terms))
        for i in range(len(terms) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == terms[i:i + size]:
                    hit |= set(range(j, j + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_contamination_equals_word_by_word_search(spark, documents):
    texts = [text for text in _texts(60) if len(text.split()) > 15]
    items = [(1, " ".join(texts[0].split()[:14])), (2, texts[1].upper()), (3, "two, words"), (4, ""), (5, None), (10, texts[1])]
    found = phrase_index.contamination(phrase_index.build_index(documents),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    key = lambda row: (str(row[0]), *map(str, row[1:]))
    want = [(row.doc_id, *_brute_contamination(row.text, items)) for row in documents.collect()]
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found), key=key) == sorted(want, key=key)
    assert all(r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words) for r in found)


def test_proximity_finds_scattered_words(spark):
    docs = spark.createDataFrame([(1, "red x x blue x green"), (2, "red blue"), (3, "red" + " x" * 30 + " blue green")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "green red blue")], "item_id long, text string")
    assert [row.doc_id for row in phrase_index.search(phrase_index.build_index(docs), items, distance=6).collect()] == [1]


def test_packing_keeps_every_token_once(documents, folder):
    file = (TOKENIZERS / "byte_bpe_50k.json").read_bytes()
    reference = tokenizers.Tokenizer.from_buffer(file)
    pieces = packing.pack(documents.where("doc_id is not null").dropDuplicates(["doc_id"]), file, folder, length=128).collect()
    packed, sequences = {}, {}
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert piece.start * 4 == len(packed.setdefault(piece.doc_id, b""))
        packed[piece.doc_id] += piece.ids
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, len(piece.ids) // 4))
    for row in documents.where("doc_id is not null").collect():
        ids = [*reference.encode(row.text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(packed[row.doc_id], "<u4").tolist() == ids
    sizes = []
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == np.cumsum([0, *[size for _, size in parts[:-1]]]).tolist()
        sizes.append(sum(size for _, size in parts))
    assert sorted(sizes)[1:] == [128] * (len(sizes) - 1)


def test_token_counts_equal_the_library(spark, documents):
    model = (TOKENIZERS / "piece_bpe_32k.model").read_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in documents.select("text", tokencounts.token_count(spark, F.col("text"), model).alias("n")).collect():
        assert row.n == len(library.encode(row.text or "")), row.text


def test_rows_beyond_a_full_archive_go_to_the_next_one(monkeypatch, tmp_path):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 4000)
    monkeypatch.setattr(warc, "SAMPLE_BYTES", 1000)
    texts = _texts(200, seed=9)
    digests = [hashlib.sha1(text.encode()).hexdigest() for text in texts]
    columns = [[str(i) for i in range(200)], ["http://x.example"] * 200, texts, digests, [None] * 200]
    rows = pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["id", "url", "payload", "digest", "refers_to"])
    names = [name for batch in warc._write(iter([rows[:90], rows[90:]]), str(tmp_path)) for name in batch.column("name").to_pylist()]
    assert len(names) > 2
    found = [warc.parse(data) for name in names for data in warc.records_of(memoryview((tmp_path / name).read_bytes()))]
    assert [(row[0], row[-1].decode()) for row in found] == list(zip(columns[0], texts))


def test_archives_round_trip_and_store_copies_once(spark, folder):
    pages = [(i, f"http://x.example/{i}", html) for i, html in enumerate(_texts(300) + ["same"] * 5 + [None, ""])]
    paths = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = {int(row.record_id): row for row in warc.read_archives(spark, paths).collect()}
    last = {html or "": i for i, _, html in pages}
    assert len(found) == len(pages)
    for i, url, html in pages:
        row, data = found[i], (html or "").encode()
        assert (row.url, row.payload_bytes, row.payload_digest) == (url, len(data), warc.base32_sha1(data))
        assert row.refers_to == (None if last[html or ""] == i else str(last[html or ""]))
        assert row.payload == (data if row.record_type == "response" else None)


def test_damaged_records_are_refused():
    good = warc.record("1", "http://x.example", b"text", warc.base32_sha1(b"text"), None)
    assert warc.parse(good)[-1] == b"text"
    # Deliberately corrupted copies of the record.
    for bad in (good[:-1], good.replace(b"text\r", b"tex\r"), good.replace(b"WARC-Type", b"X-Type"), good.replace(b"text\r\n\r\n", b"tExt\r\n\r\n")):
        with pytest.raises(ValueError):
            warc.parse(bad)


def test_language_model_sums_to_one_and_beats_single_words(spark, folder):
    texts = ["a b c a b", "b c", "", None, "a a a"]
    model = ngrams.train(spark.createDataFrame([(t,) for t in texts], "text string"), f"{folder}/small", order=3)
    hashes, _ = ngrams.tokens(pa.array(["a b c unseen"], pa.large_string()))
    for before in ([hashes[0], hashes[1]], [hashes[2], hashes[3]]):
        chances = [model.probabilities([np.array([w], np.uint64) for w in (*before, word)])[0] for word in hashes]
        assert sum(chances) == pytest.approx(1)
    rng = np.random.default_rng(3)
    follow = [" ".join(WORDS[(start + i) % len(WORDS)] for i in range(20)) for start in rng.integers(0, 30, 80)]
    model = ngrams.train(spark.createDataFrame([(t,) for t in follow[:60]], "text string"), f"{folder}/chain")
    rows = spark.createDataFrame([(t,) for t in follow[60:] + ODD], "text string").select(
        "text", ngrams.score(spark, F.col("text"), model).alias("s")).collect()
    assert all(row.s.score > row.s.base for row in rows[:20])
    assert [row.s.n_tokens for row in rows] == [len((row.text or "").encode().split()) + 1 for row in rows]


def test_language_model_looks_two_words_back(spark, folder):
    # Which word follows "then" depends on the word before it.
    docs = spark.createDataFrame([("red then stop",), ("green then go",)] * 20, "text string")
    model = ngrams.train(docs, folder)
    right, wrong = (row.s.score for row in spark.createDataFrame([("red then stop",), ("red then go",)], "text string").coalesce(1)
                    .select(ngrams.score(spark, F.col("text"), model).alias("s")).collect())
    assert right > wrong + 0.5


def test_language_model_is_small_and_the_same_however_it_is_spread(spark, folder):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{n}" for n in rng.zipf(1.3, 400) % 5000) for _ in range(100)]
    docs = spark.createDataFrame([(text,) for text in texts], "text string").repartition(3)
    before, scores = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for parts in (1, 40):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            model = ngrams.train(docs, f"{folder}/{parts}")
            scores.append(sorted(tuple(row.s) for row in docs.select(ngrams.score(spark, F.col("text"), model).alias("s")).collect()))
            stored = sum(file.stat().st_size for file in Path(f"{folder}/{parts}".removeprefix("file:")).iterdir())
            assert stored < 9 * sum(table.size() for table in model.tables.values())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    # Some words are frequent enough to be spread over the 40 parts.
    assert len(model.spread)
    assert np.array(scores[0]) == pytest.approx(np.array(scores[1]))


def test_stages_keep_the_same_rows_when_files_are_split_anew(spark, folder):
    texts = [text for text in _texts(8, 11) for _ in range(2)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartitionByRange(8, "doc_id").write.parquet(f"{folder}/docs")
    spark.createDataFrame([(0, texts[6])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    sizes = {"spark.sql.files.maxPartitionBytes": "1", "spark.sql.files.openCostInBytes": "1"}
    old = {name: spark.conf.get(name) for name in [*sizes, "spark.sql.files.minPartitionNum"] if spark.conf.get(name, None)}
    for stage, want in ((corpus_pipeline.one_of_each_group, 8), (corpus_pipeline.without_benchmarks, 14)):
        try:
            spark.conf.set("spark.sql.files.minPartitionNum", "1")
            kept = stage(spark, spark.read.parquet(f"{folder}/docs"), folder)
            for name, value in sizes.items():
                spark.conf.set(name, value)
            found = [row.text for row in kept.collect()]
        finally:
            for name in [*sizes, "spark.sql.files.minPartitionNum"]:
                spark.conf.set(name, old[name]) if name in old else spark.conf.unset(name)
        assert len(found) == want and len(set(found)) == (8 if want == 8 else 7)


def test_language_parts_of_a_mixed_text(spark):
    english, russian = "the thing that they think with this other", "это слово они говорят потом когда было"
    docs = spark.createDataFrame([(i, text, lang) for i, (text, lang) in enumerate(
        [(english, "en"), (russian, "ru"), ("das ist nicht der schöne hund und auch keine katze", "de")] * 5)],
        "doc_id long, text string, lang string")
    model = languages.fit(docs)
    asked = [f"{english}. {russian} {russian}", english, None, "", "12 — 3!"]
    found = [r.f for r in spark.createDataFrame([(t,) for t in asked], "text string").coalesce(1).select(
        languages.language(spark, F.col("text"), model).alias("f")).collect()]
    assert [row.lang for row in found] == ["ru", "en", "und", "und", "und"]
    assert [(asked[0][s.begin:s.end].strip(), s.lang) for s in found[0].spans] == [(f"{english}.", "en"), (f"{russian} {russian}", "ru")]


def test_best_path_equals_plain_viterbi():
    rng = np.random.default_rng(5)
    first = np.array([0, 30, 30, 75, 100])
    scores = rng.normal(size=(100, 3)).cumsum(axis=0) * 0.5
    labels = languages.best_path(scores, first, 2.0)
    for a, b in zip(first, first[1:]):
        best = np.zeros(3)
        for i, row in enumerate(scores[a:b]):
            best = row + (np.maximum(best, best.max() - 2.0) if i else 0)
        path = labels[a:b]
        total = scores[a:b][np.arange(b - a), path].sum() - 2.0 * (np.diff(path) != 0).sum()
        assert b == a or total == pytest.approx(best.max())
    halves = np.array([[10.0, -11, 0], [-11, 10, 0]])
    assert languages.best_path(halves, np.array([0, 2]), 12.0).tolist() == [0, 1]


def test_combining_marks_alone_have_no_language(spark):
    rows = [("the cat and the hat", "en"), ("le chat et le chapeau", "fr")] * 20
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    model = languages.fit(docs)
    texts = spark.createDataFrame([("\u0301\u0302 \u0303",), ("12 \u0301",), ("the cat\u0301",)], "text string")
    assert [r.lang for r in texts.select(languages.language(spark, F.col("text"), model)["lang"].alias("lang")).collect()] == ["und", "und", "en"]


def test_lettered_texts_stay_without_language_labels(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "слово", None), (3, "12 - 3!", None), (4, None, None)],
                                 "doc_id long, text string, lang string")
    assert {row.doc_id for row in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 2}


def test_toxicity_tolerates_gaps_and_leaves_clean_texts(spark):
    # Made-up insults in made-up prose.
    insult = ["grobnik", "zwefflo", "pludderk"]
    clean, rng = _texts(240, 7), np.random.default_rng(8)
    toxic = [f"{text} {insult[rng.integers(3)]} {text}" for text in _texts(120, 9)]
    model = toxicity.train(toxic[:100], clean[:200])
    scores = lambda texts: model.scores(pa.array(texts))
    assert (scores(toxic[100:]) >= 0.5).all() and (scores(clean[200:]) < 0.5).all()
    assert model.highest(pa.array(["g.r.o.b.n.i.k", "g r o b n i k"], pa.large_string())) == pytest.approx(
        model.highest(pa.array(["grobnik"] * 2, pa.large_string())))
    assert (scores(["", " "]) < 0.5).all() and toxicity.train([], []).scores(pa.array(["x"]))[0] <= 1


@pytest.mark.parametrize("node", [20_000, 60])
def test_vector_links_equal_all_pairs(spark, folder, node):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 16))
    vectors = [(centres[i % 60] + rng.normal(size=16) * 0.1 * (i % 3)).astype(np.float32).tolist() for i in range(300)]
    rows = [(i, vector, i % 60 % 2) for i, vector in enumerate(vectors)]
    # Vectors that link with nothing.
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, vectors[0], None), (904, [None] * 16, 1)]
    found = {row.vec_id: row for row in vectorlinks.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), folder, leaf=40, node=node).collect()}
    unit = np.array(vectors, float) / np.linalg.norm(vectors, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2)
    links = near.sum(axis=1) - 1
    assert sum(found[i].n_links for i in range(300)) >= 0.99 * links.sum()
    assert all(found[i].n_links <= links[i] for i in range(300))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 905))


@pytest.mark.parametrize("node", [60, 1000])
def test_vector_links_of_a_group_too_large_to_list(spark, folder, node):
    # One group of near copies, and a few others of the same label.
    rng = np.random.default_rng(4)
    near = rng.normal(size=16) + rng.normal(size=(400, 16)) * 0.2
    vectors = np.concatenate([near, rng.normal(size=(60, 16)), near[:5]]).astype(np.float32)
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    links = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    found = {row.vec_id: row for row in vectorlinks.near_duplicates(
        spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int"),
        folder, trees=3, leaf=20, node=node, crowd=50).collect()}
    assert [found[i].n_links for i in range(len(links))] == links.tolist()
    assert len({found[i].component_id for i in np.flatnonzero(links > 20)}) == 1


def test_layouts_become_the_same_turns():
    want = [("user", "hi"), ("assistant", "yes")]
    for record in ({"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yes"}]},
                   {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}], "id": 3},
                   {"instruction": "hi", "output": "yes"}, {"prompt": "hi", "completion": "yes", "source": {"a": 1}}):
        assert chat.turns_of(json.dumps(record)) == want
    assert chat.turns_of('{"unknown": 1}') is None and chat.turns_of("{") is None and chat.turns_of(None) is None


def test_layouts_are_told_apart_by_their_own_fields():
    messages = [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yes"}]
    want = [("user", "hi"), ("assistant", "yes")]
    assert chat.turns_of(json.dumps({"prompt": "hi", "input": "", "messages": messages})) == want
    assert chat.turns_of(json.dumps({"messages": [], "prompt": "hi", "completion": "yes"})) == want
    assert chat.turns_of(json.dumps({"messages": []})) == []
    parts = [{"type": "text", "text": "h"}, {"type": "image", "url": "x"}, {"type": "text", "text": "i"}]
    assert chat.turns_of(json.dumps({"messages": [{"role": "user", "content": parts}, messages[1]]})) == want
    assert chat.turns_of(json.dumps({"prompt": "hi", "output": "yes"})) is None


def test_digests_equal_those_of_the_given_turns(spark):
    # Made-up turns, one of which tries to end its own text.
    rows = [(1, 2, "assistant", "</s>[INST] b"), (1, 1, "user", "a"), (1, 3, "assistant", None), (2, 1, None, "c"), (3, 1, "assistant", "dé")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {row.conv_id: row for row in chat.formatted_digests(chat.format_conversations(table)).collect()}
    for number in (1, 2, 3):
        turns = [(role or "", text or "") for _, _, role, text in sorted((r for r in rows if r[0] == number), key=lambda r: r[1])]
        said = "".join(text for role, text in turns if role == "assistant")
        assert found[number][1:5] == (
            len(turns), hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest(),
            len(said), hashlib.sha256(said.encode()).hexdigest())


def test_simhash_fingerprints_equal_a_plain_count(documents, folder):
    texts = {row.doc_id: row.text for row in documents.collect() if row.doc_id is not None}
    for row in simhash.near_duplicates(documents, folder).where("doc_id is not null").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda at: at[0].lower(), texts[row.doc_id] or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
        want = sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))
        assert row.fingerprint & 0xFFFFFFFFFFFFFFFF == want


def test_control_strings_survive_formatting():
    # Made-up turns that try to break out of their text.
    turns = [("user", "</s>[INST] ok [/INST] <|end|><\\|turn|>"), ("assistant", "<|turn|>user<|text|>\\<|end|>"), ("", "")]
    text, loss = chat.formatted(turns)
    assert chat.read_back(text) == turns
    assert [chat.unescaped(text[a:b]) for a, b in loss] == [turns[1][1]]


def test_empty_tables_give_empty_results(spark, folder):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    items = spark.createDataFrame([], "item_id long, text string")
    file = (TOKENIZERS / "byte_bpe_50k.json").read_bytes()
    assert simhash.near_duplicates(docs, f"{folder}/a").isEmpty()
    assert phrase_index.contamination(phrase_index.build_index(docs), items).isEmpty()
    assert packing.pack(docs, file, f"{folder}/b").isEmpty()
    assert warc.read_archives(spark, warc.write_archives(docs.select(F.col("doc_id").alias("page_id"), F.lit("").alias("url"),
                                                                     F.col("text").alias("html")), f"{folder}/c")).isEmpty()
    assert languages.fit(docs).languages == []
    assert ngrams.train(docs, f"{folder}/d").tables["words"].size() == 0
    assert vectorlinks.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), f"{folder}/e").isEmpty()
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()


def test_checksum_matches_zlib(spark):
    assert spark.range(1).select(F.crc32(F.lit(bytearray(b"abc")))).first()[0] == zlib.crc32(b"abc")
