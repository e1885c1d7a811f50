"""Corpus operators against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farebox.llm import (
    decontamination,
    language,
    language_model,
    mixing,
    near_duplicates,
    passages,
    repetition,
    sharding,
    storage,
    token_files,
    url_lists,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, one string, part long, links string"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))


@pytest.fixture(scope="module")
def rows():
    """Random texts with copies, near copies and a shared passage; null, empty, blank and long ones."""
    draw = random.Random(5)
    some = lambda n: [draw.choice("the of and to in was".split() + [f"w{draw.randrange(4000)}" for _ in range(9)]) for _ in range(n)]
    passage = some(90)
    texts = [" ".join(some(draw.randrange(3, 200))) for _ in range(40)]
    for k in range(12):
        near = some(120) if k % 4 == 0 else [*near]
        near[draw.randrange(120)] = f"edit{k}"
        texts.append(" ".join(near))
        texts.append(" ".join([*some(30), *passage, *some(30)]))
    texts += [texts[3], texts[3], None, None, "", " \n\t", "one", "Été 日本", "a" * 900, " ".join(some(9000)), "line one is here\n" * 50]
    docs = [(i, t, None if i % 17 == 0 else "ab"[i % 2], [None, "x", "y", "z"][min(i % 9, 3)], None, "1", 2, "3") for i, t in enumerate(texts)]
    return [*docs, docs[5], (None, "null id", None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_contamination_equals_brute_force(spark, rows, docs, empty):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(FOLD))
    items = [(1, " ".join(split(rows[41][1])[30:70])), (2, "ONE"), (3, None), (4, "..."), (None, "the of"), (10, rows[8][1]), (10, rows[8][1])]
    found = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    windows = [(i, tuple(w[k : k + 13])) for i, t in items for w in [split(t)] if w for k in range(max(1, len(w) - 12))]
    want = []
    for doc_id, text, *_ in rows:
        w, hit, listed = split(text), set(), set()
        for item, window in windows:
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    listed |= {str(item)} if item is not None else set()
        want.append((doc_id, len(w), len(hit), sorted(listed), bool(hit) and 20 * len(hit) >= len(w)))
    got = [(r.doc_id, r.n_words, r.n_hit, list(r["items"]), r.contaminated) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert decontamination.contamination(empty, empty.withColumn("item_id", F.lit(1))).count() == 0


def test_near_duplicates_equal_brute_force(rows, docs, empty):
    sets = []
    for doc_id, text, *_ in rows:
        w = words(text)
        sets.append((doc_id, {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a][1] & sets[b][1])
            if both and 100 * both >= 75 * len(sets[a][1] | sets[b][1]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {}
    for g, (doc_id, _) in zip(group, sets, strict=True):
        least[g] = min([x for x in (least.get(g), doc_id) if x is not None], default=None)
    want = [(d, len(s), least[g], least[g] == d) for g, (d, s) in zip(group, sets, strict=True)]
    got = [(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_one_row_of_each_group_stays(spark):
    # Made-up texts: repeated rows, near copies under one id, and a group without ids.
    text = lambda name, last: " ".join([*(f"{name}{k}" for k in range(80)), last])
    texts = [(1, text("a", "x")), (1, text("a", "x")), (1, text("a", "y")), (2, text("a", "z")), (None, text("b", "x")), (None, text("b", "y")), (3, None), (3, None), (4, text("c", "x"))]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), (r.text or "-")[0]) for r in kept) == [("1", "a"), ("3", "-"), ("3", "-"), ("4", "c"), ("None", "b")]


def test_texts_stay_in_place_when_copies_are_dropped(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = near_duplicates.without_near_duplicates(spark.createDataFrame([(1, "a b c"), (2, "a b c"), (3, "d")], "doc_id long, text string"))
        assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_only_the_result_stays_stored(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(storage, "work_dir", lambda _spark, label: str(tmp_path / label))

    def evens():
        numbers = storage.stored(spark.range(10), "numbers")
        return storage.stored(numbers.where("id % 2 = 0"), "halves")

    result = storage.stored_alone(evens, "result")
    assert sorted(r.id for r in result.collect()) == [0, 2, 4, 6, 8]
    assert os.listdir(tmp_path) == ["result"]


def test_every_pair_in_a_large_bucket_is_found(spark):
    # Made-up texts: all share a core but only the two of a pair are similar enough.
    core = " ".join(f"core{k}" for k in range(100))
    own = lambda name, n: " ".join(f"{name}-{k}" for k in range(n))
    texts = [(2 * k + j, f"{core} {own(f'pair{k}', 8)} {own(f'text{k}-{j}', 12)}") for k in range(300) for j in range(2)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {d: d - d % 2 for d, _ in texts}


def test_members_of_a_buckets_largest_group_are_no_hubs(spark, monkeypatch):
    # Made-up texts: many near copies, and others that share a core with them but are not similar enough.
    core = " ".join(f"core{k}" for k in range(100))
    copies = [(k, f"{core} copy{k}") for k in range(200)]
    others = [(k, f"{core} " + " ".join(f"other{k}-{j}" for j in range(40))) for k in range(200, 212)]
    turns, confirmed = [], near_duplicates.confirmed

    def counted(pairs, texts):
        turns.append(pairs.count())
        return confirmed(pairs, texts)

    monkeypatch.setattr(near_duplicates, "confirmed", counted)
    found = near_duplicates.near_duplicates(spark.createDataFrame(copies + others, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: 0 if k < 200 else k for k in range(212)}
    # One turn that forms the group, and one that compares the others with all; no more.
    assert len(turns) <= 2


def test_shared_keys_are_found_across_batches():
    draw = np.random.default_rng(4)
    for _ in range(40):
        sizes = draw.choice([1, 1, 2, 8, 9, 30], 25)
        keys = np.repeat(np.arange(25), sizes)
        cuts = [0, *np.sort(draw.integers(0, len(keys), 9)), len(keys)]
        batches = [
            pa.RecordBatch.from_arrays([pa.array(keys[a:b]), pa.array(np.arange(a, b))], names=["key", "node"])
            for a, b in zip(cuts[:-1], cuts[1:], strict=True)
        ]
        got = [tuple(r.values()) for batch in near_duplicates._met(iter(batches)) for r in batch.to_pylist()]
        assert got == [(k, i, bool(sizes[k] > 8)) for i, k in enumerate(keys) if sizes[k] > 1]


@pytest.mark.parametrize("most_together", [1, 1000])
def test_repeated_passages_equal_brute_force(rows, docs, empty, most_together):
    length = 100
    texts = [(d, (t or "").encode()) for d, t, *_ in rows]
    seen = Counter(b[k : k + length] for _, b in texts for k in range(len(b) - length + 1))
    want = []
    for doc_id, data in texts:
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - length + 1):
            if seen[data[k : k + length]] > 1:
                gone[k : k + length] = True
        kept = bytes(x for x, g in zip(data, gone, strict=False) if not g)
        want.append((doc_id, len(data), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), kept))
    found = passages.without_repeats(docs, length, 16, most_together).collect()
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert passages.without_repeats(empty).count() == 0


def test_repetition_equals_brute_force(rows, docs, empty):
    want = []
    for doc_id, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
        n = Counter(runs)
        repeated = {k + j for k, run in enumerate(runs) if n[run] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        failed = len(w) < 10 or 100 * len(repeated) > 20 * len(w)
        want.append((doc_id, len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated), failed))
    found = repetition.repetition_rules(docs.select("doc_id", "text")).collect()
    assert sorted([(r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found], key=str) == sorted(want, key=str)
    assert repetition.repetition_rules(empty.select("doc_id", "text")).count() == 0


def test_longest_repeats_by_hand():
    codes = np.array([1, 2, 3, 1, 2, 3, 9, 1, 2], np.uint64)
    assert repetition.longest_repeats(codes, np.array([0, 7, 9])).tolist() == [3, 2, 1, 3, 2, 1, 0, 0, 0]


def test_mix_meets_targets(rows, docs, empty):
    sized = docs.withColumn("size", mixing.word_count(F.col("text")))
    taken = mixing.mix(sized).select("source", "size", "copies", "target", "source_size").collect()
    total = sum(len(words(t)) for _, t, *_ in rows)
    assert len(taken) == len(rows) and max(r.copies for r in taken) <= 2
    targets = {r.source: (r.target, r.source_size) for r in taken}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    assert all(t <= 2 * s + 1e-6 for t, s in targets.values())
    for source, (target, _) in targets.items():
        own = [r for r in taken if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - target) <= 2 * max(r.size for r in own)
    assert sorted(taken, key=str) == sorted(mixing.mix(sized).select("source", "size", "copies", "target", "source_size").collect(), key=str)
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in taken)
    assert mixing.mixed_documents(empty).count() == 0


def test_shards_fit_even_for_one_key(spark, empty):
    docs = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.lit(10).alias("n_bytes"))
    shards = sharding.shard(docs, 500).groupBy("shard").agg(F.count("*").alias("n"), F.first("shard_rows"), F.max("shard_bytes")).collect()
    assert sum(r.n for r in shards) == 3000
    assert all(r.n == r[2] and r[3] == 10 * r.n <= 500 for r in shards)
    names = sorted(r.shard for r in shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False))
    assert sharding.shard(empty.select("doc_id", F.lit(1).alias("n_bytes"))).count() == 0


def test_shards_are_written_whole(spark, scratch_dir):
    from farebox.llm import queries

    folder = os.path.join(scratch_dir, "sharded")
    table = spark.range(60).select(F.col("id").alias("doc_id"), F.when(F.col("id") > 0, F.repeat(F.lit("x"), 10)).alias("text"))
    table.write.parquet(os.path.join(folder, "documents.parquet"))
    shared = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
    before = set(os.listdir(shared)) if os.path.isdir(shared) else set()
    rows = queries.document_shards(spark, folder).collect()
    assert len(rows) == 60 and {(r.shard, r.shard_bytes, r.shard_rows) for r in rows} == {("", 590, 60)}
    assert any(name.startswith("shards-") for name in set(os.listdir(shared)) - before)
    path = os.path.join(folder, "small")
    sharding.write_shards(table, path, 100)
    assert sorted(sharding.read_shards(table, path).drop("shard").collect(), key=str) == sorted(table.collect(), key=str)
    written = sharding.written_sizes(table, path).collect()
    assert {r.shard for r in written} == {name[6:] for name in os.listdir(path) if name.startswith("shard=")}
    assert len(written) == 60 and max(r.shard_bytes for r in written) <= 100


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_file_round_trip(spark, rows, docs, empty, scratch_dir):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start, want = Tokenizer.from_file(file), 0, []
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((doc_id, start, ids, zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    path = os.path.join(scratch_dir, "token-file")
    token_files.write_tokens(docs, path, file, 1)
    ids = {(r.doc_id, r.start): r["ids"] for r in token_files.read_tokens(spark, path).collect()}
    sums = {(r.doc_id, r.start): r.ids_crc32 for r in token_files.checksums(spark, path).collect()}
    assert ids == {(d, s): i for d, s, i, _ in want}
    assert sums == {(d, s): c for d, s, _, c in want}
    token_files.write_tokens(empty, path + "-empty", file, 1)
    assert token_files.read_tokens(spark, path + "-empty").count() == 0


def test_packing_any_values():
    draw = np.random.default_rng(3)
    ids = np.concatenate((draw.integers(0, 50, 3000), draw.integers(0, 2**32, 40), np.zeros(1030))).astype(np.uint32)
    blocks, starts = token_files.pack(ids, np.array([0, 0, 1, 2500, len(ids)]))
    assert np.array_equal(np.concatenate([token_files.unpack(b) for b in blocks]), ids)
    assert [len(s) for s in starts] == [0, 1, 3, 2]


def test_language_is_learned(spark, docs, empty):
    texts = [("ab" if k % 2 else "xy", " ".join(random.Random(k).choices(("abba baab" if k % 2 else "xyyx yxxy").split(), k=20))) for k in range(60)]
    labelled = spark.createDataFrame(texts, "lang string, text string")
    model = language.train(labelled.limit(40))
    assert language.identify(labelled, model).where("lang != lang_pred or lang_score < 0.5").count() == 0
    unknown = language.identify(docs, model).where("text is null or trim(text) = ''").select("lang_pred", "lang_score").distinct().collect()
    assert ("und", 0.0) in [tuple(r) for r in unknown]
    assert language.identify(docs, language.train(empty)).where("lang_pred != 'und'").count() == 0


def test_every_language_is_learned(spark, monkeypatch):
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = [(f"l{a}{b}", f"{a}{b}{b}{a} {b}{a}{b} " * 5) for a in letters[:9] for b in letters[9:20]]
    labelled = spark.createDataFrame(texts * 2, "lang string, text string")
    model = language.train(labelled)
    whole = sorted(map(tuple, language.identify(labelled, model).collect()))
    assert all(lang == found and score > 0.9 for lang, _, found, score in whole)
    monkeypatch.setattr(language, "BLOCK_LANGUAGES", 7)
    assert len(list(model.blocks())) == 15
    parts = sorted(map(tuple, language.identify(labelled, model).collect()))
    assert [r[:3] for r in parts] == [r[:3] for r in whole]
    assert [r[3] for r in parts] == pytest.approx([r[3] for r in whole])


def test_text_scores(rows, docs, empty):
    train = docs.where("doc_id % 5 != 0")
    model, counts = language_model.train(train)
    got = {r.doc_id: r for r in language_model.score_texts(docs, model, counts).collect()}
    n = Counter(x for d, t, *_ in rows if d is not None and d % 5 for x in [*words(t), None])
    total = sum(n.values())
    for doc_id, text, *_ in rows:
        tokens = [*words(text), None]
        base = sum(np.log10((n[x] + 0.1) / (total + 0.1 * (len(n) + 1))) for x in tokens)
        assert got[doc_id].base_score == pytest.approx(base)
        assert (got[doc_id].n_tokens, got[doc_id].n_known) == (len(tokens), sum(n[x] > 0 for x in tokens))
        assert got[doc_id].score < 0
    model, counts = language_model.train(empty)
    assert language_model.score_texts(docs, model, counts).count() == len(rows)


def test_text_scores_are_near_those_of_a_plain_bigram_model(rows, docs):
    """Computed with exact look-ups of the counts' steps; the filter answers under 1 % of questions wrongly."""

    def stepped(count):
        if not count:
            return 0
        low = 2 ** (int(np.floor(2 * np.log2(count) + 1e-9)) / 2)
        least = np.ceil(low - 1e-9)
        return (least + max(np.floor(low * np.sqrt(2) - 1e-9), least)) / 2

    texts = [[*words(text), None] for _, text, *_ in rows]
    single, pairs = Counter(x for t in texts for x in t), Counter(p for t in texts for p in zip(["START", *t], t))
    total, once = sum(single.values()), sum(n == 1 for n in single.values())
    unseen = once / (total + 1)
    want = 0
    for t in texts:
        for before, x in zip(["START", *t], t):
            word = max((1 - unseen) * stepped(single[x]) / total, unseen / (len(single) + 1))
            together, earlier = stepped(pairs[before, x]), stepped(single[None if before == "START" else before])
            want += np.log10((together + 20 * word) / (max(earlier, together) + 20))
    got = language_model.score_texts(docs, *language_model.train(docs)).agg(F.sum("score")).first()[0]
    assert got == pytest.approx(want, rel=0.02)


def test_text_scores_do_not_depend_on_the_filter_blocks(docs, monkeypatch):
    monkeypatch.setattr(language_model, "SEGMENT_TEXT", 2000)
    monkeypatch.setattr(language_model, "TURN_BYTES", 5000)
    model, counts = language_model.train(docs)
    whole = language_model.score_texts(docs, model, counts).collect()
    monkeypatch.setattr(language_model, "BLOCK_SEGMENTS", model.segments // 3)
    assert len(list(model.blocks())) >= 3
    assert sorted(language_model.score_texts(docs, model, counts).collect(), key=str) == sorted(whole, key=str)


def test_pairs_seen_once_count(spark):
    texts = spark.createDataFrame([(1, "alpha beta"), (2, "gamma delta"), (3, "alpha delta")], "doc_id long, text string")
    scores = language_model.score_texts(texts, *language_model.train(texts.where("doc_id < 3"))).collect()
    seen, _, unseen = (r.score for r in sorted(scores, key=lambda r: r.doc_id))
    assert seen > unseen + 0.1


def test_captures_are_judged_at_fetch_time(spark):
    changes = spark.createDataFrame(
        [("bad.org", "spam", True, "2020-05-01"), ("bad.org", "spam", False, "2022-02-01"), ("bad.org", "adult", True, "2021-01-01"), (None, "x", True, "2020-01-01")],
        "entry string, category string, listed boolean, changed_at string",
    ).withColumn("changed_at", F.to_timestamp("changed_at"))
    captures = [(1, "http://a.BAD.org:80/x", "2020-04-30"), (2, "https://bad.org", "2020-05-01"), (3, "http://u@a.bad.org./", "2021-06-01"), (4, "http://bad.org/?q", "2022-02-01"), (5, "http://notbad.org/", "2021-06-01"), (6, None, None), (7, "bad.org", "2021-06-01")]
    table = spark.createDataFrame(captures, "page_id long, url string, fetched_at string").withColumn("fetched_at", F.to_timestamp("fetched_at"))
    got = {r.page_id: list(r.categories) for r in url_lists.judge_captures(table, changes).collect()}
    assert got == {1: [], 2: ["spam"], 3: ["adult", "spam"], 4: ["adult"], 5: [], 6: [], 7: []}


def test_entries_in_any_case_and_late_captures(spark):
    changes = spark.createDataFrame(
        [("Bad.org", "spam", True, "2020-05-01"), ("bad.org", "spam", False, "2022-02-01"), ("WORSE.org", "adult", True, "2021-01-01")],
        "entry string, category string, listed boolean, changed_at string",
    ).withColumn("changed_at", F.to_timestamp("changed_at"))
    captures = [(1, "http://bad.org", "2021-12-31"), (2, "http://bad.org", "2023-01-01"), (3, "http://worse.org", "2190-01-01")]
    table = spark.createDataFrame(captures, "page_id long, url string, fetched_at string").withColumn("fetched_at", F.to_timestamp("fetched_at"))
    got = {r.page_id: list(r.categories) for r in url_lists.judge_captures(table, changes).collect()}
    assert got == {1: ["spam"], 2: [], 3: ["adult"]}


def test_columns_named_like_an_operators_own_stay(spark, scratch_dir):
    texts = [(i, f"the made up text {i} " * (i % 5 + 1), "en", "ab"[i % 2], i, f"t{i}", i + 0.5, "x", "y") for i in range(60)]
    names = ["doc_id", "text", "lang", "source", "Size", "target", "n_bytes", "lang_pred", "copies"]
    docs = spark.createDataFrame(texts, names)
    own = {tuple(r) for r in docs.collect()}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == names and {tuple(r) for r in mixed.collect()} <= own and mixed.count() > 60
    known = language.in_known_language(docs, language.train(docs))
    assert known.columns == names and {tuple(r) for r in known.collect()} == own
    path = os.path.join(scratch_dir, "clashing-shards")
    sharding.write_shards(docs, path, 1000)
    assert {tuple(r)[:-1] for r in sharding.read_shards(docs, path).collect()} == own
    with pytest.raises(ValueError, match="rename the column shard"):
        sharding.write_shards(docs.withColumnRenamed("target", "Shard"), path + "-2")
    assert mixing.mix(docs.withColumn("size", F.lit(2))).columns[-3:] == ["source_size", "target", "copies"]


def test_tokenizers_that_encode_white_space(rows):
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    texts = [r[1] for r in rows[:60]] + [None, "", "two  spaces\n\nand lines"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(folder, name)
        with open(path, encoding="utf-8") as definition:
            ids, starts = token_files.PieceEncoder(definition.read()).encode(pa.array(texts), 1)
        plain = Tokenizer.from_file(path)
        for text, a, b in zip(texts, starts[:-1], starts[1:], strict=True):
            assert ids[a:b].tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
