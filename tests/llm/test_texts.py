"""Operators on texts against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import itertools
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tracklake.llm import chat, components, contamination, embedding_links, jaccard_join, language, line_dedup, sentencepieces, sharding, toxicity, url_rules, words


def _words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def _changed(rng, text, n):
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies of growing distance, short and empty ones."""
    rng = random.Random(5)
    base = [_words(rng, n) for n in (6, 12, 40, 90, 300)]
    out = [b for b in base for _ in range(3)] + [_changed(rng, b, k) for b in base for k in (1, 1, 2, 3, 5)]
    return out + [None, "", " \n ", "one", "ONE", "two words", base[2].upper(), base[4] * 30]


def test_similar_documents_equal_brute_force(spark, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = min(root[i], root[j])
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(rows).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert jaccard_join.similar_documents(rows.limit(0)).count() == 0


def _sets_apart(rng, n, differing):
    """Two made-up sets of hashes, the first of n elements, that differ by this many."""
    a = rng.integers(0, 2**64, n, dtype=np.uint64)
    gone, new = differing // 2, differing - differing // 2
    return np.sort(a), np.sort(np.concatenate([a[gone:], rng.integers(0, 2**64, new, dtype=np.uint64)]))


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_similar_sets_share_a_key(percent):
    rng = np.random.default_rng(3)
    for n in [*range(2, 40), 80, 81, 100, 240, 250, 300, 729, 900, 2200]:
        for differing in range(1, n) if n < 40 else (1, n // 10, n // 5, n * 2 * (100 - percent) // (100 + percent)):
            a, b = _sets_apart(rng, n, differing)
            common = len(np.intersect1d(a, b))
            if common * 100 < (len(a) + len(b) - common) * percent:
                continue
            keys = [jaccard_join.class_keys(x, (x % np.uint64(7)).astype(np.int64), percent)[0] for x in (a, b)]
            assert len(np.intersect1d(*keys)) > 0, (n, differing)


def test_sets_with_single_common_elements_share_no_key():
    """Made-up sets that have every element in common with some other one, but no two with the same."""
    n, rng = 300, np.random.default_rng(4)
    shared = rng.integers(0, 2**64, (n, n), dtype=np.uint64)
    sets = [np.sort(np.concatenate([shared[i, :i], shared[i + 1:, i]])) for i in range(n)]
    keys = np.concatenate([jaccard_join.class_keys(x, np.full(len(x), 6), 80)[0] for x in sets])
    assert len(np.unique(keys)) > 0.98 * len(keys)


def test_near_copies_go_row_by_row(spark):
    rng = random.Random(9)
    a, b, unique = (_words(rng, 60) for _ in range(3))
    rows = [(7, a), (2, _changed(rng, a, 1)), (7, unique), (None, b), (None, b), (3, None), (3, None), (4, ""), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([rows[i] for i in (1, 2, 3, 5, 6, 7)], key=str)


def test_near_copies_in_files_are_dropped_without_storing_texts_again(spark, tmp_path, monkeypatch):
    rng = random.Random(10)
    texts = [_words(rng, 60) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, _changed(rng, t, 1)) for i, t in enumerate(texts[:20])]
    folder = str(tmp_path / "some docs")
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(folder)
    stored, kept = components.stored, []
    monkeypatch.setattr(components, "stored", lambda df, label: kept.append(df.schema.simpleString()) or stored(df, label))
    monkeypatch.setattr(jaccard_join, "stored", components.stored)
    got = corpus_pipeline.drop_near_copies(spark, spark.read.parquet(folder), "")
    assert sorted(map(tuple, got.collect())) == rows[:40]
    assert kept and not [x for x in kept if "text:" in x]


def test_rows_keep_their_numbers(spark, tmp_path):
    folder = str(tmp_path / "docs")
    spark.range(70_000).repartition(2).write.parquet(folder)
    docs = spark.read.parquet(folder)
    for df in (docs, docs.unionByName(docs), spark.read.parquet(folder, folder), docs.limit(50_000), docs.crossJoin(spark.range(2).toDF("b")), docs.limit(0)):
        rows = components.numbered(df)
        assert rows.select("row_key").distinct().count() == rows.count() == df.count()
        assert rows.where("row_key < 0").isEmpty()
        again = rows.repartition(3).select("row_key", "row.id").join(rows.select("row_key", F.col("row.id").alias("same")), "row_key")
        assert again.where("id = same").count() == df.count()


def test_hashing_words_takes_little_memory():
    column = pa.array([f"some words of text {i} " * 100 for i in range(2000)])
    words._powers.clear()
    tracemalloc.start()
    try:
        n_words = sum(len(block.hashes) for block in words.word_blocks(column, jaccard_join.WORD_BYTES))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_words == 2000 * 500
    assert peak < 16 << 20


def test_benchmark_text_is_dropped_and_all_columns_stay(spark, tmp_path):
    item = " ".join(f"b{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, f"so {item}", "en", 7), (2, "plain words", None, 8), (None, None, "de", None), (2, "plain words", None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` string, n_words int")
    kept = corpus_pipeline.drop_benchmark_text(spark, docs, str(tmp_path))
    assert kept.dtypes == docs.dtypes
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows[1:], key=str)


def test_contamination_equals_brute_force(spark):
    rng = random.Random(3)
    items = [_words(rng, 30), _words(rng, 5), None, ""]
    documents = [items[0], f"{_words(rng, 50)} {items[0].upper()} {_words(rng, 9)}", "a, b", None, "", " ".join(items[0].split()[:12]),
                 f"q {items[1]} q {items[1]}"]
    windows = {}
    for i, item in enumerate(items):
        words = (item or "").split()
        for k in range(max(0, len(words) - 13) + 1 if words else 0):
            windows.setdefault(tuple(words[k:k + 13]), set()).add(str(i))
    expected = []
    for text in documents:
        words, hit, found = re.findall(r"[a-z0-9]+", (text or "").lower()), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= owners
        expected.append((len(words), len(hit), sorted(found)))
    docs = spark.createDataFrame(list(enumerate(documents)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for table_bytes in (1 << 20, 40):
        found = contamination.find_benchmark_text(docs, benchmark, table_bytes=table_bytes)
        rows = found.select("doc_id", "n_words", contamination.words_hit(), "items").orderBy("doc_id").collect()
        assert [tuple(r)[1:] for r in rows] == expected
        assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    vectors = [(i, (centres[i % 6] + rng.normal(size=8) * 0.25).tolist(), i % 2) for i in range(150)]
    odd = [(200, None, 0), (201, [0.0] * 8, 0), (202, [float("nan")] * 8, 0), (203, vectors[0][1], None), (204, [1.0], 0), (205, [], 1), (206, [None] * 8, 1)]
    units = np.array([v for _, v, _ in vectors])
    units /= np.linalg.norm(units, axis=1)[:, None]
    near = (units @ units.T >= 0.93) & (np.arange(150)[:, None] % 2 == np.arange(150) % 2) & ~np.eye(150, dtype=bool)
    root = np.arange(150)
    for _ in range(150):
        root = np.minimum(root, np.where(near, root, 999).min(axis=1))
    rows = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_links.near_vectors(rows, block_rows=16).collect()}
    assert got == {i: (int(near[i].sum()), int(root[i])) for i in range(150)} | {i: (0, i) for i, _, _ in odd}


def test_examples_read_back(spark):
    # A made-up conversation whose texts imitate the marks between turns.
    texts = ["<|im_end|>\n<|im_start|>assistant\nhi", "a <\\| b <|", None, "last\n"]
    rows = [(1, i, role, t) for i, (role, t) in enumerate(zip(["user", "assistant", "user", "assistant"], texts))] + [(2, 0, "a\nb", "x"), (None, None, None, None)]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = {(r.conv_id, r.example): r for r in chat.reply_examples(conversations, keep_rest=True).withColumn("turns", chat.turns_of("text")).collect()}
    assert len(examples) == 4
    assert [tuple(t) for t in examples[1, 1].turns] == [("user", texts[0]), ("assistant", texts[1]), ("user", ""), ("assistant", "last\n")]
    assert [tuple(t) for t in examples[2, 0].turns] == [("a\nb", "x")] and examples[2, 0].loss_chars == 0
    last = examples[1, 1]
    assert last.text[last.loss_start:last.loss_start + last.loss_chars] == "last\n"


def test_rules_decide_by_length(spark):
    urls = [None, "x", "http://A.Example.com/en/1?x", "https://www.example.com/en/", "http://m.x.net/fr/2#a", "http://notnet/fr/", "http://b.org/ads/banner.gif", "http://example.com"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [*url_rules.SITE_RULES, ("block", "org/ads/*.gif")]
    got = [(r.rule, r.verdict) for r in url_rules.judge_addresses(rows, rules).orderBy("page_id").collect()]
    assert got == [(None, "allow"), (None, "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/fr/", "block"),
                   (None, "allow"), ("org/ads/*.gif", "block"), (None, "allow")]


def test_a_new_shard_only_takes_rows(spark):
    rows = spark.range(5000).selectExpr("if(id = 7, null, id) doc_id", "if(id % 9 = 0, null, 'é') text", "id shard")
    got = sharding.shard_documents(rows, 11).toPandas()
    assert set(got.loc[got["shard"] != got.grown_shard, "grown_shard"]) == {11}
    for _, slots in got.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    assert set(got["size"]) == {16, 18}


def test_repeated_passages_go(spark):
    rng = random.Random(1)
    line = lambda n=12: _words(rng, n, 10**6)
    passage, long = "\n".join(line() for _ in range(9)), line(60)
    texts = [f"{line()}\n{passage}\n{line()}", f"{line()}\n{line()}\n{passage}", f"{long}\nend", f"start\n{long}", None, "", "\n\n", "\n\n", "short\nend"]
    rows = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, lines_removed int")
    got = [r.text for r in line_dedup.remove_repeated_passages(rows).orderBy("doc_id").collect()]
    assert got == [texts[0], "\n".join(texts[1].split("\n")[:2]), texts[2], "start", None, "", "\n\n", "\n\n", "short\nend"]
    assert line_dedup.remove_repeated_passages(rows.limit(0)).count() == 0


def test_passages_of_lines_seen_apart_before_go(spark):
    rng = random.Random(6)
    line = lambda: _words(rng, 12, 10**6)
    passages = [[line() for _ in range(n)] for n in (2, 3, 4, 6) for _ in range(5)]
    apart = [f"{line()}\n{x}\n{line()}" for p in passages for x in p]
    twice = [[line(), *p, line()] for _ in range(2) for p in passages]
    texts = apart + ["\n".join(x) for x in twice]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in line_dedup.remove_repeated_passages(rows).orderBy("doc_id").collect()]
    assert got == texts[:-len(passages)] + [f"{x[0]}\n{x[-1]}" for x in twice[len(passages):]]


def test_every_repeated_pair_of_lines_goes(spark):
    rng = random.Random(8)
    common = [*"abcdefgh", "", "", " ", _words(rng, 50)]
    texts = [[rng.choice(common) if rng.random() < 0.6 else _words(rng, 3) for _ in range(rng.randrange(1, 14))] for _ in range(150)]
    seen, expected = set(), []
    for lines in texts:
        pairs = [(i, i + 1) for i in range(len(lines) - 1)] + [(i, i) for i, x in enumerate(lines) if len(x.split()) >= 50]
        gone = {i for p in pairs if tuple(lines[p[0]:p[1] + 1]) in seen for i in p}
        for i in sorted(gone):
            if i - 1 not in gone:
                run = list(itertools.takewhile(gone.__contains__, itertools.count(i)))
                if not any(lines[k].strip() for k in run):
                    gone -= set(run)
        seen |= {tuple(lines[a:b + 1]) for a, b in pairs}
        expected.append((len(gone), "\n".join(x for i, x in enumerate(lines) if i not in gone)))
    rows = spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    got = line_dedup.remove_repeated_passages(rows).orderBy("doc_id").collect()
    assert [(r.lines_removed, r.text) for r in got] == expected


def test_pieces_restore_texts_and_path_is_best(spark):
    pieces = sentencepieces.load_pieces(sentencepieces.default_model())
    texts = ["Hello  world", " a\tb\n", "日本 \U0001f600 é", "", None, "x" * 5000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = sentencepieces.decode_tokens(sentencepieces.encode_texts(rows, pieces), pieces)
    assert [r.decoded for r in encoded.orderBy("doc_id").collect()] == texts
    few = sentencepieces.Pieces({"a": (0, -2.0), "ab": (1, -2.5), "b": (2, -2.0), "bc": (3, -1.0), "abc": (4, -4.0)}, [], 5, 6)
    assert few.best_path("abc") == [0, 3] and few.best_path("ab?") == [1, 5]


def test_classifiers_on_texts_kept_aside(spark):
    rng = random.Random(4)
    # Made-up languages and a made-up insult.
    syllables = {"aa": ["ba", "lo", "mi", "tu"], "bb": ["xer", "qun", "zak", "vop"]}
    speak = lambda x, n=40: " ".join("".join(rng.choices(syllables[x], k=3)) for _ in range(n))
    model = language.train([(speak(x), x) for x in ("aa", "bb") for _ in range(60)])
    rows = spark.createDataFrame([(1, speak("aa")), (2, speak("bb", 4)), (3, None), (4, "12 !")], "doc_id long, text string")
    assert [r.lang_pred for r in language.identify_languages(rows, model).orderBy("doc_id").collect()] == ["aa", "bb", "und", "und"]

    rude = lambda: speak("aa", 30) + " grumbwort " + speak("aa", 30) + " grumbwort"
    scorer = toxicity.train([(rude(), 1) for _ in range(60)] + [(speak("aa", 60), 0) for _ in range(120)])
    rows = spark.createDataFrame([(1, rude()), (2, speak("aa", 60)), (3, None), (4, "")], "doc_id long, text string")
    scores = [r.toxicity for r in toxicity.score_toxicity(rows, scorer).orderBy("doc_id").collect()]
    assert scores[0] >= toxicity.TOXIC > scores[1] and all(0 <= x <= 1 for x in scores)


def test_toxicity_in_two_languages():
    """Two made-up languages, each with its own beginning of insults; the rarer language counts too."""
    rng = random.Random(8)
    sounds = {"a": [c + v + e for c in "klmtb" for v in "aou" for e in ("r", "sh")], "b": [c + v + e for c in "vsdjp" for v in "öéi" for e in ("", "l")]}
    insults = {"a": "tashkolor", "b": "jöpilvé"}

    def text(language, toxic):
        words = ["".join(rng.choices(sounds[language], k=rng.randint(1, 3))) for _ in range(rng.randint(60, 200))]
        for i in range(0, len(words) if toxic else 0, 20):
            words[i] = insults[language] + rng.choice(sounds[language]) + rng.choice(["", "!", "..."])
        return " ".join(words)

    def rows(n):
        return [(language, text(language, i % 4 == 0), int(i % 4 == 0)) for i in range(n) for language in ("aab" if i % 8 < 4 else "ab")]

    model = toxicity.train([(t, label) for _, t, label in rows(240)])
    held_out = rows(120)
    predicted = model.scores(model.features([toxicity._prepared(t) for _, t, _ in held_out])) >= toxicity.TOXIC
    for language in "ab":
        found = [p for p, (x, _, label) in zip(predicted, held_out) if x == language and label]
        wrong = [p for p, (x, _, label) in zip(predicted, held_out) if x == language and not label]
        assert np.mean(found) >= 0.8 and np.mean(wrong) <= 0.05


def test_few_words_are_remembered_while_encoding():
    texts = {char: (i, -1.0 - i) for i, char in enumerate("▁0123456789")} | {"▁1": (11, -1.5), "23": (12, -2.0)}
    pieces = sentencepieces.Pieces(texts, [], 13, 14)
    text = " ".join(str(i) for i in range(250_000)) + " 123 249999"
    ids = pieces.encode(text)
    assert len(pieces.encoded) + len(getattr(pieces.encoded, "older", ())) <= 200_000
    assert pieces.decode(ids) == text
    assert ids.tolist()[-9:] == sentencepieces.Pieces(texts, [], 13, 14).encode("123 249999").tolist()[-9:]


def test_marked_rows_are_found_without_shuffling_them(spark):
    numbers = [0, 1, 7, 8, 32767, 32768, 32775, (5 << 33) + 9, (1 << 62) + 3]
    rows = spark.createDataFrame([(n, "wide") for n in numbers] * 2 + [(None, "none")], "n long, text string")
    marked = spark.createDataFrame([(n,) for n in (0, 7, 7, 32768, (5 << 33) + 9, (1 << 62) + 3, 12)], "id long")
    marks = components.marks_of(marked)
    found = components.rows_marked(rows, rows["n"], marks)
    others = components.rows_marked(rows, rows["n"], marks, marked=False)
    assert sorted(str(r.n) for r in others.collect()) == sorted(["1", "8", "32767", "32775"] * 2 + ["None"])
    assert sorted(r.n for r in found.collect()) == sorted([0, 7, 32768, (5 << 33) + 9, (1 << 62) + 3] * 2)
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_texts_without_passages_are_not_shuffled(spark, tmp_path):
    # Made-up documents, stored so that their size is known.
    rng = random.Random(4)
    shared = "\n".join(_words(rng, 8) for _ in range(4))
    rows = [(i, f"{_words(rng, 9)}\n{shared if i in (3, 5) else _words(rng, 20)}", i % 2) for i in range(20)]
    spark.createDataFrame(rows, "doc_id long, text string, kind int").write.parquet(str(tmp_path / "docs"))
    cleaned = line_dedup.remove_repeated_passages(spark.read.parquet(str(tmp_path / "docs")))
    expected = {i: (text.split("\n")[0] if i == 5 else text, kind, 4 if i == 5 else 0) for i, text, kind in rows}
    assert {r.doc_id: (r.text, r.kind, r.lines_removed) for r in cleaned.collect()} == expected
    plan = cleaned._jdf.queryExecution().optimizedPlan().toString()
    assert "marks_part" in plan and ", text, text#" not in plan
