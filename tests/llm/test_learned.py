"""Learned operators on made-up texts: held-out accuracy and defined cases."""

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from linecodex.llm import language, language_model, toxicity

SYLLABLES = {"xx": ["ka", "lo", "mi", "tu"], "yy": ["sch", "ung", "ber", "ein"]}


def sentence(r, lang, n=30):
    return " ".join("".join(r.choice(SYLLABLES[lang]) for _ in range(r.randint(1, 3))) for _ in range(n))


def test_language_of_held_out_texts(documents):
    r = random.Random(1)
    rows = [(i, sentence(r, lang := ("xx", "yy")[i % 2]), lang) for i in range(160)]
    net = language.fit_languages(documents(rows[:120]))
    odd = [(900, None, None), (901, "12 34 !", None), (902, "", None), (904, "² ½ ①", None), (903, "ka " * 5000, None)]
    got = {x.doc_id: (x.lang_pred, x.score) for x in language.predict_languages(documents(rows[120:] + odd), net).collect()}
    assert sum(got[i][0] == lang for i, _, lang in rows[120:]) >= 38
    assert got[900] == got[901] == got[902] == got[904] == ("und", 0.0) and got[903][0] == "xx"
    nothing = language.fit_languages(documents([(1, "abc", None)]))
    assert language.predict_languages(documents([(1, "abc")]), nothing).first().lang_pred == "und"


def test_toxicity_of_held_out_texts(documents):
    r = random.Random(3)
    bad = ["grumblefax", "snorkwit", "blatherskull"]  # invented insults
    rows = []
    for i in range(400):
        toxic = int(i % 4 == 0)
        rows.append((i, sentence(r, "xx") + (" " + r.choice(bad) + r.choice(["", "s", "!"]) if toxic else ""), toxic))
    spark = documents([]).sparkSession
    labelled = spark.createDataFrame([*rows, (999, "no mark", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled.where("doc_id < 300"))
    scored = toxicity.score_toxicity(labelled.where("doc_id >= 300"), model)
    assert scored.where(F.col("toxic") != (F.col("score") >= 0.3).cast("int")).count() <= 3
    kept = toxicity.without_toxic(documents([(1, None), (2, ""), (3, "you snorkwit")]), model)
    assert [x.doc_id for x in kept.orderBy("doc_id").collect()] == [1, 2]
    assert toxicity.fit_toxicity(labelled.where("toxic = 0")).terms == []


def test_marks_are_bounded_before_they_meet_the_texts(documents):
    spark = documents([]).sparkSession
    marks = spark.createDataFrame([(i, (0, 1, None, 7)[i % 4], "x") for i in range(2000)], "doc_id long, toxic int, text string")
    texts = documents([(i, f"text {i}") for i in range(2000)])
    assert toxicity.marked_texts(texts, marks).count() == 1000
    some = toxicity.marked_texts(texts, marks, max_marked=200).collect()
    assert 140 < len(some) < 260 and all(r.toxic == r.doc_id % 4 and r.text == f"text {r.doc_id}" for r in some)


def test_lexicon_covers_texts_outside_the_sample(documents):
    r = random.Random(4)
    bad = [f"{a}{b}" for a in ("grumble", "snork", "blather") for b in ("fax", "wit", "skull")]  # invented insults
    rows = [(i, sentence(r, "xx") + (" " + bad[i // 4 % 9] if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(720)]
    labelled = documents([]).sparkSession.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert set(bad) <= set(toxicity.fit_toxicity(labelled, max_texts=72).terms)


def test_language_model_counts_and_beats_single_words(documents, monkeypatch):
    monkeypatch.setattr(language_model, "CACHED", 40)  # so that most words are looked up by a join
    r = random.Random(5)
    rows = [(i, sentence(r, ("xx", "yy")[i % 2], 40)) for i in range(300)] + [(900, None), (901, "Ka kA unseenword")]
    docs = documents(rows)
    model = language_model.fit_language_model(docs.where("doc_id < 250"))
    got = {x.doc_id: x for x in language_model.score_texts(docs, model, F.col("doc_id") >= 250).collect()}
    counts, n = {}, 0
    for i, text in rows:
        for w in [*(text or "").lower().split(), "\n"] if i < 250 else []:
            counts[w] = counts.get(w, 0) + 1
            n += 1
    for i, text in rows:
        tokens = [*(text or "").lower().split(), "\n"]
        base = sum(math.log10((counts.get(w, 0) + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in tokens)
        x = got[i]
        assert (x.n_tokens, x.n_known, x.train_tokens) == (len(tokens), sum(w in counts for w in tokens), n)
        assert abs(x.base_score - base) < 1e-6
    held = [x for i, x in got.items() if 250 <= i < 900]
    assert sum(x.score for x in held) > sum(x.base_score for x in held)


def test_rare_words_are_scored_by_the_word_before_them(documents):
    # Made-up words with equal endings, each seen four times and always behind the same word.
    common = " ".join(f"common{i}" for i in range(1000))
    rows = [(i, common) for i in range(5)] + [(10 + i, f"left{i % 50}xx right{i % 50}xx") for i in range(200)]
    model = language_model.fit_language_model(documents(rows))
    asked = documents([(1, "left7xx right7xx"), (2, "left7xx right8xx")])
    got = {x.doc_id: x.score for x in language_model.score_texts(asked, model, F.lit(True)).collect()}
    assert got[1] > got[2] + 1


def test_probabilities_add_up_to_one(documents, monkeypatch):
    monkeypatch.setattr(language_model, "_PIECE", 8)  # so that restaurants are split
    r = random.Random(6)
    model = language_model.fit_language_model(documents([(i, sentence(r, "xx", 40)) for i in range(100)]))
    words = {x.word: x for x in model.vocabulary.collect()}
    assert abs(sum(x.parent for x in words.values()) + model.new_word - 1) < 1e-9
    own = dict.fromkeys(words, 0.0)
    for x in model.pairs.collect():
        own[x.before] += x.own
    for word, x in words.items():
        assert abs(own[word] / (language_model.STRENGTH + x.n) + x.rest - 1) < 1e-9


def test_tables_match_seating_one_customer_at_a_time():
    for customers, weight in ((2, 0.5), (12, 3.0), (300, 0.1), (300, 20.0)):
        chance = np.zeros(customers + 2)  # of each number of tables, exactly
        chance[1], tables = 1.0, np.arange(customers + 2)
        for seated in range(1, customers):
            opens = weight / (weight + np.maximum(seated - language_model.DISCOUNT * tables, 0))
            chance = chance * (1 - opens) + np.roll(chance * opens, 1)
        got = language_model.seat(np.full(20000, customers), np.full(20000, weight), np.random.default_rng(7))
        assert abs(got.mean() / (chance @ tables) - 1) < 0.05


def test_cutting_texts_into_words_takes_little_memory():
    texts = [f"word{i} " * 200 for i in range(2000)]
    tracemalloc.start()
    try:
        assert sum(len(words) for _, _, words in language_model.tokens_of(texts)) == 2000 * 201
        assert tracemalloc.get_traced_memory()[1] < 32 << 20
    finally:
        tracemalloc.stop()


def test_counting_words_holds_few_texts_at_once():
    texts = pa.RecordBatch.from_pydict({"text": ["word" * 500 + " end"] * 50000})
    tracemalloc.start()
    try:
        counted = list(language_model._count_words(iter([texts])))
        assert sum(c["n"].sum() for c in counted) == 150000
        assert tracemalloc.get_traced_memory()[1] < 32 << 20
    finally:
        tracemalloc.stop()


def test_hashes_are_found_among_others_with_the_same_leading_bits():
    random = np.random.default_rng(8)
    keys = np.unique(np.concatenate((np.arange(1, 400, 2), random.integers(0, 1 << 64, 500, np.uint64))).astype(np.uint64))
    keys = np.append(keys[keys < ~np.uint64(0)], ~np.uint64(0))
    wanted = np.concatenate((keys[::3], np.arange(0, 402, 2, np.uint64), keys[-1:]))
    at = {int(k): i for i, k in enumerate(keys)}
    assert language_model.HashIndex(keys).places(wanted).tolist() == [at.get(int(w), -1) for w in wanted]
    assert (language_model.HashIndex(keys[:0]).places(wanted) == -1).all()
