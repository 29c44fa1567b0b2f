"""Mixing by weight, with made-up sources."""

import pytest
from pyspark.sql import functions as F

from linecodex.llm import mixing


def share_out(sizes):
    """Targets by resharing the excess step by step."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), {}
    while True:
        left = [s for s in names if s not in full]
        rest, weights = total - sum(full.values()), sum(weight[s] for s in left)
        over = [s for s in left if rest * weight[s] / weights > 3 * sizes[s]]
        if not over:
            return full | {s: rest * weight[s] / weights for s in left}
        full |= {s: 3 * sizes[s] for s in over}


@pytest.fixture(scope="module")
def docs(documents):
    rows = [(i, "w " * (i % 17), "en", ("a", "b", "c", "d", None)[min(i % 40, 4)]) for i in range(400)]
    return documents([*rows, (1000, None, "en", "e"), (7, "again and again", "en", "b"), (7, "again and again", "en", "b")])


def test_every_source_takes_its_target(docs):
    mixed = mixing.mix(mixing.with_places(docs))
    per_source = {r["source"]: r for r in mixed.groupBy("source").agg(F.sum("size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()}
    expected = share_out({s: r["size"] for s, r in per_source.items() if r["size"]})
    for source, r in per_source.items():
        assert r["target"] == pytest.approx(expected.get(source, 0))
        assert abs(r["taken"] - r["target"]) <= 0.5
    assert mixed.count() == docs.count()
    assert mixed.where("taken > 3 * size").count() == 0
    again = mixing.mix(mixing.with_places(docs.repartition(7)))
    assert sorted(map(str, again.select("doc_id", "taken").collect())) == sorted(map(str, mixed.select("doc_id", "taken").collect()))


def test_texts_of_the_mix_hold_the_words_taken(docs):
    mixed = mixing.mix(mixing.with_places(docs))
    texts = mixing.mixed_texts(mixed)
    words = texts.select(F.sum(mixing.word_count(F.col("text"))), F.sum("words")).first()
    assert words[0] == words[1] == mixed.agg(F.sum("taken")).first()[0]


def test_empty_table(documents):
    assert mixing.mix(mixing.with_places(documents([]))).count() == 0
