"""Filtering operators hand on all other columns as they are, whatever their names and types."""

from pyspark.sql import functions as F

from linecodex.llm import decontamination, repeats, simhash, toxicity

PASSAGE = " ".join(f"word{i}" for i in range(30))
LONGER = " ".join(f"other{i}" for i in range(60)) + " " + PASSAGE


def test_columns_stay_exact(spark, documents):
    docs = documents([(2**60 + 1, PASSAGE), (None, "no id"), (3, None), (4, LONGER), (5, "")])
    big = F.when(F.col("doc_id") > 3, F.lit(2**60 + 1))
    nested = F.array(F.struct(F.lit(1).alias("x")))
    clashing = [F.lit(7).alias(c) for c in ("starts", "sizes", "score", "item_id", "bits", "_words")]
    docs = docs.select(*clashing, "*", big.alias("big"), nested.alias("odd name"), F.lit(None).cast("timestamp").alias("at"))
    insult = spark.createDataFrame([(i, "vile" if i % 2 else "fine", i % 2) for i in range(200)], "doc_id long, text string, toxic int")
    items = spark.createDataFrame([(1, "a b c d e f g"), (2, None)], "item_id long, text string")
    for kept, ids in (
        (toxicity.without_toxic(docs, toxicity.fit_toxicity(insult)), {2**60 + 1, None, 3, 4, 5}),
        (repeats.without_repeats(docs), {None, 3, 4, 5}),  # all of the first is in a smaller doc_id
        (decontamination.without_items(docs, items), {2**60 + 1, None, 3, 4, 5}),
        (simhash.keep_one_of_each(docs), {2**60 + 1, None, 3, 4}),
    ):
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert {r.doc_id for r in rows} == ids
        assert {r.big for r in rows} == {2**60 + 1, None}


def test_items_cut_short_are_found(documents):
    """Every window within the least similarity is found, also those that lack the item's end."""
    words = lambda seed: [f"w{seed}x{i}" for i in range(50)]
    docs = documents([(s, " ".join([f"before{i}" for i in range(60)] + words(s)[:46] + [f"after{i}" for i in range(60)])) for s in range(150)])
    items = docs.sparkSession.createDataFrame([(s, " ".join(words(s))) for s in range(150)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, items).collect()}
    assert found == {(s, s) for s in range(150)}
