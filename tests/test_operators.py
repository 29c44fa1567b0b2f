"""The table operators on small hand-made tables, including odd rows and hot keys."""

import pytest
from pyspark.sql import functions as F

from lines import base_line, with_fields
from sql_compare import normalized
from linecodex.operators.dedup import one_row_per_key
from linecodex.operators.joins import lookup_join
from linecodex.operators.packed_labels import PackedLabels
from linecodex.operators.sampling import bernoulli_by_key, first_distinct, hash_sample
from linecodex.operators.tabulate import frequency, top_k, top_k_per_group, with_share
from linecodex.plans.tabulations import responders


# All rows below are made up for the tests.


@pytest.fixture
def facts(spark):
    rows = [(1, 10), (2, 10), (3, None), (4, 20), (5, 99), (6, 10), (7, None)]
    return spark.createDataFrame(rows, "id long, file_id long")


@pytest.fixture
def files(spark):
    return spark.createDataFrame([(10, 2017, 1), (20, 2018, 12), (30, 2016, 5)], "file_id long, y int, m int")


@pytest.mark.parametrize("limit", [0, 1000])
def test_lookup_join_same_rows_by_broadcast_or_shuffle(facts, files, limit):
    left = lookup_join(facts, files, "file_id", ("y", "m"), broadcast_max_bytes=limit)
    got = normalized(left.select("id", "file_id", "y", "m").collect())
    expected = normalized(
        [(1, 10, 2017, 1), (2, 10, 2017, 1), (3, None, None, None), (4, 20, 2018, 12),
         (5, 99, None, None), (6, 10, 2017, 1), (7, None, None, None)]
    )
    assert got == expected
    inner = lookup_join(facts, files, "file_id", ("y",), how="inner", broadcast_max_bytes=limit)
    assert sorted(r["id"] for r in inner.collect()) == [1, 2, 4, 6]


def test_lookup_join_broadcasts_only_below_the_bound(facts, files):
    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in plan(lookup_join(facts, files, "file_id", ("y",), broadcast_max_bytes=1000))
    shuffled = lookup_join(facts, files, "file_id", ("y",), broadcast_max_bytes=0)
    shuffled.collect()
    assert "SortMergeJoin" in plan(shuffled) or "ShuffledHashJoin" in plan(shuffled)


def test_counts_with_a_line_replayed_into_a_third_of_rows(spark):
    hot = [(0, base_line())] * 2000
    rest = [(i, with_fields((39, f"{i % 16 + 1:2d}"))) for i in range(1, 4001)]
    lines = spark.createDataFrame(hot + rest, "line_id long, line string").repartition(8)
    counts = {r[0]: r[1] for r in frequency(responders(lines, ["family_income_range"]), ["family_income_range"]).collect()}
    assert sum(counts.values()) == 4001
    assert counts["30,000 TO 34,999"] == 250 + 1
    assert one_row_per_key(lines).count() == 4001


def test_top_k_breaks_ties_by_keys(spark):
    t = spark.createDataFrame(
        [("b", "x", 5), ("a", "y", 5), ("a", "x", 5), ("c", "z", 7), ("d", "z", 1)], "g string, r string, n long"
    )
    assert [tuple(r) for r in top_k(t, "n", ["g", "r"], 3).collect()] == [("c", "z", 7), ("a", "x", 5), ("a", "y", 5)]
    ranked = top_k_per_group(t, ["g"], "n", ["r"], 1).orderBy("g").collect()
    assert [(r["g"], r["r"]) for r in ranked] == [("a", "x"), ("b", "x"), ("c", "z"), ("d", "z")]
    shares = {(r["g"], r["r"]): r["share"] for r in with_share(t, ["g"], "n").collect()}
    assert shares[("a", "x")] == 0.5 and shares[("c", "z")] == 1.0


def test_first_distinct_looks_past_copies(spark):
    hot = [(0, "same")] * 500
    rest = [(i, f"line {i}") for i in range(1, 150)]
    rows = spark.createDataFrame(hot + rest, "line_id long, line string").coalesce(1)
    picked = first_distinct(rows, 100)
    assert picked.count() == 100 and picked.distinct().count() == 100
    few = first_distinct(spark.createDataFrame([(1, "a"), (1, "a")], "line_id long, line string"), 100)
    assert few.count() == 1


def test_hash_sample_is_deterministic_and_keeps_copies_together(spark):
    rows = spark.createDataFrame([(i % 5000, f"t{i % 5000}") for i in range(10000)], "line_id long, line string")
    a = hash_sample(rows, "line_id", 0.1, seed=5)
    b = hash_sample(rows.repartition(7), "line_id", 0.1, seed=5)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == a.select("line_id").distinct().count()
    assert 350 < a.count() < 650
    marked = rows.withColumn("keep", bernoulli_by_key(F.col("line_id"), 0.1, 5))
    assert marked.groupBy("line_id").agg(F.countDistinct("keep").alias("k")).where("k > 1").count() == 0


def test_counts_do_not_depend_on_partitioning(spark, tiny):
    lines = spark.read.parquet(f"{tiny}/survey_lines.parquet")
    one = frequency(responders(lines.coalesce(1), ["race"]), ["race"]).collect()
    many = frequency(responders(lines.repartition(13), ["race"]), ["race"]).collect()
    assert normalized(one) == normalized(many)
    assert sum(r[1] for r in one) == responders(lines, ["race"]).select("line_id").distinct().count()


def test_repeated_texts_with_a_hot_text_against_brute_force(spark, scratch):
    import collections
    import os

    from linecodex.plans.quality import repeated_line_texts

    rows = [(i, "") for i in range(300)]  # one text under a third of all line ids
    rows += [(1000 + i, f"text {i % 250}") for i in range(600)]
    rows += [(5000, "only once"), (5000, "only once"), (6000, "a\\r"), (6001, "a\\r"), (6002, "a")]
    path = os.path.join(scratch, "t")
    spark.createDataFrame(rows, "line_id long, line string").write.parquet(os.path.join(path, "survey_lines.parquet"))
    ids = collections.defaultdict(set)
    for line_id, line in rows:
        ids[line].add(line_id)
    expected = {line: len(v) for line, v in ids.items() if len(v) >= 2}
    got = {r["line"]: r["line_ids"] for r in repeated_line_texts(spark, path).collect()}
    assert got == expected


def test_materialized_tables_keep_their_rows_and_join_alike(spark):
    from linecodex.operators.joins import small_side
    from linecodex.session import materialize

    table = spark.range(0, 1000).selectExpr("id % 97 AS k", "id").groupBy("k").count()
    stored = materialize(table)
    assert sorted(stored.collect()) == sorted(table.collect())
    facts = spark.range(0, 300).selectExpr("id % 120 AS k", "id")
    for bound in (0, 10_000):
        joined = facts.join(small_side(table, broadcast_max_bytes=bound), "k", "left_semi")
        assert joined.count() == facts.where("k < 97").count()


def test_packed_labels_come_back(spark):
    """Grouping moves one number for several labels; a smaller number is a smaller label."""
    packed = PackedLabels(["geo_div", "race"])
    pairs = [(a, b) for a in packed.labels["geo_div"] for b in packed.labels["race"]]
    number = F.col("packed")
    back = [packed.label(packed.place(number, f), f).alias(f) for f in packed.labels]
    rows = spark.createDataFrame(pairs, "geo_div string, race string").select(packed.pack().alias("packed")).select("packed", *back)
    assert [tuple(r)[1:] for r in sorted(rows.collect())] == sorted(pairs)
