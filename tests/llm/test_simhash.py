"""Near duplicates against all pairs. All texts are made up."""

import random

import numpy as np

from linecodex.llm import components, simhash


def test_groups_equal_those_of_all_pairs(spark):
    r = random.Random(2)
    centres = [r.getrandbits(64) for _ in range(6)]
    bits = {0}
    for c in centres:
        for _ in range(25):
            near = c
            for _ in range(r.randint(0, 4)):
                near ^= 1 << r.randrange(64)
            bits.add(near)
    bits = sorted(bits)
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    links = simhash.near_links(spark.createDataFrame(list(enumerate(signed)), "id long, bits long"))
    found = {x.node: x.component for x in components.connected_components(links, "a", "b").collect()}
    group = list(range(len(bits)))
    for _ in bits:
        for i, a in enumerate(bits):
            for j, b in enumerate(bits):
                if (a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    assert [found.get(i, i) for i in range(len(bits))] == group


def test_defined_cases(documents):
    text = "one two three four five six seven"
    rows = [(5, text), (3, text.upper()), (9, None), (8, " \t"), (7, "lone"), (7, "lone")]
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(documents(rows)).collect()}
    assert got == {(5, 3), (3, 3), (9, 8), (8, 8), (7, 7)}
    assert simhash.near_duplicates(documents([])).count() == 0
    assert sorted(r.doc_id for r in simhash.keep_one_of_each(documents(rows)).collect()) == [3, 7, 7, 8]


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links, "a", "b").collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_fingerprint_counts_each_bit():
    words = "a b c d e".split()
    import xxhash

    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(3)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert np.int64(simhash.simhash("A b C d E")) == np.uint64(expected).astype(np.int64)
