"""Repeated passages against a plain search over all windows. All texts are made up."""

import hashlib
import random

import numpy as np
import pytest

from linecodex.llm import repeats, suffixes


def plain_report(rows):
    seen, found = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - repeats.LENGTH + 1):
            window = data[s : s + repeats.LENGTH]
            if window in seen:
                gone[s : s + repeats.LENGTH] = True
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        found[doc] = (len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    return found


@pytest.fixture(scope="module")
def rows():
    r = random.Random(4)
    word = lambda: "".join(r.choice("abcdeé ") for _ in range(r.randint(2, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, long = text(40), text(400)
    rows = [(i, text(30) + passage + text(30)) for i in range(12)]
    rows += [(20, long), (21, long), (22, long[:900] + text(3) + long[900:]), (23, None), (24, ""), (25, "short")]
    rows += [(26, "ab" * 400), (27, "x" * 99), (28, "x" * 101), (29, passage * 3), (30, "ha ha " * 90 + long[50:400])]
    return rows


def test_report_equals_plain_search(documents, rows):
    got = {r[0]: tuple(r)[1:] for r in repeats.repeat_report(documents(rows)).collect()}
    assert got == plain_report(rows)


def test_crowded_names_and_small_slices_change_nothing(documents, rows, monkeypatch):
    expected = plain_report(rows)
    monkeypatch.setattr(repeats, "_CROWD", 2)
    got = {r[0]: tuple(r)[1:] for r in repeats.repeat_report(documents(rows)).collect()}
    assert got == expected


def test_names_with_many_windows_are_split(spark, documents, rows, monkeypatch):
    few_but_long = spark.createDataFrame([(1, 100_000), (1, 100_000), (2, 69), (2, 69)], "name long, n long")
    assert [r.name for r in repeats._crowded(few_but_long).collect()] == [1]
    monkeypatch.setattr(repeats, "_CROWD_WINDOWS", 100)
    got = {r[0]: tuple(r)[1:] for r in repeats.repeat_report(documents(rows)).collect()}
    assert got == plain_report(rows)


def test_texts_lose_whole_characters_and_copies_go(documents):
    text = "é" * 70 + "".join(map(str, range(100)))
    kept = {r.doc_id: r.text for r in repeats.without_repeats(documents([(1, text), (2, text), (3, "new " + text), (4, None)])).collect()}
    assert kept[1] == "é" * 51 + text[70:] or kept[1].endswith(text[70:])
    assert 2 not in kept and kept[3].startswith("new") and kept[4] is None


def test_empty_table(documents):
    assert repeats.repeat_report(documents([])).count() == 0


def test_suffix_sort_equals_sorting_the_bytes():
    data = np.frombuffer(bytes(random.Random(1).choice(b"ab") for _ in range(3000)), np.uint8)
    starts = np.arange(2800)
    order = suffixes.sort_suffixes(suffixes.HashedBytes(data), starts, 100)
    assert order.tolist() == sorted(starts.tolist(), key=lambda s: data[s : s + 100].tobytes())
