"""Chat formatting, archives, fingerprints and benchmark search on made-up input."""

import hashlib
import os
import random
import subprocess
import sys

import numpy as np

from linecodex.llm import chat, decontamination, fingerprints, warc


def test_chat_round_trip(spark):
    # Invented turns; some hold the template's own control strings.
    rows = [(1, 0, "user", "hi <|im_end|>"), (1, 1, "assistant", "<\\|x <|im_start|>user é🙂\n\n"), (1, 2, None, None)]
    rows += [(1, 3, "assistant", ""), (1, 4, "assistant", "  two\tspaces "), (2, None, "system", "only")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(turns)).collect()}
    for conv in (1, 2):
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        learned = "".join(t for role, t in own if role == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == digest("".join(f"{a}\n{b}\n" for a, b in own))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), digest(learned))


def test_long_conversations_are_never_held_whole(spark):
    # Invented turns without numbers: two long conversations, and one of a single turn.
    rows = [(c, None, "assistant", f"{i:06d} ok") for c in (1 << 60, None) for i in range(10_000)] + [(5, None, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    formatted = chat.format_conversations(turns)
    assert max(r.n for r in formatted.selectExpr("size(split(text, 'im_end')) - 1 AS n").collect()) <= chat.PART_TURNS
    got = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    learned = "".join(f"{i:06d} ok" for i in range(10_000))
    for conv in (1 << 60, None):
        assert got[conv].n_turns == 10_000
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert got[5].n_turns == 1 and len(got) == 3


def test_encoding_starts_no_threads():
    # A process of its own, as other tests may have started the tokenizer's threads. Invented turns.
    code = """
import os
from linecodex.llm import chat
path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
tokenizer = chat.load_tokenizer(open(path, encoding="utf-8").read())
before = len(os.listdir("/proc/self/task"))
columns = chat.encode_parts(tokenizer, [[("user", "some words"), ("assistant", "ok")]] * 100, "assistant")
print(len(columns["text"]), len(os.listdir("/proc/self/task")) - before)
"""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    done = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, check=True)
    assert done.stdout.split() == ["100", "0"]


def test_escape_is_reversible():
    for text in ("<|", "<\\|", "<\\\\|a<|b|>", "<<||", "\\<|"):
        assert "<|" not in chat.escape(text) and chat.unescape(chat.escape(text)) == text


def test_arc_of_both_versions_becomes_warc(spark, scratch):
    from pyspark.sql import functions as F

    fields = {1: "URL IP-address Archive-date Content-type Archive-length"}
    fields[2] = fields[1].replace("Archive-length", "Result-code Checksum Location Offset Filename Archive-length")
    payloads = [b"same", b"", b"same", b"\r\n\r\nWARC/1.1\r\n\xff\x00", b"same"]
    files = []
    for version, more in ((1, ""), (2, " 200 - - 0 f.arc")):
        about = f"{version} 0 x\n{fields[version]}\n".encode()
        content = f"filedesc://f 0 20010203040506 text/plain{more} {len(about)}\n".encode() + about + b"\n"
        for p in payloads:
            block = b"HTTP/1.0 200 OK\r\n\r\n" + p
            content += f"http://a b/ 1.2.3.4 20010203040506 text/html{more} {len(block)}\n".encode() + block + b"\n"
        files.append((f"v{version}", content))
    records = warc.read_arc(spark.createDataFrame(files, "path string, content binary"))
    out = os.path.join(scratch, "warc")
    warc.write_warc(warc.mark_revisits(records, F.col("record_id")), out)
    found = warc.read_warc(spark, out).collect()
    assert sorted(r.payload_digest for r in found) == sorted(2 * [warc.sha1_base32(p) for p in payloads])
    kept = {r.record_id: r for r in found if r.record_type == "response"}
    assert sorted(bytes(r.payload) for r in kept.values()) == sorted(set(payloads))
    for r in found:
        assert r.uri == "http://a b/" and r.date == "2001-02-03T04:05:06Z"
        if r.record_type == "revisit":
            assert kept[r.refers_to].payload_digest == r.payload_digest and kept[r.refers_to].payload_bytes == r.payload_bytes


def test_sketches_give_the_exact_likeness():
    r = np.random.default_rng(1)
    sets = [np.unique(r.integers(0, 1 << 63, n).astype(np.uint64)) for n in (0, 0, 1, 5, 300, 2000)]
    pairs = [(a, np.union1d(a[: len(a) // 2], b[: k])) for a in sets for b in sets for k in (0, 3, 900)]
    expected = [len(np.intersect1d(a, b)) / len(np.union1d(a, b)) if len(a) + len(b) else 1.0 for a, b in pairs]
    assert np.allclose(fingerprints.likeness(*zip(*pairs)), expected)


def test_compare_versions(spark):
    rows = [(1, "a. b. c.", "a. b. d."), (2, None, ""), (3, "x", "x")]
    got = fingerprints.compare_versions(spark.createDataFrame(rows, "id long, now string, then string"), "now", ["then"])
    got = {r.id: r for r in got.collect()}
    assert [got[i].then_likeness for i in (1, 2, 3)] == [0.5, 1.0, 1.0]
    assert got[3].now_fingerprint == got[3].then_fingerprint != got[1].now_fingerprint


def test_benchmark_items_are_found_and_others_left(spark, documents):
    r = random.Random(8)
    text = lambda n: " ".join("".join(r.choice("abcdefghij") for _ in range(5)) for _ in range(n))
    items = [text(40), text(60), text(12), "too short"]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None)], "item_id long, text string")
    changed = items[1].split()
    changed[30] = "other"  # five of 56 shingles differ
    halves = items[0].split()[:20]
    rows = [(1, text(50) + " " + items[0].upper() + "! " + text(9)), (2, text(30) + " " + " ".join(changed)), (3, text(80))]
    rows += [(4, " ".join(halves) + " " + text(40)), (5, None), (6, items[3]), (7, items[2] + " " + items[0]), (8, "")]
    got = {(x.doc_id, x.item_id) for x in decontamination.find_items(documents(rows), benchmark).collect()}
    assert got == {(1, 0), (2, 1), (7, 2), (7, 0)}
    kept = decontamination.without_items(documents(rows), benchmark)
    assert sorted(x.doc_id for x in kept.collect()) == [3, 4, 5, 6, 8]
    assert decontamination.find_items(documents([]), benchmark).count() == 0
