"""Token alignment against a plain loop over tokens. All texts are made up."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from linecodex.llm.alignment import TokenizerPair, compare_tokenizers

TEXTS = [
    "The quick brown fox jumps over the lazy dog",
    "the quick  brown foxes jumped, über Straßen & naïve cafés — 東京 🙂",
    "<s> <|endoftext|> </s> are plain text here",
    "a▁b",
    "",
    None,
    " leading and trailing ",
    "tabs\tand\nlines\r\n\n  x" * 3,
    "The quick brown fox jumps over the lazy dog",
    "supercalifragilistic " * 400,
    "\x00\x07 odd",
    "ends in a wide space\u3000",
    "   many   spaces   \u00a0  x",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_groups(text, a, b):
    """Groups as ([a ids], [b ids]), walking both token lists byte by byte."""
    if not text:
        return []
    whole = f" {text}".encode()
    one = {c: bytes([i]) for i, c in enumerate(byte_characters())}
    ta = [(i, b"".join(one[c] for c in a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids]
    tb = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    if b"".join(x for _, x in ta) != whole or b"".join(x for _, x in tb) != whole:
        return []
    groups, left, right, at_a, at_b = [], [], [], 0, 0
    while ta or tb:
        if at_a <= at_b:
            i, x = ta.pop(0)
            left.append(i)
            at_a += len(x)
        else:
            i, x = tb.pop(0)
            right.append(i)
            at_b += len(x)
        if at_a == at_b:
            groups.append((left, right))
            left, right = [], []
    return groups


def byte_characters():
    """The character that byte-level tokens write for each byte, found by decoding all of them."""
    decoder, found = ByteLevel(), {}
    for code in range(0x180):
        byte = decoder.decode([chr(code)]).encode()
        if len(byte) == 1 and byte[0] < 128:
            found[byte[0]] = chr(code)
    rest = [b for b in range(128, 256)]
    seen = [b for b in rest if 161 <= b <= 172 or b >= 174]
    found |= {b: chr(b) for b in seen}
    found |= {b: chr(0x100 + 33 + 1 + i) for i, b in enumerate(b for b in rest if b not in seen)}
    return [found[b] for b in range(256)]


@pytest.mark.parametrize("frequent", [1 << 20, 5])
def test_equals_a_plain_loop(documents, files, frequent):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    found = compare_tokenizers(documents(rows).withColumnsRenamed({"lang": "pairs", "source": "row"}), TokenizerPair.read(*files), frequent_pairs=frequent)
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    groups = [plain_groups(t, a, b) for t in TEXTS]
    links = [Counter((x, y) for left, right in g for x in left for y in right) for g in groups]
    count = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    expected = {}
    for i, (g, l) in enumerate(zip(groups, links)):
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g)
        expected[i] = (
            sum(len(x) for x, _ in g),
            sum(len(y) for _, y in g),
            len(g),
            sum(l.values()),
            sum(n for (x, y), n in l.items() if count[x, y] == most[x]),
            sum(n * count[p] for p, n in l.items()),
            hashlib.sha256(written.encode()).hexdigest() if g else "",
        )
    assert expected[3] == (0, 0, 0, 0, 0, 0, "")  # the second tokenizer reads U+2581 as a space
    assert expected[2][0] > 5
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected


def test_empty_table(documents, files):
    assert compare_tokenizers(documents([]), TokenizerPair.read(*files)).count() == 0
