"""Identify the language of texts with a small convolutional network over bytes.

A text is cut into windows of ``WINDOW`` bytes. Filters of several widths slide over each
window; the largest response of each filter within the window feeds a softmax over the
languages. A text gets the language with the highest probability averaged over all of its
windows, weighted by their lengths.

The input of a filter is one byte per position, so a filter of width w is w tables of 256
weights, and sliding it means adding up w table look-ups. The network is trained here in
numpy, on windows of a bounded sample of labelled texts.

Defined cases: a NULL text and a text without any letter are ``und`` with score 0; a text
shorter than a window is padded; rows without a language are not learned from; if nothing
can be learned, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNDETERMINED = "und"
#: Labelled texts per language that are learned from, at most about so many, picked by a
#: hash of their ids, and windows taken from each.
TEXTS_PER_LANGUAGE = 600
WINDOWS_PER_TEXT = 3
#: Windows evaluated together; bounds the memory of a task.
_BATCH = 1024


def windows_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """All windows of a text, padded with zeros, and the number of bytes in each."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    n = -(-len(data) // WINDOW)
    padded = np.zeros(n * WINDOW, np.uint8)
    padded[: len(data)] = data
    sizes = np.full(n, WINDOW)
    sizes[-1] = len(data) - (n - 1) * WINDOW
    return padded.reshape(n, WINDOW), sizes


def has_letter(text: str) -> bool:
    """Whether any character is a letter; number signs such as ² and ½ are none."""
    return any(map(str.isalpha, text))


@dataclass
class ByteNetwork:
    languages: list[str]
    tables: list[np.ndarray]  # per width: (width, 256, FILTERS)
    weights: np.ndarray  # (filters of all widths, languages)
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Per width: what every filter gives at every place, (windows, places, FILTERS)."""
        found = []
        for table in self.tables:
            places = WINDOW - len(table) + 1
            total = table[0].take(windows[:, :places], axis=0)
            for k in range(1, len(table)):
                total += table[k].take(windows[:, k : k + places], axis=0)
            found.append(total)
        return found

    def classify(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.weights + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """The probability of each language for each window.

        Two neighbouring places are looked up at once, in tables over pairs of bytes.
        """
        pairs = [[_pair_table(t[k : k + 2]) for k in range(0, len(t), 2)] for t in self.tables]
        found = []
        for start in range(0, len(windows), 64):  # few enough to stay in the processor's cache
            single = windows[start : start + 64].astype(np.int64)
            double = single[:, :-1] * 256 + single[:, 1:]
            pooled = []
            for table, tables in zip(self.tables, pairs):
                places = WINDOW - len(table) + 1
                total = tables[0].take(double[:, :places], axis=0)
                for k, t in enumerate(tables[1:], 1):
                    at = double if len(t) > 256 else single
                    total += t.take(at[:, 2 * k : 2 * k + places], axis=0)
                pooled.append(_largest(total))
            found.append(np.concatenate(pooled, axis=1))
        return self.classify(np.concatenate(found))


def _pair_table(tables: np.ndarray) -> np.ndarray:
    """One table over both bytes of a pair, or the table itself if there is only one left."""
    if len(tables) == 1:
        return tables[0]
    return (tables[0][:, None] + tables[1][None]).reshape(1 << 16, -1)


def _largest(responses: np.ndarray) -> np.ndarray:
    """Maximum over axis 1, by halves, which numpy does faster than one reduction."""
    while (n := responses.shape[1]) > 1:
        half = (n + 1) // 2
        responses = np.maximum(responses[:, :half], responses[:, n - half :])
    return responses[:, 0]


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], *, epochs: int = 6, seed: int = 5) -> ByteNetwork:
    """Fit the network to labelled windows by Adam; every language weighs the same."""
    random = np.random.default_rng(seed)
    tables = [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    weights = random.normal(0, 0.3, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
    net = ByteNetwork(languages, tables, weights, np.zeros(len(languages), np.float32))
    learned = [*net.tables, net.weights, net.bias]
    means, squares = [np.zeros_like(p) for p in learned], [np.zeros_like(p) for p in learned]
    share = 1 / np.maximum(np.bincount(labels, minlength=len(languages)), 1)
    share *= len(labels) / max(1, np.count_nonzero(np.bincount(labels)))
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for chosen in np.array_split(order, max(1, len(order) // 64)):
            rows, x = np.arange(len(chosen)), windows[chosen]
            responses = net.responses(x)
            peaks = [r.argmax(axis=1) for r in responses]
            pooled = np.concatenate([np.take_along_axis(r, p[:, None], 1)[:, 0] for r, p in zip(responses, peaks)], axis=1)
            error = net.classify(pooled)
            error[rows, labels[chosen]] -= 1
            error *= (share[labels[chosen]] / len(chosen))[:, None]
            back = (error @ net.weights.T) * (pooled > 0)
            slopes = []
            for i, (table, peak) in enumerate(zip(net.tables, peaks)):
                slope = np.zeros_like(table)
                part = back[:, i * FILTERS : (i + 1) * FILTERS]
                for k in range(len(table)):  # only the place of the largest response learns
                    np.add.at(slope[k], (x[rows[:, None], peak + k], np.arange(FILTERS)), part)
                slopes.append(slope)
            slopes += [np.maximum(pooled, 0).T @ error, error.sum(axis=0)]
            step += 1
            for p, m, v, g in zip(learned, means, squares, slopes):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def fit_languages(labelled: DataFrame, *, texts_per_language: int = TEXTS_PER_LANGUAGE, seed: int = 5) -> ByteNetwork:
    """Train on a bounded sample of (doc_id, text, lang); rows without text or lang are skipped.

    Only windows reach the driver, so long texts do not weigh on it.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(counts)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, lang in zip(batch["doc_id"], batch["text"], batch["lang"]):
                if has_letter(text):
                    windows, _ = windows_of(text)
                    random = np.random.default_rng(int(doc_id if pd.notna(doc_id) else 0) % (1 << 32))
                    chosen = random.choice(len(windows), min(WINDOWS_PER_TEXT, len(windows)), replace=False)
                    rows += [(lang, windows[i].tobytes()) for i in chosen]
            yield pd.DataFrame(rows, columns=["lang", "bytes"])

    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, texts_per_language / n)).otherwise(share)
    place = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    found = known.where(place < share).mapInPandas(cut, "lang string, bytes binary").toPandas()
    if found.empty:
        return ByteNetwork([], [], np.zeros((0, 0)), np.zeros(0))
    found = found.sort_values(["lang", "bytes"])  # the same order whatever task came first
    windows = np.frombuffer(b"".join(found["bytes"]), np.uint8).reshape(-1, WINDOW)
    return train(windows, np.searchsorted(languages, found["lang"].to_numpy(dtype=object)), languages)


def predict_languages(docs: DataFrame, net: ByteNetwork, *keep: str) -> DataFrame:
    """(doc_id, *keep, lang_pred, score) of every row of ``docs``, over its whole text."""

    def judge(texts: list[str | None]) -> Iterator[tuple[str, float]]:
        waiting: list[tuple[int, np.ndarray, np.ndarray]] = []
        totals = np.zeros((len(texts), max(1, len(net.languages))))
        sizes = np.zeros(len(texts))

        def settle() -> None:
            if waiting:
                found = net.probabilities(np.concatenate([w for _, w, _ in waiting]))
                weight = np.concatenate([s for _, _, s in waiting])
                of = np.repeat([i for i, _, _ in waiting], [len(s) for _, _, s in waiting])
                np.add.at(totals, of, found * weight[:, None])
                np.add.at(sizes, of, weight)
                waiting.clear()

        ready = 0
        for i, text in enumerate(texts):
            if net.languages and text and has_letter(text):
                windows, size = windows_of(text)
                for start in range(0, len(windows), _BATCH):
                    waiting.append((i, windows[start : start + _BATCH], size[start : start + _BATCH]))
                    ready += len(waiting[-1][1])
                    if ready >= _BATCH:
                        settle()
                        ready = 0
        settle()
        for total, size in zip(totals, sizes):
            best = int(total.argmax())
            yield (net.languages[best], float(total[best] / size)) if size else (UNDETERMINED, 0.0)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = zip(*judge(batch["text"].to_pylist())) if len(batch) else ((), ())
            found = batch.drop_columns(["text"]).append_column("lang_pred", pa.array(langs, pa.string()))
            yield found.append_column("score", pa.array(scores, pa.float64()))

    rows = docs.select("doc_id", *keep, F.col("text").cast("string").alias("text"))
    schema = StructType([f for f in rows.schema if f.name != "text"])
    return rows.mapInArrow(predict, schema.add("lang_pred", "string").add("score", "double"))
