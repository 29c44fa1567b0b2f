"""Format conversations for training: one text, its tokens, and a mask of what to learn.

Turns are rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>`` and the whole conversation
is encoded once, with the characters that each token stands for. The turns of the assistant
and the tokens are both sorted by position, so a binary search finds the tokens of each turn;
those are the tokens under the loss mask. The three markers are tokens of their own, so no
token reaches across the border of a turn's text.

A text may hold strings that look like markers. ``escape`` puts a backslash into every
``<|`` (and one more where there are backslashes already), so a rendered conversation holds
markers only where the template put them, and ``unescape`` gives back every text exactly.

Defined cases: a NULL role or text is empty; turns with equal numbers follow in the order of
role and text, a NULL turn comes first; repeated rows are turns of their own; an empty table
gives an empty result; columns other than conv_id, turn, role and text are ignored.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import AddedToken, Tokenizer
from tokenizers.processors import ByteLevel

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(SEPARATOR)}(.*?){re.escape(END)}", re.DOTALL)
#: Turns, and characters of text, rendered together. Longer conversations come in several parts,
#: cut between turns, where no token reaches across; their tokens are those of the whole.
PART_TURNS, PART_CHARS = 4096, 1 << 20


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, with the template's markers as tokens."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([AddedToken(m, special=True, normalized=False) for m in (START, SEPARATOR, END)])
    # Offsets then include the space that a token begins with.
    tokenizer.post_processor = ByteLevel(trim_offsets=False)
    return tokenizer


def render(turns: list[tuple[str, str]], learned_role: str) -> tuple[str, np.ndarray]:
    """The text of (role, text) turns, and the sorted spans of the texts to learn."""
    pieces, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SEPARATOR}", escape(text)
        pieces += [head, body, END]
        if role == learned_role and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        at += len(head) + len(body) + len(END)
    return "".join(pieces), np.array(spans, dtype=np.int64).reshape(-1, 2)


def loss_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens, given by their sorted (start, end) offsets, lie in one of the spans."""
    first = np.searchsorted(offsets[:, 1], spans[:, 0], side="right")
    last = np.searchsorted(offsets[:, 0], spans[:, 1], side="left")
    edges = np.zeros(len(offsets) + 1, dtype=np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, last, -1)
    return np.cumsum(edges[:-1]) > 0


def encode_parts(tokenizer: Tokenizer, parts: list[list[tuple[str, str]]], learned_role: str) -> dict[str, pa.Array]:
    """Text, tokens and loss mask of each part, as columns.

    Parts are encoded one by one: a batch takes a thread for each core, and all keep their memory.
    """
    numbers = pa.list_(pa.int32())
    kinds = {"text": pa.string(), "token_ids": numbers, "token_starts": numbers, "token_ends": numbers, "loss_mask": pa.list_(pa.bool_())}
    rows = []
    for part in parts:
        text, spans = render(part, learned_role)
        encoded = tokenizer.encode(text, add_special_tokens=False)
        offsets = np.array(encoded.offsets, dtype=np.int32).reshape(-1, 2)
        rows.append((text, np.array(encoded.ids, dtype=np.int32), *offsets.T, loss_mask(offsets, spans)))
    return {name: pa.array(values, kind) for (name, kind), values in zip(kinds.items(), zip(*rows))}


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, int, list[tuple[str, str]]]]:
    """(conv_id, part, turns) of sorted turns; parts rise within a task and from task to task."""
    turns: list[tuple[str, str]] = []
    current, chars, part = None, 0, TaskContext.get().partitionId() << 32
    for batch in batches:
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if turns and (conv_id != current or len(turns) >= PART_TURNS or chars >= PART_CHARS):
                yield current, part, turns
                turns, chars, part = [], 0, part + 1
            current = conv_id
            turns.append((role, text))
            chars += len(role) + len(text)
    if turns:
        yield current, part, turns


def _together(parts: Iterator[tuple[object, int, list[tuple[str, str]]]]) -> Iterator[list]:
    """Parts in lists of about as many turns and characters as one part may have."""
    held, turns, chars = [], 0, 0
    for part in parts:
        held.append(part)
        turns += len(part[2])
        chars += sum(len(role) + len(text) for role, text in part[2])
        if turns >= PART_TURNS or chars >= PART_CHARS:
            yield held
            held, turns, chars = [], 0, 0
    if held:
        yield held


def _in_order(turns: DataFrame) -> DataFrame:
    """All turns sorted over all tasks, where only long conversations are spread over several."""
    filled = turns.select("conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    sizes = filled.groupBy("conv_id").agg(F.count("*").alias("turns"), F.sum(F.length("text")).alias("chars"))
    long = sizes.where((F.col("turns") > PART_TURNS) | (F.col("chars") > PART_CHARS))
    long = long.select(F.col("conv_id").alias("long_id"), F.lit(True).alias("long"))
    marked = filled.join(long, F.col("conv_id").eqNullSafe(F.col("long_id")), "left")
    # Beginnings sort like the whole texts, and are short enough to sample.
    place = [F.when(F.col("long"), c) for c in (F.col("turn"), F.substring("role", 1, 50), F.substring("text", 1, 50))]
    dealt = marked.repartitionByRange("conv_id", *place)
    return dealt.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")


def format_conversations(
    turns: DataFrame, *, tokenizer_file: str | None = None, learned_role: str = "assistant"
) -> DataFrame:
    """One row per conversation and part: conv_id, part (rising from the first to the last part of
    a conversation), text, token_ids, token_starts, token_ends (character positions in the text)
    and loss_mask, all in token order.

    ``tokenizer_file`` is a byte-level tokenizer definition, read once here and sent to the
    tasks; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = turns.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for parts in _together(_parts(batches)):
            tokenizer = tokenizer or load_tokenizer(definition.value)
            columns = encode_parts(tokenizer, [part for _, _, part in parts], learned_role)
            conv_ids, numbers = pa.array([conv_id for conv_id, _, _ in parts], id_type), pa.array([n for _, n, _ in parts], pa.int64())
            yield pa.RecordBatch.from_pydict({"conv_id": conv_ids, "part": numbers, **columns})

    ids, id_type = turns.schema["conv_id"].dataType.simpleString(), to_arrow_type(turns.schema["conv_id"].dataType)
    return _in_order(turns).mapInArrow(
        encode,
        f"conv_id {ids}, part long, text string, token_ids array<int>, token_starts array<int>, "
        "token_ends array<int>, loss_mask array<boolean>",
    )


def learned_texts(text: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> list[str]:
    """The texts under the loss mask, unescaped, one for each run of masked tokens."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.astype(np.int8), [0]))))
    return [unescape(text[starts[a] : ends[b - 1]]) for a, b in edges.reshape(-1, 2)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a reader gets back from ``format_conversations``, as digests to compare with.

    Per conversation: n_turns; turns_sha256 of role, line break, text, line break per turn;
    loss_chars and loss_sha256 of the text under the loss mask; formatted_chars.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What each part adds to the digests of its conversation."""
        for batch in batches:
            found: dict[str, list] = {c: [] for c in ("n_turns", "turns", "loss_chars", "loss", "chars")}
            for i in range(batch.num_rows):
                text = batch.column("text")[i].as_py()
                tokens = [batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("token_starts", "token_ends", "loss_mask")]
                turns = _TURN.findall(text)
                loss = "".join(learned_texts(text, *tokens))
                found["n_turns"].append(len(turns))
                found["turns"].append("".join(f"{unescape(a)}\n{unescape(b)}\n" for a, b in turns).encode("utf-8", "surrogatepass"))
                found["loss_chars"].append(len(loss))
                found["loss"].append(loss.encode("utf-8", "surrogatepass"))
                found["chars"].append(len(text))
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({"conv_id": batch.column("conv_id"), "part": batch.column("part"), **found})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Carry the digests of a conversation from part to part, so that none is held whole."""
        columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        open_ = kind = None
        for batch in batches:
            done, kind = [], batch.schema.field("conv_id").type
            names = ("conv_id", "n_turns", "turns", "loss_chars", "loss", "chars")
            for row in zip(*(batch.column(c) for c in names)):
                conv_id, n_turns, turns, loss_chars, loss, chars = (v.as_py() for v in row)
                if open_ is None or open_[0] != conv_id:
                    done += [open_] if open_ else []
                    open_ = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                open_[1] += n_turns
                open_[2].update(turns)
                open_[3] += loss_chars
                open_[4].update(loss)
                open_[5] += chars
            if done:
                yield finished(done, columns, kind)
        if open_:
            yield finished([open_], columns, kind)

    def finished(rows: list[list], columns: list[str], kind: pa.DataType) -> pa.RecordBatch:
        values = [[v.hexdigest() if hasattr(v, "hexdigest") else v for v in column] for column in zip(*rows)]
        return pa.RecordBatch.from_arrays([pa.array(values[0], kind), *map(pa.array, values[1:])], columns)

    ids = formatted.schema["conv_id"].dataType.simpleString()
    added = formatted.select("conv_id", "part", "text", "token_starts", "token_ends", "loss_mask").mapInArrow(
        read, f"conv_id {ids}, part long, n_turns long, turns binary, loss_chars long, loss binary, chars long"
    )
    return added.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(
        digest,
        f"conv_id {ids}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
