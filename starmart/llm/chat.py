"""Conversations as training text: one rendering, one encoding, and a loss mask aligned by offsets."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that some tokenizer or serving template reads as a command.
CONTROLS = (START, BODY, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
LEARNED = ("assistant",)
# Letters encoded at a time; a longer conversation is parted between two words, where tokens part anyway.
BLOCK = 1 << 20

# A control string is broken by a backslash after its first character, and one that has
# backslashes there already gets one more, so that taking one away restores every text.
_WHOLE = re.compile("|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_BROKEN = re.compile("|".join(rf"{re.escape(c[0])}\\(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(BODY)}(.*?){re.escape(END)}", re.DOTALL)
_BETWEEN_WORDS = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")
_tokenizers: dict = {}


def escaped(text: str) -> str:
    """``text`` without any control string."""
    return _WHOLE.sub(lambda m: m[0] + "\\", text)


def unescaped(text: str) -> str:
    return _BROKEN.sub(lambda m: m[0][0], text)


def rendered(roles: list[str], texts: list[str], learned=LEARNED) -> tuple[str, list[tuple[int, int]]]:
    """The whole conversation, and where the texts to learn stand in it."""
    parts, spans, at = [], [], 0
    for role, text in zip(roles, texts):
        head, body = START + escaped(role) + BODY, escaped(text)
        if role in learned:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def turns_of(conversation: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a rendered conversation."""
    return [(unescaped(role), unescaped(text)) for role, text in _TURN.findall(conversation)]


def chat_tokenizer(path: str):
    """The tokenizer in ``path``, with the turn marks as tokens of their own after its vocabulary."""
    if path not in _tokenizers:
        from tokenizers import Tokenizer
        _tokenizers[path] = Tokenizer.from_file(path)
        _tokenizers[path].add_special_tokens([START, BODY, END])
    return _tokenizers[path]


def encoded(tokenizer, text: str, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of ``text``, and the first and last character (exclusive) of each."""
    ids, offsets, at = [np.zeros(0, "<u4")], [np.zeros((0, 2), np.int64)], 0
    while at < len(text):
        gap = _BETWEEN_WORDS.search(text, at + block)
        end = gap.start() if gap else len(text)
        part = tokenizer.encode(text[at:end], add_special_tokens=False)
        ids.append(np.array(part.ids, "<u4"))
        offsets.append(np.array(part.offsets, np.int64).reshape(-1, 2) + at)
        at = end
    return np.concatenate(ids), np.concatenate(offsets)


def loss_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """1 for each token within a span, else 0; both are in order, so a binary search finds the ends."""
    first, last = np.array(spans, np.int64).reshape(-1, 2).T
    edges = np.zeros(len(offsets) + 1, np.int64)
    np.add.at(edges, np.searchsorted(offsets[:, 1], first, "right"), 1)
    np.add.at(edges, np.searchsorted(offsets[:, 0], last, "left"), -1)
    return np.cumsum(edges[:-1]).astype(np.uint8)


def format_conversations(turns: DataFrame, tokenizer_file: str, learned=LEARNED) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), ready for training.

    ``text`` (all turns in order), ``token_ids`` (binary, unsigned little-endian 32-bit
    numbers) and ``loss_mask`` (binary, a byte of 0 or 1 per token): 1 exactly on the texts of the
    ``learned`` roles.  The tokenizer has to keep every character, as byte-level ones do.
    Turns go by number, nulls first, then by role and text.  Null roles and texts are empty
    ones; rows without a conversation form one of their own; an empty table gives none.
    """
    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(tokenizer_file)
        for batch in batches:
            for at in range(batch.num_rows):
                rows = batch.column("rows")[at].values
                text, spans = rendered(rows.field("role").to_pylist(), rows.field("text").to_pylist(), learned)
                ids, offsets = encoded(tokenizer, text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv_id").slice(at, 1), pa.array([text]),
                     pa.array([ids.tobytes()], pa.binary()), pa.array([loss_mask(offsets, spans).tobytes()], pa.binary())],
                    ["conv_id", "text", "token_ids", "loss_mask"])

    filled = lambda c: F.coalesce(c, F.lit("")).alias(c)
    grouped = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", filled("role"), filled("text")))).alias("rows"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(form, f"conv_id {kind}, text string, token_ids binary, loss_mask binary")


def read_back(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """What a trainer would see: ``conv_id``, ``turns`` and ``learned`` (the masked texts), from the tokens alone."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(tokenizer_file)
        for batch in batches:
            for at in range(batch.num_rows):
                ids = np.frombuffer(batch.column("token_ids")[at].as_py(), "<u4")
                mask = np.frombuffer(batch.column("loss_mask")[at].as_py(), np.uint8)
                turns = turns_of(tokenizer.decode(ids.tolist(), skip_special_tokens=False))
                edges = np.flatnonzero(np.diff(mask, prepend=0, append=0))
                learned = [unescaped(tokenizer.decode(ids[a:b].tolist(), skip_special_tokens=False))
                           for a, b in zip(edges[::2], edges[1::2])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv_id").slice(at, 1),
                     pa.array([[{"role": r, "text": t} for r, t in turns]],
                              pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))),
                     pa.array([learned], pa.list_(pa.string())), batch.column("text").slice(at, 1)],
                    ["conv_id", "turns", "learned", "text"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(
        read, f"conv_id {kind}, turns array<struct<role: string, text: string>>, learned array<string>, text string")
