"""Packing documents into training windows with a controlled mixture of sources."""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Mapping
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.running import running_total
from starmart.llm.storage import source_key, stored

WINDOW = 4096
END_ID = 2
# Distinct words whose ids a Python worker remembers (about 250 MB at most).
REMEMBERED_WORDS = 1_000_000
_tokenizers: dict = {}


class Spelling(dict):
    """Each letter as the tokenizer's model reads it; None where it is not a letter of its own."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, letter: str) -> str | None:
        normal = self.tokenizer.normalizer.normalize_str(letter)
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        self[letter] = pieces[0][0] if len(pieces) == 1 else None
        return self[letter]


class WordTokenizer(dict):
    """Packed token ids of words and of texts, for tokenizers whose tokens never span white space.

    Each distinct word goes through the tokenizer once and is remembered, since
    running text repeats most of its words.  Where the tokenizer lower-cases and parts
    letters from punctuation, words of letters go straight to its model, and a
    closing mark is looked up on its own.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        # Two bytes hold an id unless the vocabulary is larger.
        self.code, self.width = ("H", 2) if self.tokenizer.get_vocab_size() <= 1 << 16 else ("I", 4)
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.plain = (normal is not None and split is not None and normal.normalize_str("Ab") == "ab"
                      and [p for p, _ in split.pre_tokenize_str("ab.")] == ["ab", "."])
        self.spelling = Spelling(self.tokenizer)
        self.marks = {m: self.packed(self.tokenizer.encode(m, add_special_tokens=False).ids) for m in ("", ".", ",")}
        self.pieces: dict[str, bytes] = {}

    def packed(self, ids: list[int]) -> bytes:
        return array(self.code, ids).tobytes()

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self.pieces.clear()
        # Other white space stays inside a word, where the tokenizer treats it as ever.
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def __missing__(self, word: str) -> bytes:
        ids = self.letters(word) if self.plain else None
        if ids is None:
            ids = self.packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def letters(self, word: str) -> bytes | None:
        """Ids of a word of letters, with or without a closing mark; None for other words."""
        mark = word[-1:] if word[-1:] in self.marks else ""
        body = word[:-1] if mark else word
        if not body.isalpha() or not (body.isascii() or is_normalized("NFC", body)):
            return None
        if body.isascii():
            spelled = body.lower()
        else:
            parts = [self.spelling[c] for c in body]
            if None in parts:
                return None
            spelled = "".join(parts)
        ids = self.pieces.get(spelled)
        if ids is None:
            ids = self.pieces[spelled] = self.packed([t.id for t in self.tokenizer.model.tokenize(spelled)])
        return ids + self.marks[mark]

    @classmethod
    def of(cls, path: str) -> "WordTokenizer":
        """One tokenizer per worker process, so that words stay known between tasks."""
        if path not in _tokenizers:
            _tokenizers[path] = cls(path)
        return _tokenizers[path]


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Token ids of every document with ``end_id`` after them, written once.

    Returns ``row`` (unique), ``doc_id``, ``queue`` (the source), ``n_tokens`` and
    ``ids``, packed as unsigned little-endian numbers of two bytes, or of four where
    the vocabulary needs them.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.of(tokenizer_file)
        end = tokenizer.packed([end_id])
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [tokenizer.encode(t) + end for t in part.column("text").to_pylist()]
                counts = [len(x) // tokenizer.width for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("queue"), pa.array(counts, pa.int64()),
                     pa.array(ids, pa.binary())], ["doc_id", "queue", "n_tokens", "ids"])

    rows = docs.select("doc_id", source_key(F.col("source")).alias("queue"),
                       F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    ids = rows.mapInArrow(encode, f"doc_id {kind}, queue string, n_tokens long, ids binary")
    return stored(ids.withColumn("row", F.monotonically_increasing_id()), "tokens")


def fair_positions(lengths: DataFrame, window: int = WINDOW,
                   targets: Mapping[str | None, float] | None = None, seed: int = 0) -> DataFrame:
    """Where each document starts in the packed stream: ``row``, ``position``.

    Deficit round-robin: each round adds a quantum to every source's deficit, in
    proportion to its target and one window in total, and a source sends documents
    while its deficit covers them.  What is left carries over, so a document leaves
    in the first round by which its source has been granted all tokens up to the
    document's end.  That round follows from a running total per source, and the
    position from a running total over the rounds, both distributed; no state has to
    pass from window to window or from partition to partition.

    ``targets`` weigh the sources (unnamed ones weigh 1); without them each source
    keeps its share of all tokens.  When a source runs out, the others go on in their
    own proportions, so every document is packed whatever the targets are.
    """
    totals = lengths.groupBy("queue").agg(F.sum("n_tokens").alias("weight"))
    if targets is not None:
        weight = F.lit(1.0)
        for source, share in targets.items():
            if not share > 0:
                raise ValueError("targets must be above zero")
            weight = F.when(F.col("queue") == source_key(F.lit(source)), float(share)).otherwise(weight)
        totals = totals.select("queue", weight.alias("weight"))
    everything = totals.agg(F.sum("weight").alias("all_weight"))
    quanta = totals.crossJoin(F.broadcast(everything)).select(
        "queue", (window * F.col("weight") / F.col("all_weight")).alias("quantum"))
    queued = running_total(lengths.withColumn("shuffle", F.xxhash64(F.lit(seed), "row")),
                           ["queue"], ["shuffle", "row"], "n_tokens")
    sent = queued.join(quanta, "queue").select(
        "row", "queue", "n_tokens", F.col("before").alias("queued"),
        F.ceil((F.col("before") + F.col("n_tokens")) / F.col("quantum")).alias("round"))
    return (running_total(sent, [], ["round", "queue", "queued"], "n_tokens")
            .select("row", F.col("before").alias("position")))


def pack(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID,
         targets: Mapping[str | None, float] | None = None, seed: int = 0) -> DataFrame:
    """Pack whole documents into windows of ``window`` tokens that follow the target mixture.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  One row per piece: ``doc_id``,
    ``start`` (tokens of the document before the piece), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (place in the window) and ``token_ids`` (binary, unsigned
    little-endian 32-bit numbers).  Documents are cut only at the ends of windows, and
    all windows but the last are full.  A null text is an empty one and packs as its
    end token; repeated rows are packed each; no documents give no pieces.
    """
    tokens = tokenized(docs, tokenizer_file, end_id)
    positions = fair_positions(tokens.select("row", "queue", "n_tokens"), window, targets, seed)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                yield _pieces(batch.slice(at, 512), window)

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return (tokens.join(positions.hint("merge"), "row").select("doc_id", "n_tokens", "ids", "position")
            .mapInArrow(cut, f"doc_id {kind}, start long, length long, doc_tokens long, "
                             "sequence_id long, offset long, token_ids binary"))


def _pieces(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    position, n = (batch.column(c).to_numpy() for c in ("position", "n_tokens"))
    count = (position + n - 1) // window - position // window + 1
    doc = np.repeat(np.arange(len(n)), count)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    sequence = position[doc] // window + nth
    first = np.maximum(sequence * window, position[doc])
    last = np.minimum((sequence + 1) * window, position[doc] + n[doc])
    start = first - position[doc]
    ids = [np.frombuffer(raw, f"<u{len(raw) // size}").astype("<u4")
           for raw, size in zip(batch.column("ids").to_pylist(), n)]
    pieces = [ids[d][a:b].tobytes() for d, a, b in zip(doc, start, start + last - first)]
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").take(pa.array(doc)), *map(pa.array, (start, last - first, n[doc], sequence,
                                                                   first - sequence * window)),
         pa.array(pieces, pa.binary())],
        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"])
