import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm.packing import WordTokenizer, pack

COLUMNS = "doc_id long, text string, source string, length string"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_rebuild_every_document(spark, tokenizer_file):
    texts = [None, "", "One two, three.", "One two, three.", "ça va\tbien\n\nÉté\x1cx <|endoftext|> 12.5",
             "don't  STOP " * 400, " "]
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 3}", "kept apart") for i, t in enumerate(texts)]
    rows += [(1, "", "s1", None), (None, "no id", "s1", None)]
    pieces = pack(spark.createDataFrame(rows, COLUMNS), tokenizer_file, window=64).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)

    found = defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        ids = np.frombuffer(p.token_ids, "<u4").tolist()
        assert len(ids) == p.length
        found[p.doc_id].append((p.start, ids))
    for doc_id, text, _, _ in rows:
        if doc_id != 1:
            joined = [i for _, ids in sorted(found[doc_id]) for i in ids]
            assert joined == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    assert found[1] == [(0, [2]), (0, [2])]

    stream = sorted((p.sequence_id * 64 + p.offset, p.length) for p in pieces)
    at = 0
    for position, length in stream:
        assert position == at
        at += length


def test_remembered_words_give_the_ids_of_the_whole_text(tokenizer_file):
    tokenizer, words = Tokenizer.from_file(tokenizer_file), WordTokenizer(tokenizer_file)
    letters = ["a", "B", "é", "É", "e\u0301", "ß", "İ", "Σ", "ς", "ñ", "ᄀ", "ᅡ", "ガ", "中", "ｱ", "ª", "1", "٣", ".", ",",
               "'s", "'", " ", "\n", "\u2028", "\xa0", "\u0345", "ǅ", "<|endoftext|>", "\x85", "�", "🙂", "Å"]
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 12)))
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text), "<u2").tolist() == want, ascii(text)


def test_windows_follow_the_targets(spark, tokenizer_file):
    rows = [(i, "the cat sat on a mat " * (1 + i % 4), "ab"[i % 2], None) for i in range(600)]
    pieces = pack(spark.createDataFrame(rows, COLUMNS), tokenizer_file, window=256, targets={"a": 3, "b": 1}).collect()
    share = defaultdict(lambda: [0, 0])
    for p in pieces:
        share[p.sequence_id][p.doc_id % 2] += p.length
    early = [share[s] for s in range(20)]
    taken = np.cumsum(early, axis=0)
    # Never further from three quarters than one document and one round.
    ends = np.arange(1, 21) * 256
    assert np.all(np.abs(taken[:, 0] - ends * 0.75) <= 256)
    assert sum(p.length for p in pieces) == sum(6 * (1 + i % 4) + 1 for i in range(600))


def test_no_documents(spark, tokenizer_file):
    assert pack(spark.createDataFrame([], COLUMNS), tokenizer_file).count() == 0


def test_same_ids_in_any_order(spark, tokenizer_file):
    rows = [(i, f"word{i} again", "s", None) for i in range(50)]
    sums = [sorted((p.doc_id, zlib.crc32(p.token_ids)) for p in
                   pack(spark.createDataFrame(r, COLUMNS), tokenizer_file, window=1 << 20).collect())
            for r in (rows, rows[::-1])]
    assert sums[0] == sums[1]
