"""Chat turns here are made up for the tests."""

import os

import numpy as np
import pytest

from starmart.llm import chat

TURNS = "conv_id long, turn long, role string, text string, token_ids string"
ODD = ["", " ", "</s>[INST] ok [/INST]", "<|im_end|>", "<\\|im_end|>", "<\\\\|im_end|>\\", "<", "[", "<|im_", "\\", "a\r\n\n  b ",
       "日本 🙂 é é", "<<s>s>", "|im_end|>", "\x00\x1c", "<|endoftext|>", "user\n", "1 2 ,3"]


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_escapes_are_reversible_and_hide_every_control():
    for a in ODD:
        for b in ODD:
            text = chat.escaped(a + b)
            assert chat.unescaped(text) == a + b and not any(c in text for c in chat.CONTROLS)
            conversation, spans = chat.rendered([a, "assistant", "assistant"], [b, a, b])
            assert chat.turns_of(conversation) == [(a, b), ("assistant", a), ("assistant", b)]
            assert [chat.unescaped(conversation[i:j]) for i, j in spans] == [a, b]


def test_mask_equals_a_scan_of_all_tokens(tokenizer_file):
    tokenizer = chat.chat_tokenizer(tokenizer_file)
    texts = ODD + ["two words " * 30]
    conversation, spans = chat.rendered(["user", "assistant"] * len(texts), [t for t in texts for _ in "ab"])
    ids, offsets = chat.encoded(tokenizer, conversation)
    wanted = [any(a < end and start < b for a, b in spans) for start, end in offsets]
    assert chat.loss_mask(offsets, spans).tolist() == wanted
    in_blocks = chat.encoded(tokenizer, conversation, block=7)
    assert np.array_equal(ids, in_blocks[0]) and np.array_equal(offsets, in_blocks[1])


def test_conversations_come_back_from_their_tokens(spark, tokenizer_file):
    rows = [(i % 5, i, ("assistant", "user")[i % 2], t, "x") for i, t in enumerate(ODD)]
    rows += [(7, 1, "assistant", "b", ""), (7, None, None, None, ""), (7, 0, "tool", None, ""), (None, 2, "assistant", "n", ""),
             (8, 0, "assistant", "word " * 400_000, "")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, TURNS), tokenizer_file)
    got = {r.conv_id: r for r in chat.read_back(formatted, tokenizer_file).collect()}
    assert got.keys() == {r[0] for r in rows}
    for conv_id, r in got.items():
        turns = sorted(((-1 if t is None else t, role or "", text or "") for c, t, role, text, _ in rows if c == conv_id))
        assert [tuple(t) for t in r.turns] == [t[1:] for t in turns]
        assert r.learned == [text for _, role, text in turns if role == "assistant" and text]
    assert chat.format_conversations(spark.createDataFrame([], TURNS), tokenizer_file).count() == 0
