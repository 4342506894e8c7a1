import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from starmart.llm.phrases import mine_phrases, plain_pieces, portions
from starmart.llm.trie import DoubleArray

DOCS = "text string, lang string, score int, n string"


def plainly_mined(rows, top, least=10):
    """Every count by slicing word lists, every rule by comparing all phrases."""
    counts, sizes = defaultdict(Counter), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in often.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in often.items()):
                continue
            score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                        for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, sizes[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


def test_phrases_equal_plain_counting(spark):
    rng = random.Random(5)
    words = ["New", "york", "city", "a", "the", "é", "ÉA", "\x01", "日本", "x" * 300, "ab", "a-b"]
    gaps = [" ", " ", " ", " ", "  ", "\t", ", ", "\n", ".", " !? ", " "]
    rows = [("".join(rng.choice(words[:rng.choice((3, 12))]) + rng.choice(gaps) for _ in range(rng.randrange(60))),
             rng.choice(["en", "en", "fr", "a\nb", None, "und"])) for _ in range(300)]
    rows += [(None, "en"), ("", None), (" . ", "zz"), rows[0], rows[0], ("new york city " * 9000, "fr")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], DOCS).repartition(5)
    for top, trie_bytes in ((2000, 1 << 22), (7, 2000)):
        got = sorted(map(tuple, mine_phrases(docs, top=top, trie_bytes=trie_bytes).collect()))
        assert got == plainly_mined(rows, top)


def test_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], DOCS)).count() == 0
    assert mine_phrases(spark.createDataFrame([("a b", "en", 1, "")], DOCS)).count() == 0


def test_portions_hold_whole_pieces():
    text = plain_pieces("Ab c, d! " + "e " * 50 + ". f")
    assert text == b"\nab c \nd \n" + b"e " * 50 + b"\nf "
    for size in (3, 8, 60, 1000):
        parts = list(portions(text, size))
        assert b"".join(parts) == text and all(p[:1] == b"\n" for p in parts)


def test_trie_tells_its_keys_from_all_others():
    rng = random.Random(1)
    keys = sorted({bytes(rng.choices(range(256), k=rng.randrange(1, 6))) for _ in range(5000)} | {b"ab", b"abc"})
    trie = DoubleArray(pa.array(keys, pa.binary()))
    assert [trie.state(k) for k in keys] == trie.ends.tolist() and len(set(trie.ends)) == len(keys)
    starts = {k[:i] for k in keys for i in range(len(k) + 1)}
    others = [bytes(rng.choices(range(256), k=3)) for _ in range(2000)]
    assert all((trie.state(o) is not None) == (o in starts) for o in others)
    assert np.unique([trie.state(s) for s in starts]).size == len(starts)
