"""A double-array trie of byte strings that many positions of a text walk at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Slots per node while nodes are placed; the rest stays free so that places are found quickly.
ROOM = 1.6
ALPHABET = 256


class DoubleArray:
    """From a state ``s``, byte ``b`` leads to ``base[s] + b`` if ``check`` there names ``s``."""

    def __init__(self, keys: pa.Array):
        """``keys`` are distinct byte strings in order; ``ends`` becomes the state of each."""
        keys = keys.cast(pa.large_binary())
        _, offsets, data = keys.buffers()
        offsets = np.frombuffer(offsets, "<i8")[keys.offset:keys.offset + len(keys) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        parent, byte, last = _nodes(data, offsets)
        first, width = _placed(parent, byte, len(parent) + 1)
        slot = np.concatenate(([0], first[parent] + byte)).astype(np.int32)
        self.base = np.zeros(width, np.int32)
        self.check = np.full(width, -1, np.int32)
        self.base[slot] = first
        self.check[slot[1:]] = slot[parent]
        self.ends = slot[last]

    def step(self, states: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which ``states`` have a way on by their letter, and where it leads."""
        after = self.base[states] + letters
        going = self.check[after] == states
        return going, after[going]

    def state(self, key: bytes) -> int | None:
        """The state after ``key``, None where no key of the trie starts with it."""
        at = np.zeros(1, np.int32)
        for letter in key:
            at = self.step(at, np.array([letter], np.int32))[1]
            if not len(at):
                return None
        return int(at[0])


def _nodes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parent and letter of every node but the root, level by level, and the node each key ends in."""
    node = np.zeros(len(offsets) - 1, np.int64)
    lengths, active, count = np.diff(offsets), np.arange(len(node)), 1
    parents, letters = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for depth in range(int(lengths.max(initial=0))):
        active = active[lengths[active] > depth]
        above, letter = node[active], data[offsets[active] + depth].astype(np.int64)
        new = np.concatenate(([True], (above[1:] != above[:-1]) | (letter[1:] != letter[:-1])))
        node[active] = count + np.cumsum(new) - 1
        count += int(new.sum())
        parents.append(above[new])
        letters.append(letter[new])
    return np.concatenate(parents), np.concatenate(letters), node


def _placed(parent: np.ndarray, letter: np.ndarray, count: int) -> tuple[np.ndarray, int]:
    """A base for every node, so that the children of all nodes get slots of their own.

    Nodes with many children go first, while there is room: each tries random places at
    the same time as all others with as many, and those that meet none try no more.  An only
    child takes any free slot.
    """
    inner = int(count * ROOM) + ALPHABET
    free = np.ones(inner + 2 * ALPHABET, bool)
    free[:ALPHABET] = free[-ALPHABET:] = False  # no way on may leave the arrays; slot 0 is the root
    children = np.bincount(parent, minlength=count)
    begins = np.cumsum(children) - children
    base = np.full(count, ALPHABET)
    random = np.random.default_rng(0)
    for size in sorted(set(children[children > 1].tolist()), reverse=True):
        waiting = np.flatnonzero(children == size)
        while len(waiting):
            tried = random.integers(0, inner, len(waiting)) + ALPHABET
            slots = tried[:, None] + letter[begins[waiting][:, None] + np.arange(size)]
            alone = np.zeros(slots.size, bool)
            alone[np.unique(slots, return_index=True)[1]] = True
            fits = (free[slots] & alone.reshape(slots.shape)).all(1)
            base[waiting[fits]] = tried[fits]
            free[slots[fits]] = False
            waiting = waiting[~fits]
    single = np.flatnonzero(children == 1)
    base[single] = np.flatnonzero(free)[:len(single)] - letter[begins[single]]
    return base, len(free)
