"""Adaptive range coder for token ids, run on many blocks side by side.

Three predictions are mixed: the id that last followed the previous two ids, the id that last followed
the previous one, and how often each range of ids has occurred so far. Which of them is right is coded with counts that
adapt after every id, so they weigh as much as they have earned. Each block starts from nothing and can be
read on its own. A step of the loop codes one id of every block, as one NumPy operation over all blocks.
"""

from __future__ import annotations

import numpy as np

#: Ids of a block at most. Counts then stay below 2^16 without being halved.
BLOCK = 4096
COUNT = 15
#: Slots for contexts in each block. More would help longer blocks only.
CONTEXTS = 1024
#: Ids from 4 on are grouped by their leading two bits; smaller ones stand alone.
BASES = np.array([*range(4), *[(2 + q) << e for e in range(1, 17) for q in range(2)]], dtype=np.int64)
BITS = np.array([0] * 4 + [e for e in range(1, 17) for _ in range(2)], dtype=np.uint32)
LARGEST = (4 << 16) - 1
U16, LOW = np.uint64(16), np.uint64(0xFFFF)


class _Blocks:
    """The model of all blocks, in flat arrays: block b begins at b times the size of its table."""

    def __init__(self, blocks: int, largest: int):
        groups = int(np.searchsorted(BASES, largest, "right"))
        self.events = groups + 2  # right after two ids, right after one id, or a group
        self.wide = self.events + 1
        kind = np.uint16 if largest < 1 << 16 else np.uint32
        self.context = np.arange(blocks) * CONTEXTS
        self.row = np.arange(blocks) * self.wide
        self.after_one, self.after_two = np.zeros(blocks * CONTEXTS, kind), np.zeros(blocks * CONTEXTS, kind)
        self.counts = np.tile(np.arange(self.wide, dtype=np.uint16) * 2, (blocks, 1))  # running totals by event
        self.flat = self.counts.reshape(-1)
        self.steps = np.triu(np.full((self.events, self.wide), COUNT, np.uint16), 1)
        self.total = self.events * 2  # the same in all blocks, as each has coded as many ids
        self.last, self.before = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)

    def guesses(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids predicted for the first ``n`` blocks by two ids and by one."""
        last = self.last[:n] * 0x9E5
        self.one = (last & CONTEXTS - 1) + self.context[:n]
        self.two = (last + self.before[:n] * 0x6D3 & CONTEXTS - 1) + self.context[:n]
        return self.after_two.take(self.two), self.after_one.take(self.one)

    def interval(self, n: int, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = self.row[:n] + events
        start = self.flat.take(at)
        return start, self.flat.take(at + 1) - start

    def learn(self, n: int, events: np.ndarray, ids: np.ndarray) -> None:
        self.after_one[self.one] = ids
        self.after_two[self.two] = ids
        self.counts[:n] += self.steps.take(events, axis=0)
        self.total += COUNT
        self.before[:n] = self.last[:n]
        self.last[:n] = ids


def _active(sizes: np.ndarray) -> list[int]:
    """How many blocks still have an id at each step; the longest come first."""
    return np.searchsorted(-sizes, -np.arange(sizes[0]), "left").tolist()


def encode(blocks: list[np.ndarray], largest: int) -> list[bytes]:
    """Code blocks of 1 to BLOCK ids each, the longest first. ``largest`` bounds the ids and is at most LARGEST."""
    sizes, count = np.array([len(b) for b in blocks]), len(blocks)
    ids = np.zeros((sizes[0], count), np.uint32)
    for i, b in enumerate(blocks):
        ids[:len(b), i] = b
    if largest > LARGEST:
        raise ValueError(f"ids above {LARGEST} can't be coded")
    group_of = np.repeat(np.arange(len(BASES), dtype=np.uint8), np.diff([*BASES, LARGEST + 1]))
    model = _Blocks(count, largest)
    low, width = np.zeros(count, np.uint64), np.full(count, (1 << 32) - 1, np.uint64)
    out, at = np.zeros((2 * sizes[0] + 2) * count, np.uint32), np.arange(count)

    def shift(n: int) -> None:
        """Move 16 bits out where the width has become narrow. A carry stays in the word until the end."""
        i = np.flatnonzero(width[:n] <= LOW)
        moved, place = low.take(i), at.take(i)
        out[place] = moved >> U16
        at[i] = place + count
        low[i] = (moved & LOW) << U16
        width[i] = width.take(i) << U16

    for t, n in enumerate(_active(sizes)):
        now = ids[t, :n]
        group = group_of.take(now)
        by_two, by_one = model.guesses(n)
        events = np.where(by_two == now, 0, np.where(by_one == now, 1, group + 2))
        start, size = model.interval(n, events)
        part = width[:n] // np.uint64(model.total)
        low[:n] += start * part
        width[:n] = size * part
        shift(n)
        grouped = events > 1
        step = width[:n] >> BITS.take(group) * grouped
        low[:n] += (now - BASES.take(group)).astype(np.uint64) * step * grouped
        width[:n] = step
        shift(n)
        model.learn(n, events, now)
    for _ in range(2):
        out[at] = low >> U16
        at += count
        low = (low & LOW) << U16
    out = out.reshape(-1, count)[:at.max() // count]  # the rest was never touched, and takes no memory until it is
    while (out > 0xFFFF).any():
        carry = out >> np.uint32(16)
        out &= np.uint32(0xFFFF)
        out[:-1] += carry[1:]
    words = np.ascontiguousarray(out.astype("<u2").T)
    return [words[i, :n].tobytes() for i, n in enumerate((at // count).tolist())]


def decode(coded: list[bytes], sizes: list[int], largest: int) -> list[np.ndarray]:
    """The ids of blocks coded together; ``largest`` as given to ``encode``."""
    sizes, count = np.array(sizes), len(coded)
    words = np.zeros((count, max(map(len, coded)) // 2 + 2), np.uint16)
    for i, b in enumerate(coded):
        words[i, :len(b) // 2] = np.frombuffer(b, "<u2")
    words = np.ascontiguousarray(words.T).reshape(-1).astype(np.uint64)
    model = _Blocks(count, largest)
    ids = np.zeros((sizes[0], count), np.uint32)
    code, width = words[:count] << U16 | words[count:2 * count], np.full(count, (1 << 32) - 1, np.uint64)
    at = np.arange(count) + 2 * count

    def shift(n: int) -> None:
        i = np.flatnonzero(width[:n] <= LOW)
        place = at.take(i)
        code[i] = code.take(i) << U16 | words.take(place)
        at[i] = place + count
        width[i] = width.take(i) << U16

    for t, n in enumerate(_active(sizes)):
        by_two, by_one = model.guesses(n)
        part = width[:n] // np.uint64(model.total)
        target = np.minimum(code[:n] // part, np.uint64(model.total - 1)).astype(np.uint16)
        events = np.argmax(model.counts[:n, 1:] > target[:, None], axis=1)
        start, size = model.interval(n, events)
        code[:n] -= start * part
        width[:n] = size * part
        shift(n)
        group = np.maximum(events - 2, 0)
        bits = BITS.take(group)
        step = width[:n] >> bits
        rest = code[:n] // step * (bits > 0)
        code[:n] -= rest * step
        width[:n] = step
        shift(n)
        now = np.where(events == 0, by_two, np.where(events == 1, by_one, BASES.take(group) + rest.astype(np.int64)))
        ids[t, :n] = now
        model.learn(n, events, now)
    ids = np.ascontiguousarray(ids.T)
    return [ids[i, :n] for i, n in enumerate(sizes)]
