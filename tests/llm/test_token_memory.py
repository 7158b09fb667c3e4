"""Memory that a worker needs to encode documents."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa

from strata.llm import range_coder, token_files


def test_coding_takes_few_bytes_for_each_id():
    ids = np.random.default_rng(3).zipf(1.3, 128 * range_coder.BLOCK) % 49_000
    blocks = list(ids.astype("<u4").reshape(128, -1))
    tracemalloc.start()
    coded = range_coder.encode(blocks, 49_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 22 * len(ids)
    assert all((a == b).all() for a, b in zip(blocks, range_coder.decode(coded, [range_coder.BLOCK] * 128, 49_000)))


def test_remembered_pieces_are_bounded():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY), encoding="utf-8") as f:
        words = token_files.WordIds(f.read())
    letters = "abcdefghijklmnop"
    for start in range(0, 400_000, 50_000):  # made-up words, all different
        some = ["".join(letters[n >> k & 15] for k in (0, 4, 8, 12, 16)) for n in range(start, start + 50_000)]
        words.ids(pa.array([" ".join(some)]))
    assert len(words.pieces) < 350_000
