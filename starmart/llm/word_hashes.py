"""64-bit hashes of all words of an Arrow batch of texts, without a Python loop over words.

A word's hash is a polynomial of its bytes. Running sums of ``byte * BASE^place``
give every word's polynomial as a difference of two sums, moved to place 0 by the
inverse power. All arithmetic wraps at 64 bits, where an odd base has an inverse.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
BLOCK = 1 << 20
SPACES = b" \t\n\x0b\x0c\r"
PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of the input over the whole word."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def word_hashes(texts: pa.Array, separators: bytes = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """The words' hashes, text after text, and ``ends``: text i has words ``ends[i]`` to ``ends[i + 1]``.

    Words are runs of bytes outside ``separators``, with A to Z in lower case; a null text has none.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    size = int(edges[-1] - edges[0])
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(edges), np.int64)
    raw = np.frombuffer(data, np.uint8, size, int(edges[0]))
    edges = edges - edges[0]
    table = np.ones(256, bool)
    table[list(separators)] = False
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)

    inside = table[raw]
    cut = np.zeros(size + 1, bool)  # where a text begins, so that no word runs on into the next text
    cut[edges] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:size]
    ends[:-1] &= ~inside[1:] | cut[1:size]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1

    hashes = np.empty(len(begins), np.uint64)
    firsts = np.unique(np.append(np.searchsorted(begins, np.arange(0, size, BLOCK)), len(begins)))
    longest = max((int(ends[b - 1] - begins[a]) for a, b in zip(firsts[:-1], firsts[1:], strict=True)), default=0)
    up = _powers(BASE, longest + 1)
    down = _powers(np.uint64(pow(int(BASE), -1, 1 << 64)), longest + 1)
    for a, b in zip(firsts[:-1], firsts[1:], strict=True):
        start = begins[a]
        part = lower[raw[start : ends[b - 1]]] + np.uint64(1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * up[: len(part)], dtype=np.uint64)])
        at = begins[a:b] - start
        hashes[a:b] = (sums[ends[a:b] - start] - sums[at]) * down[at]
    return mixed(hashes), np.searchsorted(begins, edges)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each word on; the last ``width - 1`` words begin none."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = total * BASE + words[i : len(words) - width + 1 + i]
    return mixed(total)


def long_lists(lists: list[np.ndarray]) -> pa.Array:
    """An Arrow column of lists of long."""
    ends = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)]).astype(np.int32)
    values = np.concatenate(lists) if lists else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))
