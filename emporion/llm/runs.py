"""Cuts texts into runs of byte windows that share an anchor.

A window is ``length`` consecutive bytes. Its anchor is the smallest
fingerprint among the ``anchor`` -byte strings inside it, so two equal windows
always have equal anchors, wherever they stand. Neighbouring windows mostly
share theirs; a run is a longest stretch of such windows. Runs are what the
passage index stores: about one for every (length - anchor) / 2 bytes.

Periodic text keeps one anchor for as long as it goes on. Its runs are cut, because
fingerprints modulo 2**64 fail on long strings: two that swap the same two blocks in
the Thue-Morse order, 1,024 of them, have equal ones. In a short run too few blocks fit.
"""

from __future__ import annotations

import numpy as np

#: Windows in a run, at most.
RUN_WINDOWS = 256
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(50).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the multiplier and of its inverse, modulo 2**64."""
    if len(_powers["up"]) <= n:
        size = 1 << int(n).bit_length()
        for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(32)
    return x


class Fingerprints:
    """Fingerprints of any substring of a byte array, from one running sum."""

    def __init__(self, data: np.ndarray):
        up, self._down = _power_tables(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=self._sums[1:])

    def fixed(self, length: int) -> np.ndarray:
        """Fingerprint of the ``length`` bytes from every position that has them."""
        n = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, in log2(width) passes."""
    have = 1
    n = len(x) - width + 1
    while have * 2 <= width:
        x = np.minimum(x[:-have], x[have:])
        have *= 2
    return np.minimum(x[:n], x[width - have : width - have + n])


def window_runs(data: np.ndarray, ends: np.ndarray, length: int, anchor: int):
    """Runs of the texts that lie one after another in ``data``; text i ends at ``ends[i]``.

    Returns (anchor fingerprint, content fingerprint, text number, start in
    ``data``, bytes covered) as arrays. A text shorter than a window has none.
    """
    if len(data) < length:
        empty = np.zeros(0, np.int64)
        return empty.astype(np.uint64), empty.astype(np.uint64), empty, empty, empty
    prints = Fingerprints(data)
    least = sliding_min(prints.fixed(anchor), length - anchor + 1)
    begins = np.concatenate(([0], ends[:-1]))
    cut = np.ones(len(least), bool)
    np.not_equal(least[1:], least[:-1], out=cut[1:])
    cut[begins[begins < len(least)]] = True
    first = np.flatnonzero(cut)
    text = np.searchsorted(ends, first, side="right")
    last = np.minimum(np.append(first[1:], len(least)), ends[text] - length + 1)
    keep = last > first
    first, last, text = first[keep], last[keep], text[keep]
    count = -(-(last - first) // RUN_WINDOWS)
    piece = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    first, last, text = (np.repeat(x, count) for x in (first, last, text))
    first = first + piece * RUN_WINDOWS
    last = np.minimum(last, first + RUN_WINDOWS)
    size = last - first + length - 1
    # Mixed once more, as smallest fingerprints crowd at the low end.
    return mix(least[first]), prints.between(first, first + size), text, first, size
