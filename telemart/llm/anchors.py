"""Cutting texts so that equal long strings are cut alike, wherever they stand.

Of all short strings inside a window of ``length`` bytes, the one with the least hash is its anchor.
That choice depends on the window's bytes only, so equal windows have equal anchors at equal places.
Neighbouring windows mostly share an anchor; such a run of windows is one stretch of text.
"""

from __future__ import annotations

import numpy as np

PLACE_BITS = 20  # texts are cut in parts of at most 2 ** PLACE_BITS bytes
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)


class Stretches:
    """Finds the stretches of texts for windows of ``length`` bytes and anchors of ``anchor`` bytes."""

    def __init__(self, length: int, anchor: int):
        self.length, self.anchor = length, anchor
        size = (1 << PLACE_BITS) + 1
        self.powers = np.full(size, BASE, np.uint64)
        self.inverse = np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
        for row in (self.powers, self.inverse):
            row[0] = 1
            np.cumprod(row, out=row)

    def find(self, text: bytes) -> np.ndarray:
        """Rows (start, windows, place of the anchor, hash of the anchor, hash of the stretch).

        A stretch holds the windows that start at ``start`` and the following bytes, ``windows`` in all.
        """
        step = (1 << PLACE_BITS) - self.length + 1
        parts = [self._find(text[i : i + (1 << PLACE_BITS)], i) for i in range(0, len(text) - self.length + 1, step)]
        return np.concatenate(parts, axis=1) if parts else np.empty((5, 0), np.int64)

    def _find(self, text: bytes, offset: int) -> np.ndarray:
        n, width = len(text), self.length - self.anchor + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * self.powers[:n], out=sums[1:])
        hashes = (sums[self.anchor :] - sums[: n + 1 - self.anchor]) * self.inverse[: n + 1 - self.anchor]
        hashes ^= hashes >> np.uint64(32)
        hashes *= MIX
        places = np.arange(len(hashes), dtype=np.uint64)
        ranked = (hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | places
        # least value of every ``width`` neighbours: least to the end of a block, and from its start
        padded = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max)
        padded[: len(ranked)] = ranked
        blocks = padded.reshape(-1, width)
        to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        from_start = np.minimum.accumulate(blocks, axis=1).ravel()
        windows = n - self.length + 1
        least = np.minimum(to_end[:windows], from_start[width - 1 : width - 1 + windows])
        starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        counts = np.diff(np.append(starts, windows))
        anchors = (least[starts] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        whole = (sums[starts + counts + self.length - 1] - sums[starts]) * self.inverse[starts]
        return np.stack([starts + offset, counts, anchors + offset, hashes[anchors].view(np.int64), whole.view(np.int64)])
