"""Suffix arrays and an FM-index over integer codes, in NumPy.

Code 0 separates sequences; each separator counts as a symbol of its own, smaller than any other
code, so no match crosses one. All searches take many patterns at once.
"""

from __future__ import annotations

import numpy as np


def suffix_order(keys: np.ndarray, known: int = 1) -> np.ndarray:
    """The place of each suffix in sorted order, by prefix doubling.

    ``keys`` orders the suffixes by their first ``known`` symbols. Suffixes whose order is settled
    take no part in later rounds.
    """
    n = len(keys)
    place = np.zeros(n, np.int64)
    open_, key = np.arange(n), keys
    length = known
    while len(open_):
        by = np.argsort(key)
        open_, key = open_[by], key[by]
        old = place[open_]  # first place of the group that each was in
        new_group = np.ones(len(open_), bool)
        new_group[1:] = old[1:] != old[:-1]
        first = np.ones(len(open_), bool)
        first[1:] = new_group[1:] | (key[1:] != key[:-1])
        at = np.arange(len(open_))
        group = np.maximum.accumulate(np.where(new_group, at, 0))
        sub = np.maximum.accumulate(np.where(first, at, 0))
        place[open_] = old + sub - group
        alone = first.copy()
        alone[:-1] &= first[1:]
        open_ = np.sort(open_[~alone])
        after = open_ + length
        key = place[open_] * (n + 1) + np.where(after < n, place[np.minimum(after, n - 1)] + 1, 0)
        length *= 2
    return place


class FMIndex:
    """Counts and finds patterns in a text of codes from 0 (separator) to ``top``."""

    def __init__(self, codes: np.ndarray, top: int, sample: int = 8):
        n = len(codes)
        ends = codes == 0
        place = suffix_order(np.where(ends, np.cumsum(ends), codes + ends.sum()))
        suffixes = np.empty(n, np.int64)
        suffixes[place] = np.arange(n)
        self.last = codes[suffixes - 1]  # the Burrows-Wheeler transform
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=top + 1))])
        # Wavelet matrix: for each bit from the top, ones before each place, and the zeros' count.
        self.levels, rest = [], self.last
        for bit in range(max(1, int(top).bit_length()) - 1, -1, -1):
            ones = (rest >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), n - ones.sum()))
            rest = np.concatenate([rest[~ones], rest[ones]])
        # Suffix positions are kept at every ``sample``-th code and at each sequence's start.
        kept = suffixes % sample == 0
        kept |= self.last == 0
        self.kept, self.positions = kept, suffixes[kept]
        self.kept_before = np.cumsum(kept) - 1

    def rank(self, codes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each code comes before its place in the transform."""
        low, high = np.zeros_like(places), places
        for bit, ones, zeros in self.levels:
            up = (codes >> bit & 1).astype(bool)
            low = np.where(up, zeros + ones[low], low - ones[low])
            high = np.where(up, zeros + ones[high], high - ones[high])
        return high - low

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(pattern, position) of every occurrence. Row i of ``patterns`` holds ``lengths[i]``
        codes, none of them 0, at its right end."""
        rows = np.arange(len(patterns))
        low, high = np.zeros(len(rows), np.int64), np.full(len(rows), len(self.last))
        width = patterns.shape[1]
        for step in range(width):
            going = (lengths[rows] > step) & (low < high)
            done = (lengths[rows] <= step) & (low < high)
            codes = patterns[rows, width - 1 - step]
            base = self.smaller[codes]
            low = np.where(done, low, base + self.rank(codes, low))
            high = np.where(done, high, base + self.rank(codes, high))
            keep = (going | done) & (low < high)
            rows, low, high = rows[keep], low[keep], high[keep]
        counts = high - low
        found = np.repeat(rows, counts)
        places = (np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts))
        return found, self._locate(places)

    def _locate(self, places: np.ndarray) -> np.ndarray:
        """Walk back through the text from each place to one whose position is kept."""
        out, at, steps = np.empty(len(places), np.int64), np.arange(len(places)), 0
        while len(at):
            here = self.kept[places]
            out[at[here]] = self.positions[self.kept_before[places[here]]] + steps
            at, places = at[~here], places[~here]
            codes = self.last[places]
            places = self.smaller[codes] + self.rank(codes, places)
            steps += 1
        return out
