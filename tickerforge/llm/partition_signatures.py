"""Signatures that any two sufficiently similar sets share.

Two sets with Jaccard similarity of at least ``percent`` % differ in at most
d elements, where d follows from their sizes. The universe of elements is
hashed into more segments than d differences can touch, so at least one
segment must hold the same elements in both sets (pigeonhole principle).
Each set is therefore indexed by the contents of its segments.

* Segments are laid out per band of set sizes, so that d fits the sets in it.
  A set near the upper end of its band is also indexed in the next band.
* A *wide* segment is also indexed with each one of its elements left out. It
  then still matches with one difference, so it counts as two segments.
* A segment with few elements costs many false candidates. The layout has
  some segments more than needed, and each set leaves out that many of its
  emptiest ones. Equal segments rank alike in both sets, so a match remains.

``Layout.of`` picks the number of wide segments and of spare ones per band by
expected cost: index entries plus the false candidates they bring.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

from tickerforge.llm.batches import mix

BAND_GROWTH = 1.15
# Chance that an element of a set also lies in an unrelated set of its band,
# and the cost of one false candidate in index entries.
SHARED_ELEMENT = 0.45
FALSE_CANDIDATE_COST = 40.0


class Layout(NamedTuple):
    segments: int
    wide: int
    spare: int

    @staticmethod
    @lru_cache(maxsize=None)
    def of(largest: int, percent: int) -> Layout:
        """The cheapest layout for sets of at most ``largest`` elements."""
        need = (100 - percent) * 2 * largest // (100 + percent) + 1
        best = None
        for wide_share in (0.0, 0.1, 0.25, 0.5, 1.0):
            for spare_share in (0.0, 0.15, 0.3):
                weight = need + int(need * spare_share)
                wide = int(weight / 2 * wide_share)
                exact = weight - 2 * wide
                spare = min(weight - need, exact)
                segments = wide + exact
                size = largest / segments
                # The emptiest segments weigh most; sparing them is worth their share.
                false = SHARED_ELEMENT ** size * (1 - min(0.9, 3 * spare / max(1, exact)))
                cost = (exact - spare) * (1 + FALSE_CANDIDATE_COST * false) + wide * (size + 1) * (
                    1 + FALSE_CANDIDATE_COST * SHARED_ELEMENT ** size)
                if best is None or cost < best[0]:
                    best = (cost, Layout(segments, wide, spare))
        return best[1]


@lru_cache(maxsize=None)
def band_tops(limit: int) -> np.ndarray:
    """Largest set size of each band, up to the band that holds ``limit``."""
    tops = [1]
    while tops[-1] < limit:
        tops.append(max(tops[-1] + 1, int(tops[-1] * BAND_GROWTH)))
    return np.array(tops)


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set of distinct 64-bit elements (none if it is empty)."""
    size = len(elements)
    if size == 0:
        return np.zeros(0, np.uint64)
    largest_partner = 100 * size // percent
    tops = band_tops(1 << (max(largest_partner, 2) - 1).bit_length())
    own, last = np.searchsorted(tops, [size, largest_partner])
    return np.concatenate([_in_band(elements, int(band), Layout.of(int(tops[band]), percent))
                           for band in range(own, last + 1)])


def _in_band(elements: np.ndarray, band: int, layout: Layout) -> np.ndarray:
    spread = mix(elements ^ np.uint64(band))
    segment = ((spread >> np.uint64(32)) * np.uint64(layout.segments) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(segment)
    counts = np.bincount(segment, minlength=layout.segments)
    total = np.zeros(layout.segments, np.uint64)
    filled = np.flatnonzero(counts)
    values = spread[order]
    total[filled] = np.add.reduceat(values, (np.cumsum(counts) - counts)[filled])
    name = mix(np.arange(layout.segments) + (band << 32))
    whole = mix(total ^ name)
    exact = np.arange(layout.wide, layout.segments)
    if layout.spare:
        # Ties are broken by content, which equal segments share.
        exact = exact[np.lexsort((whole[exact], counts[exact]))[layout.spare:]]
    if not layout.wide:
        return whole[exact]
    in_wide = segment[order] < layout.wide
    at = segment[order][in_wide]
    return np.concatenate([whole[exact], whole[:layout.wide], mix((total[at] - values[in_wide]) ^ name[at])])
