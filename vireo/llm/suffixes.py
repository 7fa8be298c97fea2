"""Sorting the suffixes of a block, as far as a given depth."""

from __future__ import annotations

import numpy as np


def _ranks(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, bool]:
    """The order of the keys, the rank of each (equal for equal keys), and whether all differ.

    ``bits`` is the width of the largest key. Where key and position fit into
    64 bits together, sorting the pair is several times as fast as ``argsort``.
    """
    room = max(1, (len(keys) - 1).bit_length())
    if bits + room <= 64:
        pairs = np.sort((keys.astype(np.uint64) << np.uint64(room)) | np.arange(len(keys), dtype=np.uint64))
        order = (pairs & np.uint64((1 << room) - 1)).astype(np.int64)
        ordered = pairs >> np.uint64(room)
    else:
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
    new = np.concatenate(([False], ordered[1:] != ordered[:-1]))
    ranks = np.empty(len(keys), dtype=np.int64)
    ranks[order] = np.cumsum(new)
    return order, ranks, bool(new[1:].all())


def _doubled(ranks: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, bool]:
    width = max(1, (len(ranks) - 1).bit_length())
    return _ranks((ranks << width) | np.roll(ranks, -reach), 2 * width)


def sorted_rotations(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Order the rotations of ``symbols`` by at least their first ``depth`` symbols.

    Doubles the compared length each round. Also returns the ranks by the
    first 1, 2, 4, ... symbols; the last entry covers ``depth`` or all differ.
    """
    order, ranks, unique = _ranks(symbols, 64)
    levels = [ranks]
    reach = 1
    while reach < depth and not unique:
        order, ranks, unique = _doubled(ranks, reach)
        levels.append(ranks)
        reach *= 2
    return order, levels


def sorted_byte_rotations(data: np.ndarray, depth: int) -> np.ndarray:
    """Order the rotations of a byte string by at least their first ``depth`` bytes."""
    wrapped = np.concatenate((data, np.resize(data, 8)))
    eights = np.ndarray(len(data), dtype=">u8", buffer=wrapped, strides=(1,)).astype(np.uint64)
    reach = 5
    order, ranks, unique = _ranks(eights >> np.uint64(64 - 8 * reach), 8 * reach)
    while reach < depth and not unique:
        order, ranks, unique = _doubled(ranks, reach)
        reach *= 2
    return order
