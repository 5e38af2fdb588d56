"""Repeated strings in a collection, from merged Burrows-Wheeler transforms.

The collection is cut into shards. Each shard's transform lists, for all its
suffixes in order, the symbols in front of them. To merge transforms, no suffix
is sorted again: an interleave says which shard each place of the merged order
comes from. It starts as shard after shard. One refinement step reads the
symbols in the current order and distributes the places by them, after which
the order is right for one more symbol. Places that still share a block after
``depth`` symbols have a common prefix of at least that length.

Symbols are taken two at a time, which halves the steps.
"""

from __future__ import annotations

import numpy as np

SHARD_BYTES = 1 << 14
# Bytes that UTF-8 can hold, numbered from 1; 0 ends a string. Two such numbers fit 16 bits.
VALID = [b for b in range(256) if b not in (0xC0, 0xC1) and b < 0xF5]
CODE = np.zeros(256, np.uint8)
CODE[VALID] = np.arange(1, len(VALID) + 1)
SYMBOLS = len(VALID) + 1


class Shard:
    """Order of the first ``depth`` symbols behind every place of some strings, and their transform.

    Each string is a circle closed by its end mark.
    """

    def __init__(self, data: np.ndarray, start: np.ndarray, size: np.ndarray, depth: int):
        loop = size + 1
        first = np.cumsum(loop) - loop
        string = np.repeat(np.arange(len(size)), loop)
        offset = np.arange(loop.sum()) - first[string]
        codes = np.zeros(len(offset), np.uint8)
        inside = offset < size[string]
        codes[inside] = CODE[data[start[string[inside]] + offset[inside]]]

        def step(places: np.ndarray, by: int) -> np.ndarray:
            return first[string[places]] + (offset[places] + by) % loop[string[places]]

        ahead, symbols = step(np.arange(len(codes)), 1), [codes]
        while len(symbols) < depth:
            symbols.append(symbols[-1][ahead])
        keys = np.stack(symbols, axis=1)
        order = np.argsort(np.ascontiguousarray(keys).view(f"S{depth}").ravel(), kind="stable")
        before = step(order, -2)
        self.first_symbol = codes[order]
        self.transform = codes[before].astype(np.uint16) * SYMBOLS + codes[step(before, 1)]
        self.string, self.offset = string[order], offset[order]


def _blocks(symbols: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Number the runs of places that agree on a symbol and on their earlier block."""
    edge = np.zeros(len(symbols), np.int32)
    edge[1:] = (symbols[1:] != symbols[:-1]) | (blocks[1:] != blocks[:-1])
    return np.cumsum(edge, dtype=np.int32)


def merge(shards: list[Shard], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all shards in merged order (as positions in their concatenation) and their blocks."""
    source = np.repeat(np.arange(len(shards)), [len(s.transform) for s in shards]).astype(np.uint16)
    transform = np.concatenate([s.transform for s in shards])
    blocks = np.zeros(len(source), np.int32)
    if depth % 2:
        symbols = np.concatenate([s.first_symbol for s in shards])
        order = np.argsort(symbols, kind="stable")
        source, blocks = source[order], _blocks(symbols[order], blocks)
    for _ in range(depth // 2):
        symbols = np.empty_like(transform)
        symbols[np.argsort(source, kind="stable")] = transform
        order = np.argsort(symbols, kind="stable")
        source, blocks = source[order], _blocks(symbols[order], blocks[order])
    places = np.empty(len(source), np.int64)
    places[np.argsort(source, kind="stable")] = np.arange(len(source))
    return places, blocks


def repeated_blocks(data: np.ndarray, start: np.ndarray, size: np.ndarray, depth: int):
    """String, offset and block of every place with ``depth`` bytes ahead; equal bytes share a block."""
    ends = np.cumsum(size)
    cuts = np.unique(np.concatenate(([0], np.searchsorted(ends, np.arange(SHARD_BYTES, ends[-1], SHARD_BYTES)), [len(size)])))
    shards = [Shard(data, start[a:b], size[a:b], depth) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    places, blocks = merge(shards, depth)
    string = np.concatenate([s.string + a for s, a in zip(shards, cuts[:-1], strict=True)])[places]
    offset = np.concatenate([s.offset for s in shards])[places]
    whole = offset + depth <= size[string]
    return string[whole], offset[whole], blocks[whole]
