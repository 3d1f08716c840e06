"""Canonical Huffman coding of token ids with a limit on code length, as array operations."""

from __future__ import annotations

import numpy as np

STRIDE = 256  # ids between two bit-offset checkpoints


def code_lengths(counts: np.ndarray, longest: int = 16) -> np.ndarray:
    """Best code length of each symbol under the limit, by package-merge; 0 for symbols that never occur.

    The limit grows where the symbols would not fit it."""
    used = np.flatnonzero(counts)
    out = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        out[used] = 1
        return out
    longest = max(longest, int(np.ceil(np.log2(len(used)))))
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    levels, merged, leaf = [], weights, np.ones(len(used), bool)
    for _ in range(longest - 1):
        levels.append(leaf)
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        merged, leaf = both[order], order < len(weights)
    levels.append(leaf)
    taken, lengths = 2 * len(used) - 2, np.zeros(len(used), np.int64)
    for leaf in reversed(levels):
        leaves = int(leaf[:taken].sum())
        lengths[:leaves] += 1
        taken = 2 * (taken - leaves)
    out[used] = lengths
    return out


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol: the lengths alone determine them."""
    codes = np.zeros(len(lengths), np.uint64)
    code, before = 0, 0
    for n in range(1, int(lengths.max(initial=0)) + 1):
        code <<= n - before
        same = np.flatnonzero(lengths == n)
        codes[same] = code + np.arange(len(same), dtype=np.uint64)
        code, before = code + len(same), n
    return codes


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """For every bit string of the longest length: the symbol it begins with, above its code length in 5 bits."""
    width = int(lengths.max(initial=1))
    table = np.zeros(1 << width, np.int64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    filled = np.repeat(order << 5 | lengths[order], 1 << (width - lengths[order].astype(np.int64)))
    table[:len(filled)] = filled
    return table, width


def encode(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The coded bits of a block, and the bit offset of every STRIDE-th id."""
    if not len(ids):
        return b"", np.zeros(0, np.int64)
    size = lengths[ids].astype(np.int64)
    end = np.cumsum(size)
    start = end - size
    word, shift = start >> 5, (64 - (start & 31) - size).astype(np.uint64)
    value = codes[ids] << shift
    first = np.flatnonzero(np.diff(word, prepend=-1))
    out = np.zeros((int(end[-1]) >> 5) + 3, np.uint32)
    out[word[first]] |= np.bitwise_or.reduceat((value >> np.uint64(32)).astype(np.uint32), first)
    out[word[first] + 1] |= np.bitwise_or.reduceat(value.astype(np.uint32), first)
    return out.astype(">u4").tobytes(), start[::STRIDE]


def decode(payload: bytes, checkpoints: np.ndarray, count: int, table: np.ndarray, width: int) -> np.ndarray:
    """The ids of a block.  All checkpoints are followed side by side, one table look-up per step."""
    words = np.frombuffer(payload, ">u4").astype(np.uint64)
    at = checkpoints.astype(np.int64).copy()
    out = np.zeros((len(at), STRIDE), np.int64)
    last = (len(words) - 2) * 32
    for step in range(min(STRIDE, count)):
        word = at >> 5
        window = words[word] << np.uint64(32) | words[word + 1]
        found = table[(window >> (64 - width - (at & 31)).astype(np.uint64)).astype(np.int64) & ((1 << width) - 1)]
        out[:, step] = found >> 5
        at = np.minimum(at + (found & 31), last)
    return out.reshape(-1)[:count]
