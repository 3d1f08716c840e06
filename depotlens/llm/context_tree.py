"""Context-tree weighting over bytes, from counts.

A byte is eight binary choices, and each of the 255 choices has a context tree of its own over the bytes before it.  Every
node estimates its choice by Krichevsky and Trofimov's rule.  The weight of a node against its children follows from how well
either describes the training text; both depend on counts alone, so counts gathered in any order give the exact mixture."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for positive x, by Stirling's series eight steps up."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5)
    product = x.copy()
    for k in range(1, 8):
        product *= x + k
    return series - np.log(product)


def _choices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zeros and ones seen at each binary choice, from byte counts (contexts x 256).  Choice i leads to 2i and 2i+1."""
    heap = np.zeros((len(counts), 512))
    heap[:, 256:] = counts
    for low in (128, 64, 32, 16, 8, 4, 2, 1):
        heap[:, low:2 * low] = heap[:, 2 * low:4 * low:2] + heap[:, 2 * low + 1:4 * low:2]
    return heap[:, 2::2], heap[:, 3::2]


def _block_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


class ContextTree:
    """The mixture over all depths, laid out for scoring: one row of 256 log10 probabilities per leaf."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        """levels: for depth 0, 1, ...: sorted contexts (their last byte lowest) and the counts of the bytes that follow.

        A context's parent must be there too.  Contexts that are missing below a parent share one leaf."""
        self.depth = len(levels) - 1
        first = np.cumsum([0, *(len(c) for c, _ in levels)])
        inner = int(first[self.depth])
        # Nodes 0 .. first[-1]-1 are the contexts in order; each inner one also has a leaf for all its missing children.
        total = int(first[-1]) + inner
        self.step = np.repeat(np.arange(total, dtype=np.int32)[:, None], 256, axis=1)
        self.step[:inner] = (first[-1] + np.arange(inner, dtype=np.int32))[:, None]
        rest, parents = [c.astype(np.float64) for _, c in levels], [np.zeros(0, np.int64)]
        for d in range(1, self.depth + 1):
            contexts, counts = levels[d]
            shift = 8 * (d - 1)
            parent = np.searchsorted(levels[d - 1][0], contexts & ((1 << shift) - 1))
            self.step[first[d - 1] + parent, contexts >> shift] = first[d] + np.arange(len(contexts))
            np.subtract.at(rest[d - 1], parent, counts)
            parents.append(parent)
        # Up the tree: how likely the training text is under each node and all that hangs below it.
        stop: list[np.ndarray] = [np.ones((len(c), 255)) for c, _ in levels]
        below = None
        for d in range(self.depth, -1, -1):
            here = _block_log_probability(*_choices(levels[d][1]))
            if d < self.depth:
                split = _block_log_probability(*_choices(rest[d]))
                np.add.at(split, parents[d + 1], below)
                both = np.logaddexp(here, split) - np.log(2)
                stop[d] = np.exp(here - np.log(2) - both)
                here = both
            below = here
        # Down the tree: the mixed estimate of each choice at every leaf.
        self.log10 = np.zeros((total, 256), np.float32)
        mixed, left = np.zeros((1, 255)), np.ones((1, 255))
        for d in range(self.depth + 1):
            if d:
                mixed, left = mixed[parents[d]], left[parents[d]]
            zeros, ones = _choices(levels[d][1])
            mixed = mixed + left * stop[d] * (ones + 0.5) / (zeros + ones + 1)
            left = left * (1 - stop[d])
            leaf, at = mixed, first[d]
            if d < self.depth:
                zeros, ones = _choices(rest[d])
                leaf, at = mixed + left * (ones + 0.5) / (zeros + ones + 1), first[-1] + first[d]
            self.log10[at:at + len(leaf)] = self._bytes(leaf)

    @staticmethod
    def _bytes(one: np.ndarray) -> np.ndarray:
        """log10 probability of each byte, from the probability of a one at each choice."""
        heap = np.zeros((len(one), 512))
        for low in (1, 2, 4, 8, 16, 32, 64, 128):
            p = one[:, low - 1:2 * low - 1]
            heap[:, 2 * low:4 * low:2] = heap[:, low:2 * low] + np.log10(1 - p)
            heap[:, 2 * low + 1:4 * low:2] = heap[:, low:2 * low] + np.log10(p)
        return heap[:, 256:]

    def score(self, padded: np.ndarray) -> np.ndarray:
        """log10 probability of every byte after the first `depth` ones, given the bytes before it."""
        n = len(padded) - self.depth
        node, step = np.zeros(n, np.int64), self.step.reshape(-1)
        for k in range(1, self.depth + 1):
            node <<= 8
            node += padded[self.depth - k:self.depth - k + n]
            node = step[node].astype(np.int64)
        node <<= 8
        node += padded[self.depth:]
        return self.log10.reshape(-1)[node]


def with_ends(raw: np.ndarray, rows: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts laid end to end with `depth` zero bytes before each and after the last, and where each text starts.

    The zero byte after a text is its end; those before it are the context of its first bytes."""
    sizes = np.diff(rows)
    starts = rows[:-1] + depth * np.arange(1, len(rows))
    padded = np.zeros(len(raw) + depth * len(rows), np.uint8)
    padded[np.arange(len(raw)) + np.repeat(depth * np.arange(1, len(rows)), sizes)] = raw
    return padded, starts


class Counts(NamedTuple):
    """Choices seen at one depth.  Keys are sorted: the context, then the choice in the lowest byte.

    Beside its own zeros and ones, a choice has those of its rare child contexts, and the log probability of the training
    text under all others."""
    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    rare_zeros: np.ndarray
    rare_ones: np.ndarray
    below: np.ndarray


class Nodes(NamedTuple):
    """Choices of one depth for scoring: the mixed estimate of a one so far, the weight left for longer contexts, and what
    rare contexts below estimate."""
    keys: np.ndarray
    mixed: np.ndarray
    left: np.ndarray
    rare: np.ndarray


def added_up(keys: np.ndarray, *columns: np.ndarray) -> Counts:
    """Sums of each column over equal keys."""
    distinct, place = np.unique(keys, return_inverse=True)
    return Counts(distinct, *(np.bincount(place, c, len(distinct)).astype(np.float64) for c in columns))


def _choice(grams: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Key and outcome of the k-th choice of each gram's last byte, given the bytes before it."""
    last = grams & 255
    return grams - last + ((256 | last) >> (8 - k)), (last >> (7 - k)) & 1


def _at_depth(keys: np.ndarray, depth: int) -> np.ndarray:
    return keys & ((1 << 8 * (depth + 1)) - 1)


def deepest_counts(grams: np.ndarray, n: np.ndarray) -> Counts:
    """The choices of all grams that were seen; n tells how often."""
    grams, n = grams[n > 0], n[n > 0]
    keys, ones = (np.concatenate(c) for c in zip(*(_choice(grams, k) for k in range(8))))
    n, none = np.tile(n, 8), np.zeros(len(keys))
    return added_up(keys, n * (1 - ones), n * ones, none, none, none)


def _weighed(level: Counts, deepest: bool, root: bool, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which contexts are seen `least` times, the log probability of the text under each choice, and its own estimate's weight."""
    head = np.flatnonzero(np.diff(level.keys >> 8, prepend=-1))  # every byte starts with choice 1, so it counts the context
    seen = (level.zeros + level.ones)[head]
    kept = np.repeat((seen >= least) | root, np.diff(np.append(head, len(level.keys))))
    here = _block_log_probability(level.zeros, level.ones)
    if deepest:
        return kept, here, np.ones(len(here))
    both = np.logaddexp(here, level.below + _block_log_probability(level.rare_zeros, level.rare_ones)) - np.log(2)
    return kept, both, np.exp(here - np.log(2) - both)


def parent_counts(level: Counts, depth: int, deepest: bool, least: int) -> Counts:
    """The choices one byte of context up, as far as this level's contexts tell."""
    kept, both, _ = _weighed(level, deepest, False, least)
    return added_up(_at_depth(level.keys, depth - 1), level.zeros, level.ones, np.where(kept, 0, level.zeros),
                    np.where(kept, 0, level.ones), np.where(kept, both, 0))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key is, and whether it is there at all."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def mixed_nodes(level: Counts, depth: int, deepest: bool, least: int, above: Nodes | None) -> Nodes:
    """The level ready for scoring, given the one above it (None at the root)."""
    kept, _, stop = _weighed(level, deepest, depth == 0, least)
    level, stop = Counts(*(c[kept] for c in level)), stop[kept]
    mixed, left = np.zeros(len(stop)), np.ones(len(stop))
    if above is not None:
        parent, _ = _find(above.keys, _at_depth(level.keys, depth - 1))
        mixed, left = above.mixed[parent], above.left[parent]
    return Nodes(level.keys, mixed + left * stop * (level.ones + 0.5) / (level.zeros + level.ones + 1), left * (1 - stop),
                 (level.rare_ones + 0.5) / (level.rare_zeros + level.rare_ones + 1))


def gram_scores(grams: np.ndarray, levels: list[Nodes]) -> np.ndarray:
    """log10 probability of each gram's last byte, given the bytes before it.  levels: for depth 0, 1, ..."""
    out = np.zeros(len(grams))
    for k in range(8):
        keys, ones = _choice(grams, k)
        chance, open_, mixed, left, rare = np.full(len(grams), 0.5), np.arange(len(grams)), 0.0, 1.0, 0.5
        for depth, level in enumerate(levels):
            wanted = _at_depth(keys[open_], depth)
            at, there = _find(level.keys, wanted)
            # A choice that a known context never met is even; an unknown context is as good as the rare ones.
            _, known = _find(level.keys, wanted - (wanted & 255) + 1)
            chance[open_] = mixed + left * np.where(known, 0.5, rare)
            open_, at = open_[there], at[there]
            mixed, left, rare = level.mixed[at], level.left[at], level.rare[at]
        chance[open_] = mixed
        out += np.log10(np.where(ones == 1, chance, 1 - chance))
    return out
