"""Traversal of the lower levels of a signature tree, for one pair of tiles within a task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_FAN_OUT = 4
# Node pairs are tested in chunks of about this many bitmap words.
_CHUNK_WORDS = 1 << 18


class Tile(NamedTuple):
    """A batch of token sets. Set ``i`` has ``sizes[i]`` tokens, ``counts[i]`` of them in ``tokens``.

    Omitted tokens are unique to their set. Sets with the same label do not need to be compared.
    """

    sizes: np.ndarray
    counts: np.ndarray
    labels: np.ndarray
    tokens: np.ndarray


class _TreeLevel(NamedTuple):
    """One tree level: each node's OR-combined token bitmap and min/max statistics of its sets."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    most_shared: np.ndarray
    lowest_label: np.ndarray
    highest_label: np.ndarray

    def parents(self) -> _TreeLevel:
        group_starts = np.arange(0, len(self.bitmaps), _FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.minimum, np.maximum)
        return _TreeLevel(
            *[
                reducer.reduceat(values, group_starts)
                for reducer, values in zip(reducers, self)
            ]
        )


def find_similar_pairs(
    left: Tile, right: Tile, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs with Jaccard similarity of at least ``percent``, once each in a self-join.

    Both trees are traversed together, and a node pair is pruned when the upper bound on its overlap,
    derived from bitmaps and sizes, is too small. Each token has its own bit, so the bound equals the
    exact overlap at the leaves.
    """
    left_tree, right_tree = _build_trees(left, right)
    chunk_size = max(1, _CHUNK_WORDS // left_tree[0].bitmaps.shape[1])
    child_a, child_b = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    stack = [(len(left_tree) - 1, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        level, a, b = stack.pop()
        is_candidate = _is_candidate_pair(
            left_tree[level], a, right_tree[level], b, percent
        )
        a, b = a[is_candidate], b[is_candidate]
        if not level:
            yield a, b
            continue
        a = (a[:, None] * _FAN_OUT + child_a).ravel()
        b = (b[:, None] * _FAN_OUT + child_b).ravel()
        in_bounds = (a < len(left_tree[level - 1].bitmaps)) & (
            b < len(right_tree[level - 1].bitmaps)
        )
        should_visit = in_bounds & ((a <= b) | (left is not right))
        a, b = a[should_visit], b[should_visit]
        for start in range(0, len(a), chunk_size):
            stack.append(
                (
                    level - 1,
                    a[start : start + chunk_size],
                    b[start : start + chunk_size],
                )
            )


def spanning_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to at most one ``(node, root)`` edge per node, preserving connectivity."""
    nodes, edges = np.unique(np.stack([a, b]), return_inverse=True)
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]


def _is_candidate_pair(
    left: _TreeLevel, a: np.ndarray, right: _TreeLevel, b: np.ndarray, percent: int
) -> np.ndarray:
    overlap = np.bitwise_count(left.bitmaps[a] & right.bitmaps[b]).sum(
        axis=1, dtype=np.int64
    )
    overlap = np.minimum(overlap, np.minimum(left.most_shared[a], right.most_shared[b]))
    min_label = np.minimum(left.lowest_label[a], right.lowest_label[b])
    labels_differ = min_label < np.maximum(
        left.highest_label[a], right.highest_label[b]
    )
    threshold = percent * (left.smallest[a] + right.smallest[b])
    return labels_differ & ((100 + percent) * overlap >= threshold)


def _build_trees(left: Tile, right: Tile) -> tuple[list[_TreeLevel], list[_TreeLevel]]:
    """Build two trees of equal height, leaves first, over the tokens that a pair of sets can share."""
    if left is right:
        tokens, token_counts = np.unique(left.tokens, return_counts=True)
        left_tree = [_build_leaves(left, tokens[token_counts > 1])]
        right_tree = list(left_tree)
    else:
        distinct_tokens = [
            np.unique(tile.tokens, return_counts=True)[0] for tile in (left, right)
        ]
        vocabulary = np.intersect1d(*distinct_tokens, assume_unique=True)
        left_tree = [_build_leaves(left, vocabulary)]
        right_tree = [_build_leaves(right, vocabulary)]
    while max(len(left_tree[-1].bitmaps), len(right_tree[-1].bitmaps)) > 1:
        left_tree.append(left_tree[-1].parents())
        right_tree.append(right_tree[-1].parents())
    return left_tree, right_tree


def _build_leaves(tile: Tile, vocabulary: np.ndarray) -> _TreeLevel:
    bit_idx = np.searchsorted(vocabulary, tile.tokens)
    in_vocab = np.flatnonzero(bit_idx < len(vocabulary))
    in_vocab = in_vocab[vocabulary[bit_idx[in_vocab]] == tile.tokens[in_vocab]]
    set_idx = np.repeat(np.arange(len(tile.counts)), tile.counts)[in_vocab]
    bit_idx = bit_idx[in_vocab]
    bitmaps = np.zeros((len(tile.counts), len(vocabulary) // 64 + 1), np.uint64)
    # Tokens are unique within a set, so adding the masks is equivalent to a bitwise OR.
    masks = np.uint64(1) << (bit_idx % 64).astype(np.uint64)
    np.add.at(bitmaps.reshape(-1), set_idx * bitmaps.shape[1] + bit_idx // 64, masks)
    shared_counts = np.bincount(set_idx, minlength=len(tile.counts))
    return _TreeLevel(bitmaps, tile.sizes, shared_counts, tile.labels, tile.labels)
