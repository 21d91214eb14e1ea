"""Exact Jaccard similarity self-join over documents' word shingles, using signature trees.

Each tree node stores the bitwise OR of the token bitmaps below it and their size range. Two trees
are traversed together, and a node pair is pruned when the upper bound on its overlap is too small.
Spark traverses the upper levels with joins; the remaining pairs of *tiles* are searched further
inside tasks (``signature_tree``).

Bitmaps over a whole corpus would saturate, so three lossless steps first partition it into a forest:

* A document with too many unique shingles cannot match any other, and gets no leaf.
* Documents with identical shingle sets share one leaf.
* Similar sets must share one of their rarest shingles (prefix filtering). Sets connected by such
  shingles form a tree.

Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallytree.errors import InputError
from tallytree.llm import arrays, corpus
from tallytree.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus
from tallytree.llm.components import connected_components, merge_components, with_root
from tallytree.llm.signature_tree import Tile, find_similar_pairs, spanning_edges
from tallytree.llm.steps import outcome, materialize, with_running_total
from tallytree.operators.joins import null_safe_join

# Children per node and bitmap width for the tree levels that Spark traverses.
_FAN_OUT, _NODE_BITS = 8, 1 << 16
# Tokens per leaf slot: a set occupies ceil(tokens / _LEAF_TOKENS) slots in its tile.
_LEAF_TOKENS = 1024

_SETS_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "row": pa.int32(),
        "order": pa.int64(),
        "digest": pa.int64(),
        "size": pa.int64(),
        "leaf": pa.int64(),
        "tokens": pa.binary(),
        "rarest": pa.list_(pa.int64()),
    }
)
_EDGES_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


@dataclass(frozen=True)
class JaccardConfig:
    """Join settings. Documents match if their shingles' Jaccard index is at least ``percent`` / 100.

    ``tile_leaves`` and ``block_bytes`` bound per-task memory and do not affect the result.
    """

    percent: int = 80
    shingle_words: int = 5
    tile_leaves: int = 256
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.tile_leaves) < 1:
            raise InputError(f"{self} is out of range")


class SimilarityJoinResult(NamedTuple):
    """``members`` has columns ``(doc_id, class_id)``; ``pairs`` has ``(class_a, class_b)``."""

    members: DataFrame
    pairs: DataFrame


def find_similarity_groups(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, component_size)`` for every row.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle width
    yields one shingle; a null text or one without words yields none and never matches.
    ``component_id`` is the smallest id in the connected component, with null ids ordered last.

    Every row is a separate document regardless of its id, so duplicate rows match each other. Other
    columns are ignored, and empty input produces an empty result.
    """
    blocks = BlockedCorpus(docs.select("doc_id", "text"), config.block_bytes)
    grouped = outcome(docs.sparkSession, lambda: _assign_components(blocks, config))
    return grouped.select(
        _sort_key_to_id("order").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        _sort_key_to_id("first.order").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, in each group from ``find_similarity_groups``."""
    blocks = BlockedCorpus(docs, config.block_bytes)
    grouped = outcome(docs.sparkSession, lambda: _assign_components(blocks, config))
    duplicates = grouped.where(_row_key() > F.col("first")).select("block", "row")
    keep_col = corpus.unique_column_name(docs, "stays")

    def flag_rows_to_keep(block: Block, dropped: pa.Table) -> pa.Table:
        return pa.table(
            {keep_col: ~np.isin(np.arange(len(block.order)), dropped["row"].to_numpy())}
        )

    return (
        blocks.annotate(
            duplicates, flag_rows_to_keep, pa.schema({keep_col: pa.bool_()})
        )
        .where(keep_col)
        .drop(keep_col)
    )


def similarity_join(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> SimilarityJoinResult:
    """Return all similar pairs of classes, where a class is the documents with the same shingle set.

    A class is identified by its smallest id, and ``class_a`` is the smaller of a pair. Rows are
    handled as in ``find_similarity_groups``, but the number of pairs is quadratic in cluster size.
    """
    sets = _build_shingle_sets(
        BlockedCorpus(docs.select("doc_id", "text"), config.block_bytes), config
    )
    candidates = sets.where("leaf IS NOT NULL")
    class_ids = materialize(
        candidates.groupBy("leaf").agg(F.min("order").alias("name"))
    )
    tiles = _build_tiles(
        _build_leaves(sets).withColumn("label", F.col("leaf")), "hint", config
    )
    edges = _find_edges(
        tiles, _find_candidate_tile_pairs(tiles, config), config, spanning=False
    )
    for side in ("a", "b"):
        edges = edges.join(class_ids.toDF(side, f"name_{side}"), side)
    endpoints = F.least("name_a", "name_b"), F.greatest("name_a", "name_b")
    candidate_members = candidates.join(class_ids, "leaf").select("order", "name")
    members = candidate_members.union(
        sets.where("leaf IS NULL").select("order", "order")
    )
    return SimilarityJoinResult(
        members.select(
            _sort_key_to_id("order").alias("doc_id"),
            _sort_key_to_id("name").alias("class_id"),
        ),
        edges.select(
            _sort_key_to_id(endpoints[0]).alias("class_a"),
            _sort_key_to_id(endpoints[1]).alias("class_b"),
        ),
    )


def _sort_key_to_id(sort_key: Column | str) -> Column:
    return F.nullif(sort_key, F.lit(corpus.MAX_ID))


def _row_key() -> Column:
    return F.struct("order", "digest", "row")


def _assign_components(blocks: BlockedCorpus, config: JaccardConfig) -> DataFrame:
    """Annotate each row with its component's smallest row key (``first``) and size."""
    sets = _build_shingle_sets(blocks, config)
    rows = sets.drop("tokens", "rarest")
    forest = _find_components(_build_leaves(sets), config)
    rooted = with_root(rows.where("leaf IS NOT NULL"), forest, "leaf", "root")
    groups = rooted.groupBy("root").agg(
        F.min(_row_key()).alias("first"), F.count("*").alias("component_size")
    )
    singletons = rows.where("leaf IS NULL").withColumns(
        {"first": _row_key(), "component_size": F.lit(1)}
    )
    return null_safe_join(rooted, groups, ["root"]).drop("root").unionByName(singletons)


def _build_shingle_sets(blocks: BlockedCorpus, config: JaccardConfig) -> DataFrame:
    width = config.shingle_words
    percent = config.percent
    counts = blocks.count(lambda block: _compute_block_shingles(block, width)[0])
    return materialize(
        blocks.visit(counts, partial(_summarize_sets, width, percent), _SETS_SCHEMA)
    )


def _build_leaves(sets: DataFrame) -> DataFrame:
    """Return the distinct sets that share a rare shingle with another set, each with its ``tree``."""
    distinct_sets = sets.where("leaf IS NOT NULL").select(
        "leaf", "size", "tokens", "rarest"
    )
    distinct_sets = materialize(distinct_sets.dropDuplicates(["leaf"]))
    postings = distinct_sets.select(
        F.col("leaf").alias("a"), F.explode("rarest").alias("token")
    )
    token_stats = postings.groupBy("token").agg(
        F.min("a").alias("b"), F.count("*").alias("holders")
    )
    forest = connected_components(
        null_safe_join(postings, token_stats.where("holders > 1"), ["token"])
    )
    trees = forest.union(forest.select("root", "root").distinct()).toDF("leaf", "tree")
    # Sets with the same smallest rare shingle are likely to be similar, so use it as a sort hint.
    return (
        distinct_sets.withColumn("hint", F.array_min("rarest"))
        .drop("rarest")
        .join(trees, "leaf")
    )


def _find_components(leaves: DataFrame, config: JaccardConfig) -> DataFrame:
    """Find the connected components of the leaves without enumerating the edges within each one.

    Each tile is first compared with itself and the next tile. This fully covers a small tree, and
    merges a cluster of near-duplicates in linear time. Larger trees are then rebuilt in component
    order and traversed top-down, skipping node pairs that lie within a single component.
    """
    tiles = _build_tiles(leaves.withColumn("label", F.col("leaf")), "hint", config)
    same_and_next_tile = F.explode(F.array("tile", F.col("tile") + 1))
    adjacent_pairs = tiles.select(
        "tree", F.col("tile").alias("a"), same_and_next_tile.alias("b")
    )
    forest = connected_components(_find_edges(tiles, adjacent_pairs, config))

    large_tree_leaves = tiles.where("last_tile > 1").select("tree", F.inline("leaves"))
    if large_tree_leaves.isEmpty():
        return forest
    tiles = _build_tiles(
        with_root(large_tree_leaves, forest, "leaf", "label"), "label", config
    )
    return merge_components(
        forest, _find_edges(tiles, _find_candidate_tile_pairs(tiles, config), config)
    )


def _build_tiles(leaves: DataFrame, sort_col: str, config: JaccardConfig) -> DataFrame:
    """Sort each tree's leaves by ``sort_col`` and size, and split them into numbered tiles."""
    leaves = materialize(leaves)
    slot_count = F.ceil(F.octet_length("tokens") / (8 * _LEAF_TOKENS))
    leaf_slots = leaves.select(
        "tree", sort_col, "size", "leaf", slot_count.alias("room")
    )
    tile_assignments = with_running_total(
        leaf_slots, ["tree"], [sort_col, "size", "leaf"], "room"
    ).select(
        "leaf",
        F.floor(F.col("preceding") / config.tile_leaves).alias("tile"),
        F.floor((F.col("total") - 1) / config.tile_leaves).alias("last_tile"),
    )
    members = F.collect_list(F.struct("leaf", "label", "size", "tokens"))
    tiles = leaves.join(tile_assignments, "leaf").groupBy("tree", "tile", "last_tile")
    return materialize(tiles.agg(members.alias("leaves")))


def _find_candidate_tile_pairs(tiles: DataFrame, config: JaccardConfig) -> DataFrame:
    """Self-join each tree top-down and return the tile pairs ``(tree, a, b)`` left after pruning."""
    last_tile = tiles.agg(F.max("tile")).first()[0] or 0
    levels = [materialize(_build_tile_nodes(tiles))]
    while _FAN_OUT ** len(levels) <= last_tile:
        levels.append(materialize(_build_parent_nodes(levels[-1])))

    pairs = tiles.where("tile = 0").select(
        "tree", F.lit(0).alias("a"), F.lit(0).alias("b")
    )
    for nodes in reversed(levels):
        for side in ("a", "b"):
            first_child = F.col(side).cast("long") * _FAN_OUT
            children = pairs.withColumn(
                side, F.explode(F.sequence(first_child, first_child + _FAN_OUT - 1))
            )
            side_nodes = nodes.select("tree", "number", F.struct("*")).toDF(
                "tree", side, f"of_{side}"
            )
            pairs = children.join(side_nodes, ["tree", side])
        candidates = pairs.where("a <= b").where(
            _is_candidate_pair(F.col("of_a"), F.col("of_b"), config)
        )
        pairs = materialize(candidates.select("tree", "a", "b"))
    return pairs


def _build_tile_nodes(tiles: DataFrame) -> DataFrame:
    signature_udf = F.arrow_udf(
        _compute_signatures, "bitmap array<long>, collisions long, most_shared long"
    )
    nodes = tiles.select(
        "tree",
        F.col("tile").alias("number"),
        F.array_min("leaves.size").alias("smallest"),
        F.array_min("leaves.label").alias("lowest_label"),
        F.array_max("leaves.label").alias("highest_label"),
        "leaves.tokens",
    )
    return corpus.with_struct_fields(nodes, signature_udf("tokens")).drop("tokens")


def _build_parent_nodes(nodes: DataFrame) -> DataFrame:
    def merge_bitmaps(left: Column, right: Column) -> Column:
        return F.zip_with(left, right, lambda x, y: x.bitwiseOR(y))

    empty_bitmap = F.array_repeat(F.lit(0).cast("long"), _NODE_BITS // 64)
    return nodes.groupBy(
        "tree", F.floor(F.col("number") / _FAN_OUT).alias("number")
    ).agg(
        F.aggregate(F.collect_list("bitmap"), empty_bitmap, merge_bitmaps).alias(
            "bitmap"
        ),
        *[F.min(name).alias(name) for name in ("smallest", "lowest_label")],
        *[
            F.max(name).alias(name)
            for name in ("most_shared", "highest_label", "collisions")
        ],
    )


def _is_candidate_pair(a: Column, b: Column, config: JaccardConfig) -> Column:
    """Check whether two nodes can contain a match. ``collisions`` accounts for tokens sharing a bit."""
    popcounts = F.zip_with(
        a.bitmap, b.bitmap, lambda x, y: F.bit_count(x.bitwiseAND(y))
    )
    shared_bits = F.aggregate(popcounts, F.lit(0), lambda acc, count: acc + count)
    max_overlap = F.least(
        shared_bits + F.least(a.collisions, b.collisions), a.most_shared, b.most_shared
    )
    lowest_label = F.least(a.lowest_label, b.lowest_label)
    spans_components = lowest_label < F.greatest(a.highest_label, b.highest_label)
    threshold = config.percent * (a.smallest + b.smallest)
    return spans_components & ((100 + config.percent) * max_overlap >= threshold)


def _find_edges(
    tiles: DataFrame, pairs: DataFrame, config: JaccardConfig, spanning: bool = True
) -> DataFrame:
    """Find similarity edges within the tile pairs; if ``spanning``, only enough to preserve connectivity."""
    tile_leaves = tiles.select("tree", "tile", "leaves")
    self_pairs = tile_leaves.toDF("tree", "a", "of_a").join(
        pairs.where("a = b"), ["tree", "a"]
    )
    cross_pairs = pairs.where("a != b")
    for side in ("b", "a"):
        cross_pairs = cross_pairs.join(
            tile_leaves.toDF("tree", side, f"of_{side}"), ["tree", side]
        )
    all_pairs = self_pairs.unionByName(cross_pairs, allowMissingColumns=True).select(
        "of_a", "of_b"
    )
    search = partial(_search_tiles, config.percent, spanning)
    return all_pairs.mapInArrow(search, from_arrow_schema(_EDGES_SCHEMA))


def _compute_block_shingles(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sorted distinct shingle hashes as a flat array, along with the row offsets."""
    data = np.frombuffer(block.texts.data.tobytes().lower(), np.uint8)
    words = arrays.split_words(block.texts)
    word_hashes = arrays.hash_byte_ranges(data, words.starts, words.ends - words.starts)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that a short one still fills a shingle and none extends into the next text.
    padded = np.insert(word_hashes, np.repeat(words.bounds[1:], width), 0)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts, row_idx = arrays.expand_ranges(
        words.bounds[:-1] + width * np.arange(len(word_counts)), shingle_counts
    )
    shingles = np.ones(len(starts), np.uint64)
    for offset in range(width):
        shingles = arrays.mix64(shingles ^ padded[starts + offset])
    for start, end in pairwise(arrays.lengths_to_offsets(shingle_counts)):
        shingles[start:end].sort()
    is_distinct = arrays.changes(shingles, row_idx)
    return shingles[is_distinct], arrays.lengths_to_offsets(
        np.bincount(row_idx[is_distinct], minlength=len(shingle_counts))
    )


def _summarize_sets(
    width: int, percent: int, block: Block, answers: pa.Table
) -> pa.Table:
    """Compute each row's set size and, if it can match, its leaf id, shared shingles and rarest ones."""
    shingles, offsets = _compute_block_shingles(block, width)
    doc_freqs = block.counts(shingles, answers)
    sizes = np.diff(offsets)
    min_overlap = np.maximum(-(-percent * sizes // 100), 1)
    slack = np.diff(arrays.lengths_to_offsets(doc_freqs > 1)[offsets]) - min_overlap
    leaves, tokens, rarest = ([None] * len(sizes) for _ in range(3))
    for row in np.flatnonzero(slack >= 0):
        row_shingles, row_freqs = (
            values[offsets[row] : offsets[row + 1]] for values in (shingles, doc_freqs)
        )
        shared = row_shingles[row_freqs > 1]
        by_rarity = np.argsort(row_freqs[row_freqs > 1], kind="stable")
        leaves[row], tokens[row] = arrays.digest(row_shingles) - 2**63, shared.tobytes()
        rarest[row] = shared[by_rarity[: slack[row] + 1]].view(np.int64)
    key_columns = np.arange(len(sizes)), block.order, block.rows["digest"]
    return block.table(_SETS_SCHEMA, *key_columns, sizes, leaves, tokens, rarest)


def _compute_signatures(tiles: pa.Array) -> pa.Array:
    """Compute each tile's bitmap and the maximum bit-collision and token counts across its sets."""
    bitmaps, collisions, most_shared = [], [], []
    for tile in tiles:
        tokens, offsets = arrays.unpack(tile.values, np.uint64)
        bits = (tokens % _NODE_BITS).astype(np.int64)
        bitmaps.append(
            np.packbits(np.bincount(bits, minlength=_NODE_BITS) > 0).view(np.int64)
        )
        set_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        is_collision = ~arrays.changes(np.sort(set_idx * _NODE_BITS + bits))
        collisions.append(np.bincount(set_idx[is_collision], minlength=1).max())
        most_shared.append(np.diff(offsets).max())
    field_names = ["bitmap", "collisions", "most_shared"]
    return pa.StructArray.from_arrays([bitmaps, collisions, most_shared], field_names)


def _search_tiles(
    percent: int, spanning: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch_edges = [np.zeros((2, 0), np.int64)]
        for left, right in zip(*batch.columns):
            left_ids, left_tile = _read_tile(left.values)
            right_ids, right_tile = (
                _read_tile(right.values) if right.is_valid else (left_ids, left_tile)
            )
            edges = [
                [left_ids[a], right_ids[b]]
                for a, b in find_similar_pairs(left_tile, right_tile, percent)
            ]
            if edges:
                batch_edges.append(
                    spanning_edges(*np.hstack(edges)) if spanning else np.hstack(edges)
                )
        yield pa.record_batch(list(np.hstack(batch_edges)), schema=_EDGES_SCHEMA)


def _read_tile(leaves: pa.StructArray) -> tuple[np.ndarray, Tile]:
    leaf, label, size, packed_tokens = leaves.flatten()
    tokens, offsets = arrays.unpack(packed_tokens, np.uint64)
    return leaf.to_numpy(), Tile(
        size.to_numpy(), np.diff(offsets), label.to_numpy(), tokens
    )
