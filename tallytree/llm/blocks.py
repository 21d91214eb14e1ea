"""Block partitioning for operators that need a corpus-wide lookup for every word or byte.

One row per word would make the shuffles many times larger than the text. Instead, each task takes
a block of documents, pre-aggregates its keys, and shuffles them to their buckets as packed arrays.
The results are routed back to the block, where a position is just an offset. Within one query the
texts are shuffled only once, regardless of how many passes are made over the blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallytree.llm import arrays, corpus

BLOCK_BYTES = 4 << 20
# Counts saturate at this value. They are only used to distinguish rare keys from common ones.
MAX_COUNT = np.iinfo(np.uint16).max
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

_ROUTING_FIELDS = {"block": pa.int32(), "bucket": pa.int32()}
_KEYS_SCHEMA = pa.schema(_ROUTING_FIELDS | {"keys": pa.binary(), "counts": pa.binary()})
_COUNTS_SCHEMA = pa.schema(_ROUTING_FIELDS | {"counts": pa.binary()})


class Block:
    """One block's documents within a task, sorted by id in the same order on every pass."""

    def __init__(self, rows: pa.Table, num_buckets: int):
        self.rows = rows.sort_by([("order", "ascending"), ("digest", "ascending")])
        self.number = rows["block"][0].as_py()
        self.order = self.rows["order"].to_numpy()
        self.texts = arrays.build_text_buffer(self.rows["text"].fill_null(b""))
        self._buckets = num_buckets

    def table(self, schema: pa.Schema, *columns: np.ndarray | pa.Array) -> pa.Table:
        """Build a table with this block's number as the first column, followed by ``columns``."""
        return pa.table(
            [np.full(len(columns[0]), self.number), *columns], schema=schema
        )

    def bucket_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the bucket of each 64-bit key. The mapping is monotonically non-decreasing."""
        return ((keys >> np.uint64(32)) * np.uint64(self._buckets)) >> np.uint64(32)

    def to_buckets(
        self, schema: pa.Schema, buckets: np.ndarray, *columns: np.ndarray
    ) -> pa.Table:
        """Pack ``columns`` into one row per bucket. ``buckets`` must be sorted."""
        run_starts = np.flatnonzero(arrays.changes(buckets))
        bounds = np.append(run_starts, len(buckets))
        return self.table(
            schema,
            buckets[run_starts],
            *[arrays.pack(column, bounds) for column in columns],
        )

    def shortened(self, keys: np.ndarray) -> np.ndarray:
        """Truncate each key to the low 32 bits used for counting, prefixed with its bucket."""
        return (self.bucket_of(keys) << np.uint64(32)) | keys.astype(np.uint32)

    def counts(self, keys: np.ndarray, results: pa.Table) -> np.ndarray:
        """Return the corpus-wide count of each key that this block passed to ``BlockedCorpus.count``."""
        counts, _ = arrays.unpack(results.sort_by("bucket")["counts"], np.uint16)
        return counts[np.unique(self.shortened(keys), return_inverse=True)[1]]


class BlockedCorpus:
    """A corpus hash-partitioned by id and text into blocks of about ``block_bytes``.

    Duplicate texts with different ids are spread across all blocks. ``docs`` must be deterministic,
    returning the same rows on every read.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        total_bytes = docs.agg(F.sum(F.octet_length(corpus.text()) + 1)).first()[0] or 0
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._count = max(num_partitions, math.ceil(total_bytes / block_bytes))
        self._columns = docs.columns
        digest = F.xxhash64(corpus.id_sort_key(), corpus.text())
        other_columns = [
            corpus.column(name) for name in docs.columns if name.lower() != "text"
        ]
        self._rows = docs.select(
            F.pmod(digest, F.lit(self._count)).cast("int").alias("block"),
            corpus.id_sort_key().alias("order"),
            digest.alias("digest"),
            F.col("text").cast("binary").alias("text"),
            F.struct(*other_columns).alias("others"),
        )

    def visit(
        self,
        results: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Cogroup the blocks with ``results`` on the ``block`` column and apply ``func`` to each pair."""
        return self._visit(results, func, from_arrow_schema(schema))

    def annotate(
        self,
        results: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Add the columns of ``schema`` to the documents. ``func`` must return one row per document."""

        def annotate_block(block: Block, block_results: pa.Table) -> pa.Table:
            added = func(block, block_results).to_struct_array()
            return block.rows.select(["text", "others"]).append_column("added", added)

        passthrough_fields = self._rows.select("text", "others").schema.fields
        output_schema = StructType(passthrough_fields).add(
            "added", from_arrow_schema(schema)
        )
        annotated = self._visit(results, annotate_block, output_schema)
        columns = {
            name: (
                F.col("text").cast("string")
                if name.lower() == "text"
                else F.col("others")[name]
            )
            for name in self._columns
            if name.lower() not in schema.names
        }
        columns |= {name: F.col("added")[name] for name in schema.names}
        return annotated.select([value.alias(name) for name, value in columns.items()])

    def count(self, key_func: Callable[[Block], np.ndarray]) -> DataFrame:
        """Count 64-bit keys across the corpus. Read the results with ``Block.counts``.

        Each block emits a key only once, so a hot key contributes at most one entry per block. Keys
        are truncated for the shuffle, so collisions can inflate a few counts but never lower them.
        """
        num_buckets = self._count

        def count_block_keys(rows: pa.Table) -> pa.Table:
            block = Block(rows, num_buckets)
            keys, counts = np.unique(
                block.shortened(key_func(block)), return_counts=True
            )
            return block.to_buckets(
                _KEYS_SCHEMA,
                keys >> np.uint64(32),
                keys.astype(np.uint32),
                _clip_to_uint16(counts),
            )

        partial_counts = self._rows.groupBy("block").applyInArrow(
            count_block_keys, from_arrow_schema(_KEYS_SCHEMA)
        )
        return partial_counts.groupBy("bucket").applyInArrow(
            _sum_bucket_counts, from_arrow_schema(_COUNTS_SCHEMA)
        )

    def _visit(
        self, results: DataFrame, func: Callable, schema: StructType
    ) -> DataFrame:
        num_buckets = self._count

        def apply_to_block(rows: pa.Table, block_results: pa.Table) -> pa.Table:
            return func(Block(rows, num_buckets), block_results)

        cogrouped = self._rows.groupBy("block").cogroup(results.groupBy("block"))
        return cogrouped.applyInArrow(apply_to_block, schema)


def _sum_bucket_counts(asked: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts and return each block's totals in its original key order."""
    keys, bounds = arrays.unpack(asked["keys"], np.uint32)
    counts, _ = arrays.unpack(asked["counts"], np.uint16)
    key_indices = np.unique(keys, return_inverse=True)[1]
    totals = _clip_to_uint16(np.bincount(key_indices, counts))[key_indices]
    return pa.table(
        [asked["block"], asked["bucket"], arrays.pack(totals, bounds)],
        schema=_COUNTS_SCHEMA,
    )


def _clip_to_uint16(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, MAX_COUNT).astype(np.uint16)
