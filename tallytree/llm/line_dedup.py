"""Remove near-duplicate lines across a corpus, using only DataFrame operations.

1. Compute MinHash LSH bands over each line's character shingles.
2. Verify lines that share a bucket with an exact comparison. Each line is first compared with its
   bucket's most central line, which resolves a cluster of duplicates in linear time. All pairs still
   in different components are then compared after a lossless bitmap prefilter, so no match within a
   bucket is missed.
3. Merge the verified pairs with union-find and keep the first line of each connected component.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallytree.errors import InputError
from tallytree.functions.columns import let, with_columns_once
from tallytree.llm import corpus
from tallytree.llm.components import connected_components, merge_components, with_root
from tallytree.llm.steps import outcome, materialize
from tallytree.operators.joins import SAMPLE_FRACTION, hot_key_shares, null_safe_join

_INLINE_WHITESPACE = " \t\v\f\r"
# A line's position in the corpus: the document key, then the line number.
_POSITION_COLUMNS = ("order", "digest", "number")
_CRC_RANGE = 2**32
# Size of the prefilter bitmap, in 64-bit words.
_BITMAP_WORDS = 16
# Buckets are split into slices of about this many lines to spread the self-join across tasks.
_SLICE_LINES = 1024


@dataclass(frozen=True)
class LineDedupConfig:
    """Lines are near-duplicates if the Jaccard similarity of their shingles reaches ``percent``.

    A pair with similarity ``j`` shares a band with probability about
    ``1 - (1 - j ** rows) ** bands``: by default 99.8% at the threshold and 99.9997% at 0.9.
    """

    percent: int = 80
    shingle_chars: int = 8
    bands: int = 12
    rows: int = 4

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_chars, self.bands, self.rows) < 1
        ):
            raise InputError(f"{self} is out of range")


def repeated_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Add ``removed_lines`` (0-based numbers of duplicate lines) and the remaining ``kept_text``.

    Lines are split on ``\\n``, lower-cased, trimmed and compared in full. A line shorter than the
    shingle size is a single shingle. In each connected component of near-duplicates, the first line
    of the smallest ``doc_id`` is kept. Blank lines are always kept.

    A null text stays null, and null ids sort last. Duplicate rows are treated as one document and
    get the same result; different texts with the same id are ordered by hash. Empty input gives an
    empty result.
    """
    annotated_df = _with_removed_lines(docs, config)
    added_cols = ["removed_lines", "kept_text"]
    input_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return annotated_df.select(*input_cols, *added_cols)


def remove_repeated_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove the lines found by ``repeated_lines`` from ``text``, dropping rows that become blank."""
    annotated_df = _with_removed_lines(docs, config)
    should_keep = F.col("kept_text").rlike(corpus.WORD_PATTERN) | (
        F.size("removed_lines") == 0
    )
    cleaned_row = F.col("row").withField("text", F.col("kept_text")).alias("row")
    return annotated_df.where(should_keep).select(cleaned_row).select("row.*")


def _with_removed_lines(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    removals_df = outcome(
        docs.sparkSession, lambda: _find_lines_to_remove(docs, config)
    )
    removed_lines = F.col("removed_lines")

    def join_kept_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")

    deduped_text = F.when(
        removed_lines.isNotNull(), let(F.split("row.text", "\n"), join_kept_lines)
    )
    keyed_df = docs.select(*_document_key(), F.struct("*").alias("row"))
    return with_columns_once(
        keyed_df.join(removals_df, ["order", "digest"], "left"),
        {
            "removed_lines": F.coalesce(removed_lines, F.array()),
            "kept_text": deduped_text.otherwise(F.col("row.text")),
        },
    )


def _find_lines_to_remove(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return the line numbers to remove, with one row per affected document."""
    candidates_df = materialize(_find_candidate_lines(docs, config))
    bucketed_df = candidates_df.where("buckets IS NOT NULL")
    components = connected_components(
        _verify_pairs(_pair_with_bucket_centers(bucketed_df), bucketed_df, config)
    )
    remaining_pairs_df = _find_remaining_pairs(
        with_root(bucketed_df, components, "line", "root"), config
    )
    components = merge_components(
        components, _verify_pairs(remaining_pairs_df, bucketed_df, config)
    )

    line_roots_df = materialize(
        with_root(candidates_df.select("line", "first"), components, "line", "root")
    )
    first_by_root_df = line_roots_df.groupBy("root").agg(F.min("first").alias("first"))
    first_by_line_df = null_safe_join(
        line_roots_df.drop("first"), first_by_root_df, ["root"]
    )
    duplicates_df = null_safe_join(
        _explode_lines(docs), first_by_line_df, ["line"]
    ).where(F.struct(*_POSITION_COLUMNS) > F.col("first"))
    line_numbers = F.sort_array(F.collect_set("number"))
    return duplicates_df.groupBy("order", "digest").agg(
        line_numbers.alias("removed_lines")
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line with its position, ``content`` and hash (``line``)."""
    return (
        docs.select(*_document_key(), "text")
        .select(
            "order",
            "digest",
            F.posexplode(F.split("text", "\n")).alias("number", "raw"),
        )
        .withColumn(
            "content", _prevent_inlining(F.btrim("raw", F.lit(_INLINE_WHITESPACE)))
        )
        .where("content != ''")
        .withColumn("line", F.xxhash64("content"))
    )


def _find_candidate_lines(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return distinct lines with exact ``copies`` or shared ``buckets``, and their ``first`` position."""
    distinct_df = (
        _explode_lines(docs)
        .groupBy("line")
        .agg(
            F.min("content").alias("content"),
            F.min(F.struct(*_POSITION_COLUMNS)).alias("first"),
            F.count("*").alias("copies"),
        )
    )
    sample_df = _explode_lines(docs.sample(SAMPLE_FRACTION, seed=0)).dropDuplicates(
        ["line"]
    )
    hot_buckets = hot_key_shares(
        _compute_lsh_bands(sample_df, config), ["bucket"], fraction=1.0
    )
    # This filter is always true. Referencing every column lets both branches reuse the same shuffle.
    bands_df = _compute_lsh_bands(
        distinct_df.where("first IS NOT NULL AND copies > 0"), config
    )
    has_shared_bucket = F.isnotnull("buckets")
    return (
        distinct_df.join(
            _find_shared_buckets(bands_df, list(hot_buckets)), "line", "left"
        )
        .where(has_shared_bucket | (F.col("copies") > 1))
        .withColumn("content", F.when(has_shared_bucket, F.col("content")))
    )


def _document_key() -> list[Column]:
    return [
        corpus.id_sort_key().alias("order"),
        _prevent_inlining(F.xxhash64("text")).alias("digest"),
    ]


def _prevent_inlining(value: Column) -> Column:
    """Force ``value`` to be evaluated at this point in the query plan.

    Spark inlines an expression into downstream filters and defers it into the loop of an
    ``explode``, unless it appears to depend on the partition.
    """
    return F.when(F.spark_partition_id() >= 0, value)


def _to_lower_utf32(col_name: str) -> Column:
    """Lower-case a column and encode it as UTF-32, which allows constant-time character indexing."""
    return F.encode(F.lower(col_name), "UTF-32")


def _hash_shingles(
    col_name: str, shingle_chars: int, hash_fn: Callable[[Column], Column] = F.xxhash64
) -> Column:
    """Return the hash of every shingle, including duplicates."""

    def build_hashes(encoded: Column) -> Column:
        last_start = F.greatest(F.length(encoded) - 4 * shingle_chars + 1, F.lit(1))
        starts = F.sequence(F.lit(1), last_start, F.lit(4))
        return F.transform(
            starts,
            lambda pos: hash_fn(F.substring(encoded, pos, F.lit(4 * shingle_chars))),
        )

    # Spark sorts an array much faster when its elements are known to be non-nullable.
    return let(F.coalesce(_to_lower_utf32(col_name), F.lit(b"")), build_hashes)


def _compute_lsh_bands(lines_df: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return ``(line, bucket)`` for every band of a binned MinHash, which hashes each shingle once.

    Each band covers one bin of the hash range, and its rows are the smallest distinct hashes in
    that bin. Sorting a line's hashes together with the bin boundaries finds them without an
    aggregation. If a bin has too few hashes, each missing row falls back to a standard MinHash of
    the line with its own seed. Bands depend only on the set of shingles, so repetitive padding
    cannot crowd out other shingles.
    """
    rows_per_band = config.rows
    bin_width = math.ceil(_CRC_RANGE / config.bands)
    boundaries = F.array(
        [F.lit(band * bin_width).cast("long") for band in range(config.bands + 1)]
    )
    # CRC32 is Spark's fastest hash. 32 bits suffice because candidate pairs are verified exactly.
    shingles = _hash_shingles("content", config.shingle_chars, F.crc32)
    # Duplicates don't affect the minimum. A long line with an underfilled bin has many, so drop them.
    is_long = F.size("shingles") > 3 * config.bands * rows_per_band
    fallback_shingles = F.when(is_long, F.array_distinct("shingles")).otherwise(
        F.col("shingles")
    )

    def seeded_min_hash(row: int) -> Column:
        return F.array_min(F.transform("spare", lambda x: F.xxhash64(f"seed_{row}", x)))

    min_hashes = [
        F.coalesce(F.get("lowest", row), seeded_min_hash(row))
        for row in range(rows_per_band)
    ]
    return (
        lines_df.select("line", _prevent_inlining(shingles).alias("shingles"))
        .withColumn(
            "hashes", _prevent_inlining(F.sort_array(F.concat("shingles", boundaries)))
        )
        .withColumn("border", F.explode(F.slice(boundaries, 1, config.bands)))
        .withColumn(
            "start",
            _prevent_inlining(F.array_position("hashes", F.col("border")).cast("int")),
        )
        .withColumn(
            "lowest",
            _prevent_inlining(
                _band_min_hashes(rows_per_band, F.col("border") + bin_width)
            ),
        )
        .withColumn(
            "spare",
            _prevent_inlining(
                F.when(F.size("lowest") < rows_per_band, fallback_shingles)
            ),
        )
        .withColumns(
            {
                f"seed_{row}": _prevent_inlining(F.col("border") + row)
                for row in range(rows_per_band)
            }
        )
        .select("line", _prevent_inlining(F.xxhash64(*min_hashes)).alias("bucket"))
    )


def _band_min_hashes(rows_per_band: int, upper_bound: Column) -> Column:
    """Return up to ``rows_per_band`` distinct sorted ``hashes`` from ``start``, below ``upper_bound``."""
    start = F.col("start")
    leading = [
        *(F.get("hashes", start + row) for row in range(rows_per_band)),
        upper_bound,
    ]
    is_strictly_increasing = reduce(
        and_, [lower < higher for lower, higher in pairwise(leading)]
    )
    bin_hashes = F.slice(
        "hashes",
        start + 1,
        F.array_position("hashes", upper_bound).cast("int") - start - 1,
    )
    # Deduplication is expensive, and the leading hashes are usually already distinct.
    return F.when(
        is_strictly_increasing, F.slice("hashes", start + 1, rows_per_band)
    ).otherwise(F.slice(F.array_distinct(bin_hashes), 1, rows_per_band))


def _find_shared_buckets(bands_df: DataFrame, hot_buckets: list[int]) -> DataFrame:
    """Return ``(line, buckets, centrality)`` for each line that shares a bucket with another.

    Nearly all buckets hold a single line, and one shuffle and sort filters those out.
    ``hot_buckets`` are salted and kept without counting to avoid skewed tasks. A line's centrality
    increases with the size of its buckets.
    """
    is_hot = F.xxhash64("bucket").isin(hot_buckets)
    salted_df = bands_df.select(
        "line",
        F.when(is_hot, F.xxhash64("bucket", "line"))
        .otherwise(F.col("bucket"))
        .alias("target"),
        F.when(is_hot, F.col("bucket")).alias("hot_bucket"),
    )
    bucket_size = F.count("*").over(Window.partitionBy("target"))
    return (
        salted_df.withColumn(
            "crowd", F.when(F.isnull("hot_bucket"), bucket_size).otherwise(2**40)
        )
        .where("crowd > 1")
        .groupBy("line")
        .agg(
            F.collect_list(F.coalesce("hot_bucket", "target")).alias("buckets"),
            F.sum(F.log("crowd")).alias("centrality"),
        )
    )


def _pair_with_bucket_centers(candidates_df: DataFrame) -> DataFrame:
    """Pair each line with the most central line in each of its buckets."""
    members_df = candidates_df.select(
        "line", "centrality", F.explode("buckets").alias("bucket")
    )
    centers_df = members_df.groupBy("bucket").agg(
        F.max(F.struct("centrality", "line")).line.alias("b")
    )
    return null_safe_join(members_df, centers_df, ["bucket"]).select(
        F.col("line").alias("a"), "b"
    )


def _find_remaining_pairs(
    candidates_df: DataFrame, config: LineDedupConfig
) -> DataFrame:
    """Return pairs that share a bucket, are in different components and pass the bitmap prefilter."""
    projected_df = candidates_df.select("line", "root", "centrality", "buckets")
    members_df = projected_df.withColumn("bucket", F.explode("buckets"))
    mixed_buckets_df = (
        members_df.groupBy("bucket")
        .agg(
            # The only pair in a two-line bucket has already been compared.
            ((F.min("root") < F.max("root")) & (F.count("*") > 2)).alias("is_mixed"),
            F.max_by("root", "centrality").alias("main_root"),
            F.ceil(F.count("*") / _SLICE_LINES).alias("slices"),
        )
        .where("is_mixed")
    )
    members_df = materialize(null_safe_join(members_df, mixed_buckets_df, ["bucket"]))
    unresolved_df = candidates_df.join(members_df, "line", "left_semi")
    members_df = members_df.join(
        materialize(_build_shingle_bitmaps(unresolved_df, config)), "line"
    )
    slice_ids = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    replicated_df = (
        members_df.where("root != main_root").withColumn("slice", slice_ids).alias("a")
    )
    sliced_df = members_df.withColumn("slice", F.pmod("line", "slices")).alias("b")

    # Each shingle found in only one of the two lines flips one bit, so the Hamming distance is a
    # lower bound on the size of the symmetric difference, which the Jaccard threshold limits.
    hamming_distance = sum(
        F.expr(f"bit_count(a.bits_{n} ^ b.bits_{n})") for n in range(_BITMAP_WORDS)
    )
    max_scaled_distance = (F.col("a.size") + F.col("b.size")) * (100 - config.percent)
    passes_prefilter = hamming_distance * (100 + config.percent) <= max_scaled_distance
    is_canonical_order = F.expr("b.root = b.main_root OR a.root < b.root")
    is_first_shared_bucket = F.array_min(
        F.array_intersect("a.buckets", "b.buckets")
    ) == F.col("bucket")
    return (
        replicated_df.join(sliced_df, ["bucket", "slice"])
        .where(is_canonical_order & passes_prefilter & is_first_shared_bucket)
        .select(F.col("a.line").alias("a"), F.col("b.line").alias("b"))
    )


def _build_shingle_bitmaps(lines_df: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return each line's distinct shingle count and an XOR (parity) bitmap of its shingle hashes."""
    shingle = F.explode(
        F.array_distinct(_hash_shingles("content", config.shingle_chars))
    )
    word_index = F.pmod(F.shiftright("shingle", 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.expr("shiftleft(1L, CAST(shingle & 63 AS INT))")
    bitmap_cols = [
        F.expr(f"bit_or(if(word = {n}, bits, 0)) AS bits_{n}")
        for n in range(_BITMAP_WORDS)
    ]
    return (
        lines_df.select("line", shingle.alias("shingle"))
        .groupBy("line", word_index.alias("word"))
        .agg(F.count("*").alias("shingles"), F.bit_xor(bit_mask).alias("bits"))
        .groupBy("line")
        .agg(F.sum("shingles").alias("size"), *bitmap_cols)
    )


def _verify_pairs(
    pairs_df: DataFrame, candidates_df: DataFrame, config: LineDedupConfig
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    pairs_df = pairs_df.where("a != b").distinct()
    for side in ("a", "b"):
        content_df = candidates_df.select(
            F.col("line").alias(side), F.col("content").alias(f"of_{side}")
        )
        pairs_df = pairs_df.join(content_df, side)
    # A central line appears in many pairs, so repartition to avoid skew in the expensive comparison.
    num_partitions = int(pairs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shingle_cols = {
        name: _hash_shingles(name, config.shingle_chars) for name in ("of_a", "of_b")
    }
    union_size = F.col("either").cast("long")
    min_scaled_overlap = config.percent * union_size
    # Counting duplicates can only overestimate the intersection, so failing this rules a pair out.
    passes_prefilter = (
        100 * (F.size("of_a") + F.size("of_b") - union_size) >= min_scaled_overlap
    )
    meets_threshold = (
        100 * F.size(F.array_intersect(*shingle_cols)).cast("long")
        >= min_scaled_overlap
    )
    return (
        pairs_df.repartition(num_partitions, "a", "b")
        .withColumns(shingle_cols)
        .withColumn("either", _prevent_inlining(F.size(F.array_union(*shingle_cols))))
        .where(passes_prefilter & meets_threshold)
        .select("a", "b")
    )
