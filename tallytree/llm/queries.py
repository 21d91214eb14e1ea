"""Queries that run each corpus operator with production settings on a directory of tables.

Texts and token ids are reported as SHA-256 digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallytree.llm import (
    bpe,
    corpus,
    jaccard_join,
    language,
    licences,
    line_dedup,
    mixing,
    neighbours,
    quality,
    substring_dedup,
    suffix_dedup,
)
from tallytree.sources.inputs import read_table

# Licence phrases whose word positions are included in the licence report.
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table."""
    return read_table(spark, f"{data_dir}/documents.parquet")


def standard_mix() -> mixing.MixConfig:
    """Return the standard mix: round-robin source weights of 5, 2 and 1 at 1.5x the corpus size."""
    return mixing.MixConfig(
        mixing.round_robin_weights([5, 2, 1]), total=1.5, max_copies=2
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences each document mentions and the positions of the most common notices."""
    scanned = licences.scan_licences(documents(spark, data_dir))
    base_notices = F.filter("notices", lambda notice: notice.phrase.isin(*BASE_PHRASES))
    return scanned.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("licences", ",").alias("labels"),
        F.col("confidence").alias("score"),
        "terms",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus."""
    return line_dedup.repeated_lines(
        documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        F.size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
        F.col("kept_text").alias("text"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, f"{data_dir}/embeddings.parquet")
    return neighbours.nearest_neighbours(
        vectors.where("vec_id % 20 = 0"), vectors, k=20
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals of 50-byte substrings that occur in an earlier document."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return suffix_dedup.remove_repeated_bytes(docs, length=50).select(
        "doc_id",
        F.octet_length(corpus.text()).cast("long").alias("n_bytes"),
        _total_span_length("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 90% on three-word shingles."""
    config = jaccard_join.JaccardConfig(percent=90, shingle_words=3)
    return jaccard_join.find_similarity_groups(documents(spark, data_dir), config)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals of 20-word sequences that occur earlier in the corpus."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return substring_dedup.remove_repeated_words(docs, length=20).select(
        "doc_id",
        "n_words",
        _total_span_length("removed_spans").alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix."""
    docs = documents(spark, data_dir).select("doc_id", "text", "source")
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    allocated = mixing.allocate_copies(docs, standard_mix())
    return allocated.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic metrics and whether it passes all quality rules."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    evaluated = quality.evaluate_quality(documents(spark, data_dir), measures=metrics)
    return evaluated.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def token_report(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.round_trip(
        documents(spark, data_dir), bpe.load_tokenizer(vocabulary)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third of the corpus held out from training."""
    docs = documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    models = language.train_language_models(docs.where(~is_held_out))
    return language.identify_language(docs, models).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("best_language").alias("lang_pred"),
        F.col("confidence").alias("score"),
        "rejected",
        "cross_entropy",
    )


def _total_span_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
