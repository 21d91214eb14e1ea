"""Build a filtered, deduplicated, mixed and tokenised training corpus from raw documents.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Each result is materialized to shared storage, so losing an executor recomputes at most one stage.

See the operators' docstrings for how nulls, ties and empty tables are handled. In short: null and
empty texts fail the quality rules, duplicate rows are removed by near-duplicate detection, and
extra columns pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallytree.llm import bpe, jaccard_join, line_dedup, mixing, quality, queries
from tallytree.llm.steps import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail a quality rule."""
    return quality.filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and drop any documents left blank."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% Jaccard on five-word shingles)."""
    config = jaccard_join.JaccardConfig(percent=80, shingle_words=5)
    return jaccard_join.drop_near_duplicates(docs, config)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share."""
    return mixing.mix_sources(docs, queries.standard_mix())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and flag whether they decode back to the original."""
    encoded = bpe.round_trip(docs, bpe.load_tokenizer())
    round_trips = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    new_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trips": round_trips,
    }
    return encoded.withColumns(new_columns).drop("text", "decoded")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in the directory ``sf_dir``."""
    docs = queries.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
