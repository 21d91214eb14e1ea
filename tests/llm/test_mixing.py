"""Tests for source mixing: hand-computed targets and sampling behaviour."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallytree.llm.mixing import (
    MixConfig,
    allocate_copies,
    mix_sources,
    weights_from_table,
)
from tallytree.llm.queries import standard_mix
from tests.llm.corpora import CONFLICTING_COLUMNS, create_corpus_df


def make_corpus(spark, sizes: dict[str | None, list[int]], extra_rows=()):
    doc_specs = [
        (source, size) for source, doc_sizes in sizes.items() for size in doc_sizes
    ]
    rows = [
        (doc_id, "w " * size, source) for doc_id, (source, size) in enumerate(doc_specs)
    ]
    return create_corpus_df(spark, [*rows, *extra_rows], ", source string")


def test_redistributes_excess_budget_from_capped_sources(spark, no_broadcast):
    # Of 3,000 words, Z and null are capped at 200 and 400; a and b split the rest 2:1.
    sizes = {
        "Z": [10] * 10,
        "a": [5, 15] * 45,
        "b": [1, 19] * 39,
        None: [20] * 10,
        "é": [0],
    }
    edge_case_rows = [(None, None, "a"), (900, "w " * 10, "b"), (900, "w " * 10, "b")]
    docs_df = make_corpus(spark, sizes, edge_case_rows)
    rows = allocate_copies(docs_df, standard_mix()).collect()
    targets = {"Z": 200, "a": 1600, "b": 800, None: 400, "é": 0}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    for source, target in targets.items():
        allocated_words = sum(
            row.copies * row.size for row in rows if row.source == source
        )
        assert abs(allocated_words - target) <= 10
    assert len(rows) == docs_df.count() and all(0 <= row.copies <= 2 for row in rows)

    mixed_rows = mix_sources(docs_df.repartition(5), standard_mix()).collect()
    expected_copies = Counter(row.doc_id for row in rows for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_rows) == expected_copies
    assert all(row[name] == name for row in mixed_rows for name in CONFLICTING_COLUMNS)


def test_sample_has_fixed_size_and_follows_preference_odds(spark):
    weights_df = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    odds = F.when(F.col("doc_id") % 2 == 0, 9.0).otherwise(1.0)
    config = MixConfig(
        weights_from_table(weights_df),
        total=0.25,
        size=F.lit(1),
        preference=lambda _: odds,
    )
    sample = mix_sources(
        make_corpus(spark, {"a": [1] * 2000, "b": [1] * 1999 + [50_000]}), config
    ).collect()
    assert len(sample) == 1000 and {row.source for row in sample} == {"a"}
    # Inclusion odds of 3 and 1/3 give the 9:1 ratio and the target size, so 75% of IDs are even.
    assert sum(row.doc_id % 2 == 0 for row in sample) == pytest.approx(750, abs=40)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_corpus(spark, {}), standard_mix()).count() == 0
