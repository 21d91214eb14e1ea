"""Tests for fuzzy line deduplication, using a brute-force all-pairs comparison as the reference."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallytree.llm import line_dedup, queries
from tallytree.llm.line_dedup import (
    LineDedupConfig,
    remove_repeated_lines,
    repeated_lines,
)
from tests.builders import get_final_plan
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    find_connected_components,
    mutate_text,
    create_corpus_df,
    generate_text,
)


def find_duplicate_lines_brute_force(texts: list[str]) -> list[list[int]]:
    lines = {
        (doc_id, line_no): line.strip().lower()
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate(text.split("\n"))
        if line.strip()
    }
    shingles = {
        pos: {line[start : start + 8] for start in range(max(len(line) - 7, 1))}
        for pos, line in lines.items()
    }
    similar_pairs = [
        (left, right)
        for left, right in combinations(shingles, 2)
        if 100 * len(shingles[left] & shingles[right])
        >= 80 * len(shingles[left] | shingles[right])
    ]
    duplicates = [
        pos
        for pos, group in find_connected_components(shingles, similar_pairs).items()
        if pos != min(group)
    ]
    return [
        [line_no for line_doc_id, line_no in duplicates if line_doc_id == doc_id]
        for doc_id in range(len(texts))
    ]


def test_removed_lines_match_brute_force(spark):
    base = generate_text(1, 60)
    words = generate_text(2, 200).split()
    variants = [mutate_text(base, seed, seed % 7) for seed in range(150)]
    chain = [" ".join(words[4 * step : 4 * step + 60]) for step in range(30)]
    edge_cases = [
        "",
        "  ",
        "hi",
        "HI\r",
        "ha " * 9,
        "ha " * 90,
        "ü" * 7,
        "😀" * 20,
        "😀" * 21,
    ]
    lines = [
        *variants,
        *chain,
        *edge_cases,
        *[generate_text(seed, 12) for seed in range(10, 40)],
    ]
    texts = ["\n".join(lines[start::37]) for start in range(37)]
    actual = (
        repeated_lines(create_corpus_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.removed_lines for row in actual] == find_duplicate_lines_brute_force(
        texts
    )
    for row in actual:
        kept_lines = [
            line
            for i, line in enumerate(row.text.split("\n"))
            if i not in row.removed_lines
        ]
        assert row.kept_text == "\n".join(kept_lines)


def test_handles_nulls_duplicate_ids_and_long_texts(spark):
    long_line = generate_text(3, 20_000)
    rows = [
        (1, "footer\n\nown\nfooter"),
        (1, "footer\n\nown\nfooter"),
        (None, "footer\nlast"),
    ]
    rows += [
        (2, None),
        (3, ""),
        (4, "Footer\n"),
        (5, long_line),
        (6, f"{long_line} end\nrest"),
    ]
    rows += [(7, "again\n" * 20_000 + "end")]
    actual = (
        remove_repeated_lines(create_corpus_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert [(row.doc_id, row.text) for row in actual] == [
        (None, "last"),
        (1, "footer\n\nown"),
        (1, "footer\n\nown"),
        (2, None),
        (3, ""),
        (5, long_line),
        (6, "rest"),
        (7, "again\nend"),
    ]
    assert all(row[name] == name for row in actual for name in CONFLICTING_COLUMNS)


def test_shuffles_lines_and_computes_signatures_only_once(
    spark, small_dir, no_broadcast
):
    candidates_df = line_dedup._find_candidate_lines(
        queries.documents(spark, small_dir), LineDedupConfig()
    )
    plan = get_final_plan(candidates_df)
    assert plan.count("Scan parquet") == plan.count("ReusedExchange") == 1
    assert plan.count("hashpartitioning(target") == 1


@pytest.mark.parametrize("padding", [0, 2], ids=["plain", "padded"])
def test_high_recall_and_no_false_positives_near_threshold(spark, padding):
    pairs = [
        (line := generate_text(seed, 40 + seed % 30), mutate_text(line, seed, 3))
        for seed in range(1500)
    ]
    # Synthetic dot leaders fill two thirds of the first line in each padded pair.
    texts = ["." * (padding * len(pair[0])) + "\n".join(pair) for pair in pairs]
    expected_ids = {
        doc_id
        for doc_id, text in enumerate(texts)
        if find_duplicate_lines_brute_force([text]) == [[1]]
    }
    assert 300 < len(expected_ids) < 1200
    deduplicated_df = repeated_lines(create_corpus_df(spark, list(enumerate(texts))))
    actual_ids = {
        row.doc_id for row in deduplicated_df.where("size(removed_lines) > 0").collect()
    }
    assert actual_ids <= expected_ids and len(actual_ids) >= 0.99 * len(expected_ids)


def test_padding_length_does_not_affect_lsh_bands(spark):
    # Synthetic lines with identical shingle sets.
    rows = [
        (num_dashes, "-" * num_dashes + generate_text(1, 60))
        for num_dashes in range(8, 2000, 50)
    ]
    lines_df = spark.createDataFrame(rows, "line long, content string")
    bucket_counts = (
        line_dedup._compute_lsh_bands(lines_df, LineDedupConfig())
        .groupBy("bucket")
        .count()
        .collect()
    )
    assert [count for _, count in bucket_counts] == [
        len(rows)
    ] * LineDedupConfig().bands


def test_computes_signatures_without_exploding_shingles_or_aggregating(spark):
    lines_df = spark.createDataFrame(
        [(1, generate_text(1, 60)), (2, "hi")], "line long, content string"
    )
    bands_df = line_dedup._compute_lsh_bands(lines_df, LineDedupConfig())
    plan = get_final_plan(bands_df)
    assert plan.count("Generate") == 1 and "Aggregate" not in plan
    assert bands_df.distinct().count() == 2 * LineDedupConfig().bands


def test_shingle_hashes_are_non_nullable_for_primitive_sort(spark):
    lines_df = spark.createDataFrame([("hi",)], "content string")
    hashes_df = lines_df.select(line_dedup._hash_shingles("content", 8, F.crc32))
    assert not hashes_df.schema[0].dataType.containsNull


@pytest.mark.parametrize(
    "alphabet", ["0123456789", "abcdefgh абвг😀"], ids=["digits", "letters"]
)
@pytest.mark.parametrize("shingles", [5, 10, 40, 100, 400])
def test_lines_of_any_length_share_lsh_bucket_at_threshold(spark, shingles, alphabet):
    # Synthetic lines of random characters, each paired with a copy missing 20% of its shingles.
    random_choices = random.Random(shingles).choices
    texts = ["".join(random_choices(alphabet, k=shingles + 7)) for _ in range(4000)]
    rows = [*enumerate(texts), *enumerate(text[: -shingles // 5] for text in texts)]
    lines_df = spark.createDataFrame(rows, "line long, content string")
    bucket_counts_df = (
        line_dedup._compute_lsh_bands(lines_df, LineDedupConfig())
        .groupBy("line", "bucket")
        .count()
    )
    assert bucket_counts_df.where("count = 2").select(
        "line"
    ).distinct().count() >= 0.995 * len(texts)


def test_verification_counts_duplicate_shingles_once(spark):
    texts = ["abcdefghijk", "abcdefghijkl", "abcdefghijklm", "ha " * 9, "ha " * 90]
    texts += ["ha " * 90 + "ho", "-" * 500 + "one", "-" * 500 + "two"]
    lines_df = spark.createDataFrame(
        list(enumerate(texts)), "line long, content string"
    )
    pairs_df = spark.createDataFrame(
        list(combinations(range(len(texts)), 2)), "a long, b long"
    )
    actual = line_dedup._verify_pairs(pairs_df, lines_df, LineDedupConfig()).collect()
    assert sorted(actual) == [(0, 1), (1, 2), (3, 4)]


def test_salting_hot_bucket_preserves_all_lines(spark):
    bucket = F.expr(
        "CASE WHEN id < 300 THEN -1 WHEN id < 600 THEN id DIV 2 ELSE id END"
    )
    members_df = spark.range(900).select(
        F.col("id").alias("line"), bucket.alias("bucket")
    )
    hot_bucket_hash = members_df.select(F.xxhash64("bucket")).first()[0]
    expected = {line: [-1 if line < 300 else line // 2] for line in range(600)}
    for hot_hashes in ([], [hot_bucket_hash]):
        actual = line_dedup._find_shared_buckets(members_df, hot_hashes).collect()
        assert {row.line: row.buckets for row in actual} == expected


def test_empty_input_returns_no_rows(spark):
    assert repeated_lines(create_corpus_df(spark, [])).count() == 0
