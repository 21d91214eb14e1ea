"""Tests comparing byte- and word-level substring deduplication with a brute-force reference."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallytree.llm import queries, recompression, suffix_dedup
from tallytree.llm.substring_dedup import remove_repeated_words
from tallytree.llm.suffix_dedup import remove_repeated_bytes
from tests.builders import get_physical_plan
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    mutate_text,
    create_corpus_df,
    id_order,
    generate_text,
    find_contiguous_ranges,
)


def remove_repeats_brute_force(rows, tokenize, length: int, within_row: bool):
    """Yield each row's document ID, removed spans and remaining tokens (bytes or words)."""
    sequences = [(doc_id, tokenize((text or "").encode())) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, tokens in sorted(sequences, key=lambda row: id_order(row[0])):
        for start in range(len(tokens) - length + 1):
            first_doc_by_window.setdefault(
                tokens[start : start + length], id_order(doc_id)
            )
    for doc_id, tokens in sequences:
        removed, seen = set(), set()
        for start in range(len(tokens) - length + 1):
            window = tokens[start : start + length]
            if first_doc_by_window[window] < id_order(doc_id) or (
                within_row and window in seen
            ):
                removed.update(range(start, start + length))
            seen.add(window)
        yield doc_id, tuple(find_contiguous_ranges(removed)), [
            x for i, x in enumerate(tokens) if i not in removed
        ]


def assert_repeated_bytes_removed(docs_df, length, **options):
    rows = docs_df.select("doc_id", "text").collect()
    actual = remove_repeated_bytes(docs_df, length, **options).collect()
    expected = remove_repeats_brute_force(rows, bytes, length, within_row=False)
    assert Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in actual
    ) == Counter(
        (doc_id, spans, bytes(kept_bytes)) for doc_id, spans, kept_bytes in expected
    )


@pytest.mark.parametrize(
    ("length", "hot_anchor"), [(50, 2048), (50, 5), (3, 2048), (141, 20)]
)
def test_byte_dedup_matches_brute_force(spark, length, hot_anchor):
    docs_df = create_corpus_df(spark, make_edge_case_documents())
    assert_repeated_bytes_removed(
        docs_df, length, block_bytes=20_000, hot_anchor=hot_anchor
    )


def test_byte_dedup_matches_brute_force_on_stored_corpus(spark, small_dir):
    assert_repeated_bytes_removed(queries.documents(spark, small_dir), 50)


def test_partition_count_scales_with_suffix_count(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_TASK", 200, raising=False)

    def get_partition_count(num_pairs: int) -> int:
        texts = [generate_text(seed, 80) for seed in range(num_pairs)]
        texts += [mutate_text(text, seed, 4) for seed, text in enumerate(texts)]
        plan = get_physical_plan(
            remove_repeated_bytes(create_corpus_df(spark, list(enumerate(texts))))
        )
        return int(re.search(r"bucket#\w+, (\d+)\), REPARTITION_BY_NUM", plan)[1])

    assert get_partition_count(400) > 3 * get_partition_count(100)


@pytest.mark.parametrize("length", [20, 2])
def test_word_dedup_matches_brute_force(spark, length):
    rows = make_edge_case_documents()
    actual = remove_repeated_words(
        create_corpus_df(spark, rows), length, block_bytes=20_000
    ).collect()
    expected = remove_repeats_brute_force(
        rows, lambda data: tuple(data.split()), length, within_row=True
    )
    assert Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), row.kept_text)
        for row in actual
    ) == Counter(
        (doc_id, spans, b" ".join(kept_words).decode())
        for doc_id, spans, kept_words in expected
    )
    assert all(row.n_words == len((row.text or "").encode().split()) for row in actual)
    assert all(row[name] == name for row in actual for name in CONFLICTING_COLUMNS)


@pytest.mark.parametrize("length", [20, 7])
def test_word_dedup_matches_brute_force_on_periodic_phrases_within_document(
    spark, length
):
    # The synthetic documents share no words, so repeats must be detected within each document.
    rows = []
    for doc_id in range(1800):
        period = 2 + doc_id % 9
        words = [
            f"w{doc_id}_{i % period}" for i in range(length + period + doc_id % 25)
        ]
        padding = [f"m{doc_id}_{i}" for i in range(doc_id % 4)]
        rows.append((doc_id, " ".join([*padding, *words, *padding])))
    deduplicated_rows = remove_repeated_words(
        create_corpus_df(spark, rows), length
    ).collect()
    actual = {
        row.doc_id: (tuple(map(tuple, row.removed_spans)), row.kept_text)
        for row in deduplicated_rows
    }
    expected = remove_repeats_brute_force(
        rows, lambda data: tuple(data.split()), length, within_row=True
    )
    mismatched_ids = [
        doc
        for doc, spans, kept_words in expected
        if actual[doc] != (spans, b" ".join(kept_words).decode())
    ]
    assert len(mismatched_ids) == 0


@settings(max_examples=300)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=80), st.integers(1, 24))
def test_signatures_match_iff_windows_are_equal(words, length):
    starts = np.arange(len(words) - length + 1)
    word_hashes = np.array(words, np.uint64) * np.uint64(0x123456789ABCDEF)
    windows = [tuple(words[start : start + length]) for start in starts]
    signatures = recompression.signatures(word_hashes, starts, length).tolist()
    core_ids, core_positions = recompression.compute_core_ids(
        word_hashes, starts, length
    )
    cores = zip(core_ids.tolist(), (core_positions - starts).tolist())
    assert (
        len(set(windows))
        == len(set(signatures))
        == len(set(zip(windows, signatures, cores)))
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_handles_empty_input_and_null_text(spark, remove):
    assert remove(create_corpus_df(spark, [])).count() == 0
    (row,) = remove(
        create_corpus_df(spark, [(1, None, 7)], ", removed_spans int")
    ).collect()
    assert (row.text, row.removed_spans) == (None, [])
