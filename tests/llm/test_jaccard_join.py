"""Tests for the signature-tree join, using a brute-force all-pairs comparison as the reference."""

from collections import Counter
from itertools import combinations

import pytest

from tallytree.llm.components import connected_components
from tallytree.llm.jaccard_join import (
    JaccardConfig,
    drop_near_duplicates,
    find_similarity_groups,
    similarity_join,
)
from tests.llm.corpora import (
    make_edge_case_documents,
    find_connected_components,
    create_corpus_df,
    id_order,
    generate_text,
)


def shingles(text: str | None, shingle_size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def find_similar_pairs(
    shingle_sets: list[frozenset], threshold_pct: int
) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left
        and (100 + threshold_pct) * len(left & right)
        >= threshold_pct * (len(left) + len(right))
    ]


def make_chained_documents() -> list[tuple[int, str]]:
    """Build a chain of documents in which each is similar only to its neighbours."""
    words = generate_text(40, 400).split()
    return [
        (1000 + 7 * n % 40, " ".join(words[4 * n : 4 * n + 100])) for n in range(40)
    ]


@pytest.mark.parametrize(
    "similarity", [JaccardConfig(90, 3, tile_leaves=3), JaccardConfig(80, 5)]
)
def test_similarity_groups_match_brute_force(spark, similarity):
    rows = make_edge_case_documents() + make_chained_documents()
    shingle_sets = [shingles(text, similarity.shingle_words) for _, text in rows]
    groups = find_connected_components(
        range(len(rows)), find_similar_pairs(shingle_sets, similarity.percent)
    )
    expected = [
        (
            rows[i][0],
            len(shingle_sets[i]),
            min((rows[j][0] for j in group), key=id_order),
            len(group),
        )
        for i, group in groups.items()
    ]
    actual = find_similarity_groups(create_corpus_df(spark, rows), similarity).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_join_returns_all_similar_pairs_of_distinct_sets(spark):
    texts = [text for _, text in make_edge_case_documents() + make_chained_documents()]
    texts += ["a b c d e f g h i j k", "a b c d e f g h i j k l"]
    sets = [shingles(text, 3) for text in texts]
    set_ids = [
        sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(sets)
    ]
    expected = {
        tuple(sorted((set_ids[i], set_ids[j])))
        for i, j in find_similar_pairs(sets, 90)
        if sets[i] != sets[j]
    }
    result = similarity_join(
        create_corpus_df(spark, list(enumerate(texts))),
        JaccardConfig(90, 3, tile_leaves=4),
    )
    assert sorted(map(tuple, result.members.collect())) == list(enumerate(set_ids))
    assert sorted(map(tuple, result.pairs.collect())) == sorted(expected)
    assert (len(texts) - 2, len(texts) - 1) in expected


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 50)
    expected = [
        (2, text + " end"),
        (5, other_text),
        (7, None),
        (8, None),
        (None, "alone"),
    ]
    docs_df = create_corpus_df(
        spark, [*expected, (3, text), (None, text), (5, other_text)]
    )
    assert Counter(drop_near_duplicates(docs_df).collect()) == Counter(
        create_corpus_df(spark, expected).collect()
    )


def test_empty_input_returns_no_groups(spark):
    assert find_similarity_groups(create_corpus_df(spark, [])).count() == 0


def test_union_find_handles_long_chains_and_star_graphs(spark):
    chain = [37 * step % 101 for step in range(101)]
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(200, 260)],
        (500, 500),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = dict.fromkeys(range(1, 101), 0) | dict.fromkeys(
        [*range(201, 260), 999], 200
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(expected.items())
