"""Suggestions for mistyped project IDs match a brute-force search within edit distance 1."""

from hypothesis import example, given
from hypothesis import strategies as st

from tallytree import schemas
from tallytree.operators.typos import suggest_projects
from tests.builders import to_multiset, create_df

ALPHABET = "abé-"
IDS = st.sets(st.text(ALPHABET + "A", min_size=1, max_size=6), min_size=30, max_size=60)


def generate_single_edits(text):
    splits = [(text[:index], text[index:]) for index in range(len(text) + 1)]
    return (
        {head + tail[1:] for head, tail in splits}
        | {head + tail[:2][::-1] + tail[2:] for head, tail in splits}
        | {head + letter + tail[1:] for head, tail in splits for letter in ALPHABET}
        | {head + letter + tail for head, tail in splits for letter in ALPHABET}
    )


def get_expected_suggestion(input_id, projects):
    for edit_distance, variants in enumerate(
        [{input_id.lower()}, generate_single_edits(input_id.lower())]
    ):
        if matches := [project for project in projects if project.lower() in variants]:
            return input_id, min(matches), edit_distance, len(matches) > 1
    return input_id, None, None, None


@given(IDS, IDS)
@example(
    {"ab-é", ""},
    {"ab-é", "AB-É", "a", "ab-", "ab-éa", "ba-é", "aa-é", "b-aé", "a" * 2_000},
)
def test_suggests_closest_project_without_pairwise_comparison(
    spark, projects, input_ids
):
    rows = [(project, "project", None, None) for project in projects]
    nodes_df = create_df(spark, schemas.NODES, [*rows, ("b-aéa", "folder", None, None)])
    ids_df = create_df(
        spark, "projectid string", [(input_id,) for input_id in input_ids]
    )
    expected = [
        get_expected_suggestion(input_id, projects) for input_id in input_ids - projects
    ]
    assert to_multiset(suggest_projects(ids_df, nodes_df)) == to_multiset(expected)
