"""Small corpora. Every text here is made up for the tests."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "order",
    "digest",
    "block",
    "row",
    "size",
    "line",
    "root",
    "fields",
    "stays",
    "a.b",
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi né ru ta ße ven or li"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**4)}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Build rows with duplicates, shared passages, periodic text, nulls, tied IDs and long text."""
    base = generate_text(1, 120)
    passage = generate_text(2, 40)
    rng = random.Random(3)
    texts = [
        base,
        base,
        base.upper(),
        None,
        "",
        " \t\n",
        "one",
        "One",
        "two words",
        "é" * 200,
    ]
    texts += [mutate_text(base, seed, 1 + seed % 6) for seed in range(30)]
    texts += [
        f"{generate_text(seed, 30)} {passage}\n{generate_text(-seed, 9)}"
        for seed in range(10, 30)
    ]
    texts += [
        "la " * 70,
        "la " * 21,
        "do re " * 40,
        "mi " * 21,
        "\x00" * 60,
        "\x00" * 55 + "😀",
    ]
    texts += ["z" * 300 + " " + passage, passage.replace(" ", " \r\n\t"), "z" * 300]
    texts += [" ".join(rng.choices("ab", [5, 1], k=150)) for _ in range(6)]
    texts += [f"{generate_text(4, 20_000)} {passage} {generate_text(4, 25)}"]
    ids = rng.sample(range(-20, 400), len(texts))
    duplicate = generate_text(5, 60)
    prefix = generate_text(6, 60)
    ties = [
        (500, duplicate),
        (500, duplicate),
        (501, prefix),
        (501, prefix + " more"),
        (2**40, duplicate),
    ]
    return [
        *zip(ids, texts),
        *ties,
        (None, base),
        (None, generate_text(7, 60)),
        (None, None),
    ]


def create_corpus_df(
    spark: SparkSession, rows: list[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a corpus DataFrame, adding each of ``CONFLICTING_COLUMNS`` set to its own name."""
    docs_df = spark.createDataFrame(rows, "doc_id long, text string" + extra_ddl)
    return docs_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def id_order(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component by merging sets."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_contiguous_ranges(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )
