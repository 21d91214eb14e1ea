"""Fuzzy matching of mistyped project ids to existing projects.

A deletion index avoids pairwise comparison. Each project is indexed by its id and by every
single-character deletion of it, and each unknown id probes the keys that one edit could explain.
A key consists of ``text`` and ``gap``, the 1-based position of the deleted character (0 if none).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallytree.operators.joins import null_safe_join, lookup
from tallytree.operators.tree import PROJECT
from tallytree.sources.scratch import materialize

_INDEX_KEY = ["text", "gap"]


def suggest_projects(ids: DataFrame, nodes: DataFrame) -> DataFrame:
    """Suggest a project within edit distance 1, if any, for each unknown id in ``ids``.

    An edit is a substitution, deletion, insertion or adjacent transposition; case is ignored. The
    match with the lowest edit distance (``slips``) is chosen. On a tie, ``suggested_id`` is the
    smallest id and the row is flagged ``ambiguous``.
    """
    projects = (
        nodes.where(F.col("node_type") == PROJECT).select("node_id").toDF("projectid")
    )
    unknown_ids = ids.join(projects, "projectid", "left_anti")
    # Longer values, such as free text pasted into the list, cannot be within one edit.
    max_length = projects.select(F.max(F.length(F.lower("projectid"))) + 1).scalar()
    probes = materialize(
        _build_probe_keys(
            unknown_ids.where(F.length(F.lower("projectid")) <= max_length)
        )
    )
    best_matches = (
        null_safe_join(probes, _build_candidate_index(projects, probes), _INDEX_KEY)
        .groupBy("projectid")
        .agg(
            F.min(F.struct("slips", "least")).alias("first"),
            F.max(F.struct(-F.col("slips"), "greatest")).alias("last"),
        )
    )
    return unknown_ids.join(best_matches, "projectid", "left").select(
        "projectid",
        F.col("first.least").alias("suggested_id"),
        "first.slips",
        (F.col("first.least") != F.col("last.greatest")).alias("ambiguous"),
    )


def _build_candidate_index(projects: DataFrame, probes: DataFrame) -> DataFrame:
    """Return one row per probed key with its min and max project id, however many match it."""
    position = F.col("at")
    text = F.when(position == 0, F.col("spelling")).otherwise(_delete_char_at(position))
    index_entries = _explode_char_positions(projects, first=0).select(
        "projectid", text.alias("text"), position.alias("gap")
    )
    return (
        lookup(
            index_entries,
            probes.select(*_INDEX_KEY).distinct(),
            _INDEX_KEY,
            "left_semi",
        )
        .groupBy(*_INDEX_KEY)
        .agg(F.min("projectid").alias("least"), F.max("projectid").alias("greatest"))
    )


def _build_probe_keys(unknown_ids: DataFrame) -> DataFrame:
    """Generate each id's lookup keys, with the edit distance (``slips``) that a match implies."""
    normalized_id = F.col("spelling")
    position = F.col("at")
    no_gap = F.lit(0)
    transposed = F.overlay(
        normalized_id,
        F.reverse(F.substr(normalized_id, position, F.lit(2))),
        position,
        2,
    )

    def make_key(text: Column, gap: Column, distance: int = 1) -> Column:
        return F.struct(
            text.alias("text"), gap.alias("gap"), F.lit(distance).alias("slips")
        )

    keys = {
        "other case": make_key(normalized_id, no_gap, distance=0),
        "wrong character": make_key(_delete_char_at(position), position),
        "missing character": make_key(normalized_id, position),
        "extra character": make_key(_delete_char_at(position), no_gap),
        "swapped neighbours": make_key(transposed, no_gap),
    }
    return _explode_char_positions(unknown_ids, first=1).select(
        "projectid", F.inline(F.array(*keys.values()))
    )


def _explode_char_positions(ids: DataFrame, first: int) -> DataFrame:
    """Add the lowercase id as ``spelling`` and explode ``at`` over ``first..first + length``."""
    positions = F.sequence(F.lit(first), F.length("spelling") + first)
    return ids.withColumn("spelling", F.lower("projectid")).withColumn(
        "at", F.explode(positions)
    )


def _delete_char_at(position: Column) -> Column:
    return F.overlay("spelling", F.lit(""), position, 1)
