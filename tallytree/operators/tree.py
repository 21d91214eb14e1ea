"""Traversal of the resource tree, stored as an adjacency list of nodes and their parent ids.

A *chain* is an array of ``(id, type, name)`` structs, ordered from the nearest node to the root.
"""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallytree.functions.columns import ColumnOrName
from tallytree.functions.paths import join_path
from tallytree.functions.text import or_empty
from tallytree.operators.joins import lookup
from tallytree.sources.scratch import materialize

logger = logging.getLogger(__name__)

ORGANIZATION = "organization"
FOLDER = "folder"
PROJECT = "project"
MISSING_ANCESTOR = "missing_ancestor"
CYCLE = "cycle"

# Self-joins per pass. Each one extends every unresolved chain, so depth d takes log4(d) passes.
JOINS_PER_PASS = 3


def filter_by_type(chain: ColumnOrName, node_type: str) -> Column:
    """Filter a chain to entries of ``node_type``, preserving nearest-first order."""
    return F.filter(chain, lambda entry: entry["type"] == node_type)


def topmost_of_type(chain: ColumnOrName, node_type: str) -> Column:
    """Return the chain entry of ``node_type`` closest to the root, or null if there is none."""
    return F.try_element_at(filter_by_type(chain, node_type), F.lit(-1))


def resolve_ancestors(nodes: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Resolve the ancestors of the ``start`` nodes (all nodes by default) to any depth. Adds:

    ``ancestors``  the node's ancestor chain, as far as it could be resolved
    ``error``      null if the chain reaches a root, otherwise 'missing_ancestor' or 'cycle'
    ``stop_id``    where resolution failed: the missing id, or an id in the cycle

    Only non-leaf nodes are traversed. Leaves, nearly all projects, need one join to their parent.
    """
    parent_chains = _build_ancestor_chains(_get_parent_nodes(nodes)).withColumnRenamed(
        "node_id", "parent_id"
    )
    parent_found = F.col("chain").isNotNull()
    is_orphan = F.col("parent_id").isNotNull() & ~parent_found
    return lookup(
        nodes if start is None else start, parent_chains, ["parent_id"]
    ).select(
        "node_id",
        "node_type",
        "parent_id",
        "display_name",
        F.coalesce("chain", F.array()).alias("ancestors"),
        F.when(is_orphan, MISSING_ANCESTOR).otherwise(F.col("error")).alias("error"),
        F.when(parent_found, F.col("next_id"))
        .otherwise(F.col("parent_id"))
        .alias("stop_id"),
    )


def get_project_chains(nodes: DataFrame) -> DataFrame:
    """Return ``projectid`` and ``ancestors`` for every project whose chain reaches a root."""
    return _resolve_valid_projects(nodes).select(
        F.col("node_id").alias("projectid"), "ancestors"
    )


def to_chain_entry() -> Column:
    """Build an ``(id, type, name)`` chain entry from the node columns."""
    return F.struct(
        F.col("node_id").alias("id"),
        F.col("node_type").alias("type"),
        F.col("display_name").alias("name"),
    )


def build_closure_table(nodes: DataFrame) -> DataFrame:
    """Return one row per resolved project and ancestor; ``hop`` 0 is the project itself."""
    chain = F.concat(F.array(to_chain_entry()), "ancestors")
    return (
        _resolve_valid_projects(nodes)
        .select(
            F.col("node_id").alias("projectid"),
            F.posexplode(chain).alias("hop", "entry"),
        )
        .select(
            "projectid",
            "hop",
            *[
                F.col("entry")[field].alias(f"ancestor_{field}")
                for field in ("id", "type", "name")
            ],
        )
    )


def path_dimension(chains: DataFrame) -> DataFrame:
    """Return each project's id path, name path, nearest folder and that folder's parent."""
    ancestry = chains.select(
        "projectid",
        topmost_of_type("ancestors", ORGANIZATION).alias("organization"),
        filter_by_type("ancestors", FOLDER).alias("folders"),
    )
    nearest_folder = F.get("folders", 0)
    parent_folder = F.get("folders", 1)
    path_ids = F.concat(F.array("organization.id"), F.reverse("folders.id"))
    return ancestry.select(
        "projectid",
        or_empty("organization.name").alias("organization_nm"),
        nearest_folder["name"].alias("folder_nm"),
        nearest_folder["id"].alias("folder_id"),
        join_path(path_ids).alias("folder_id_path"),
        join_path(F.reverse("folders.name")).alias("folder_path"),
        parent_folder["name"].alias("parent_folder_nm"),
        parent_folder["id"].alias("parent_folder_id"),
    )


def check_integrity(nodes: DataFrame) -> DataFrame:
    """Report whether each node is rooted at an organization and, if not, where its chain ends.

    Depending on ``status``, ``top_id`` is the root node, the missing parent or the smallest id in
    the cycle. ``depth`` is null unless the chain reaches a root.
    """
    ancestor_ids = F.col("ancestors.id")
    root = F.coalesce(F.try_element_at("ancestors", F.lit(-1)), to_chain_entry())
    # The slice starting at the first occurrence of the repeated id covers the entire cycle.
    cycle_start = F.array_position(ancestor_ids, F.col("stop_id")).cast("int")
    cycle_ids = F.slice(ancestor_ids, cycle_start, F.array_size(ancestor_ids))
    is_resolved = F.col("error").isNull()
    is_orphan = F.col("error") == MISSING_ANCESTOR
    status = (
        F.when(
            is_resolved,
            F.when(root["type"] == ORGANIZATION, "ok").otherwise("no_organization"),
        )
        .when(is_orphan, MISSING_ANCESTOR)
        .when(F.array_contains(cycle_ids, F.col("node_id")), "in_cycle")
        .otherwise("below_cycle")
    )
    top_id = (
        F.when(is_resolved, root["id"])
        .when(is_orphan, F.col("stop_id"))
        .otherwise(F.array_min(cycle_ids))
    )
    return resolve_ancestors(nodes).select(
        "node_id",
        "node_type",
        status.alias("status"),
        top_id.alias("top_id"),
        F.when(is_resolved, F.array_size("ancestors")).alias("depth"),
    )


def repair(nodes: DataFrame, known_nodes: DataFrame) -> DataFrame:
    """Repair branches that are not rooted at an organization, using parents from ``known_nodes``.

    Affected nodes are reassigned to their known parent. Known nodes that are then referenced but
    missing from the tree are added, at any depth. ``action`` is 'kept', 'reparented' or 'added',
    and ``sound`` indicates whether the node is rooted at an organization after the repair.
    """
    known_nodes = materialize(known_nodes)
    root = F.coalesce(F.try_element_at("ancestors", F.lit(-1)), to_chain_entry())
    has_org_root = F.isnull("error") & (root["type"] == ORGANIZATION)
    known_parents = known_nodes.select("node_id", F.struct("parent_id").alias("offer"))
    should_reparent = (
        ~has_org_root
        & F.isnotnull("offer")
        & ~F.equal_null("parent_id", "offer.parent_id")
    )
    repaired = (
        resolve_ancestors(nodes)
        .join(known_parents, "node_id", "left")
        .select(
            "node_id",
            "node_type",
            F.when(should_reparent, F.col("offer.parent_id"))
            .otherwise(F.col("parent_id"))
            .alias("parent_id"),
            "display_name",
            F.when(should_reparent, "reparented").otherwise("kept").alias("action"),
        )
    )
    missing_nodes = known_nodes.join(nodes, "node_id", "left_anti").withColumn(
        "action", F.lit("added")
    )
    candidates = materialize(
        repaired.unionByName(missing_nodes, allowMissingColumns=True)
    )

    # Resolve all candidates in one traversal to find the missing nodes that existing nodes need.
    resolved = resolve_ancestors(candidates).join(
        candidates.select("node_id", "action"), "node_id"
    )
    existing = resolved.where("action != 'added'")
    required_ids = existing.select(
        F.explode("ancestors.id").alias("node_id")
    ).distinct()
    added = resolved.where("action = 'added'").join(
        required_ids, "node_id", "left_semi"
    )
    return existing.unionByName(added).select(
        *candidates.columns, has_org_root.alias("sound")
    )


def _resolve_valid_projects(nodes: DataFrame) -> DataFrame:
    projects = nodes.where(F.col("node_type") == PROJECT)
    return resolve_ancestors(nodes, projects).where(F.col("error").isNull())


def _get_parent_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes that have at least one child."""
    parent_ids = nodes.select("parent_id").distinct().toDF("node_id")
    return nodes.join(parent_ids, "node_id", "left_semi")


def _build_ancestor_chains(nodes: DataFrame) -> DataFrame:
    """Extend each ``chain`` by pointer jumping until it hits a root, a missing node or a cycle.

    A chain starts with the node itself, and ``next_id`` is the next ancestor to resolve. Each pass
    is materialized, so losing an executor requires recomputing at most one pass.
    """
    is_pending = F.expr("next_id IS NOT NULL AND error IS NULL")
    # Finished chains join on their own id to avoid skew on a null join key.
    join_condition = F.when(is_pending, F.col("next_id")).otherwise(
        F.col("node_id")
    ) == F.col("rest_id")
    extended_columns = _extend_chain(is_pending)
    error = F.coalesce(
        "error", F.when(F.array_contains("chain.id", F.col("next_id")), CYCLE)
    )

    chains = nodes.select(
        "node_id",
        F.array(to_chain_entry()).alias("chain"),
        F.col("parent_id").alias("next_id"),
        F.lit(None).cast("string").alias("error"),
    )
    for pass_count in count(1):
        suffixes = chains.toDF("rest_id", "rest_chain", "rest_next_id", "rest_error")
        for _ in range(JOINS_PER_PASS):
            chains = chains.join(suffixes, join_condition, "left").select(
                *extended_columns
            )
        chains = materialize(chains.withColumn("error", error))
        if chains.where(is_pending).isEmpty():
            logger.info("walked the tree in %d passes", pass_count)
            return chains


def _extend_chain(is_pending: Column) -> list[Column]:
    """Return the columns that append the joined suffix (``rest_*``) to each pending chain."""
    can_extend = is_pending & F.isnotnull("rest_id")
    chain = F.when(can_extend, F.concat("chain", "rest_chain")).otherwise(
        F.col("chain")
    )
    next_id = F.when(can_extend, F.col("rest_next_id")).otherwise(F.col("next_id"))
    error = F.when(can_extend, F.col("rest_error")).when(is_pending, MISSING_ANCESTOR)
    return [
        F.col("node_id"),
        chain.alias("chain"),
        next_id.alias("next_id"),
        error.otherwise(F.col("error")).alias("error"),
    ]
