"""Ancestry paths: ``/organization/folder/.../folder/``, root first, excluding the project."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallytree.functions.columns import ColumnOrName, as_column
from tallytree.functions.text import or_empty


def path_ids(path: ColumnOrName) -> Column:
    """Split a path into ids. Index 0 is the organization and index n is the folder at level n."""
    return F.array_remove(F.split(path, "/"), "")


def level_id(path: ColumnOrName, level: int) -> Column:
    """Return the id at ``level`` (0 is the organization), or null if the path is not that deep."""
    return F.get(path_ids(path), level)


def organization_id(path: ColumnOrName) -> Column:
    """Return ``level_id(path, 0)`` without splitting the whole path, for use on every billing row."""
    return F.nullif(F.substring_index(F.ltrim(path, F.lit("/")), "/", 1), F.lit(""))


def has_folders(path: ColumnOrName, count: int) -> Column:
    """Check whether the path contains an organization and at least ``count`` folders."""
    return F.array_size(path_ids(path)) > count


def has_ancestor(
    path: ColumnOrName, ancestor_id: str, substring: bool = False
) -> Column:
    """Check whether the path contains the id. With ``substring``, part of a longer id also matches."""
    # The substring predicate comes first because it can be pushed down to the Parquet reader.
    has_substring = as_column(path).contains(ancestor_id)
    return (
        has_substring
        if substring
        else has_substring & F.array_contains(path_ids(path), ancestor_id)
    )


def path_segment(path: ColumnOrName, index: int) -> Column:
    """Return the raw segment at ``index``, counting empty ones: 0 is '' and 1 is the organization."""
    return F.get(F.split(path, "/"), index)


def folder_part(path: ColumnOrName) -> Column:
    """Return the part of the path after the organization id, regardless of that id's length."""
    trimmed_path = F.ltrim(path, F.lit("/"))
    return F.substr(trimmed_path, F.length(organization_id(path)) + 1)


def join_path(segments: ColumnOrName) -> Column:
    """Concatenate an array of segments, prefixing each with a slash. Nulls are treated as empty."""
    return F.array_join(
        F.transform(segments, lambda s: F.concat(F.lit("/"), or_empty(s))), ""
    )
