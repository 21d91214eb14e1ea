"""Building and merging maps without depending on the session's policy for repeated keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallytree.functions.columns import ColumnOrName, as_column


def collect_map(key: ColumnOrName, value: ColumnOrName) -> Column:
    """Aggregate: a map with its keys in code point order, leaving out null keys.

    Reduce the rows to one per key first, so that a group is no larger than its finished map.
    """
    key = as_column(key)
    entry = F.when(
        key.isNotNull(), F.struct(key.alias("key"), as_column(value).alias("value"))
    )
    return F.map_from_entries(F.sort_array(F.collect_list(entry)))


def merge_maps(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Add the entries of ``new`` to ``old``, replacing equal keys. Nothing is ever removed."""
    merged = F.map_zip_with(
        old, new, lambda _, before, after: F.coalesce(after, before)
    )
    return F.coalesce(merged, new, old)


def merge_maps_by_max(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Merge two maps, keeping the greater value of each key.

    With values that start with a sequence number, the newest wins in any order of merging.
    """
    merged = F.map_zip_with(
        old, new, lambda _, before, after: F.greatest(before, after)
    )
    return F.coalesce(merged, new, old)


def keep_last_of_each_key(parsed: Column) -> Column:
    """Repair a map parsed from JSON text, in which a key may stand more than once."""
    keys = F.map_keys(parsed)
    last = F.filter(
        F.reverse(F.map_entries(parsed)),
        lambda entry, index: F.array_position(F.reverse(keys), entry["key"])
        == index + 1,
    )
    has_repeats = F.array_size(F.array_distinct(keys)) < F.array_size(keys)
    return F.when(has_repeats, F.map_from_entries(last)).otherwise(parsed)
