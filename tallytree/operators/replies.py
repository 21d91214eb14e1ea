"""Parsing of raw ancestry lookup responses: JSON arrays of a project's ancestors, nearest first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallytree.functions.columns import with_columns_once
from tallytree.functions.documents import parse_json
from tallytree.operators.joins import lookup
from tallytree.operators.tree import FOLDER, MISSING_ANCESTOR, ORGANIZATION

BODY_SCHEMA = (
    "struct<ancestor array<struct<resourceId struct<type string, id string>>>>"
)
UNUSABLE_REPLY = "unusable_reply"

# Sort key that orders a project's responses chronologically.
ORDER_COLUMNS = ["fetched_at", "response_id"]

_REPLY_KEY = ["response_id", "projectid", "fetched_at"]


def parse(responses: DataFrame) -> DataFrame:
    """Parse the body into ``ancestors``, an array of ``(type, id)``; null if there are none."""
    body = parse_json("body", BODY_SCHEMA)
    parsed = with_columns_once(responses, {"ancestors": body["ancestor"]["resourceId"]})
    return parsed.withColumn(
        "ancestors", F.when(F.array_size("ancestors") > 0, F.col("ancestors"))
    )


def filter_usable(responses: DataFrame) -> DataFrame:
    """Parse the responses and keep those with at least one ancestor."""
    return parse(responses).where(F.col("ancestors").isNotNull())


def flatten(responses: DataFrame) -> DataFrame:
    """Deduplicate the responses and explode them to one row per ancestor."""
    entries = parse(responses.distinct()).select(
        *_REPLY_KEY, F.posexplode("ancestors").alias("hop", "entry")
    )
    return entries.select(
        *_REPLY_KEY,
        "hop",
        *[F.col("entry")[field].alias(f"ancestor_{field}") for field in ("type", "id")],
    )


def latest(responses: DataFrame) -> DataFrame:
    """Return each project's latest row by ``fetched_at``, then ``response_id``, with all columns."""
    value_cols = [column for column in responses.columns if column != "projectid"]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*ORDER_COLUMNS))
    return (
        responses.groupBy("projectid")
        .agg(latest_row.alias("last"))
        .select("projectid", "last.*")
    )


def resolve(responses: DataFrame, nodes: DataFrame) -> DataFrame:
    """Look up the folder and organization names for each distinct response.

    Ancestor chains have the same format as in ``tree``. ``error`` is 'unusable_reply' if the body
    has no ancestors, 'missing_ancestor' if a folder or organization has no match in ``nodes`` by id
    and type, and null otherwise.
    """
    entries = (
        parse(responses)
        .select(*_REPLY_KEY, F.posexplode_outer("ancestors").alias("hop", "entry"))
        .select(*_REPLY_KEY, "hop", "entry.id", "entry.type")
    )
    needs_name = F.col("type").isin(ORGANIZATION, FOLDER)
    node_names = nodes.select(
        F.col("node_id").alias("id"),
        F.col("node_type").alias("type"),
        F.col("display_name").alias("name"),
        F.lit(True).alias("known"),
    ).where(needs_name)
    error = F.when(F.count("hop") == 0, UNUSABLE_REPLY).when(
        F.bool_or(needs_name & F.col("known").isNull()), MISSING_ANCESTOR
    )
    ancestors = F.sort_array(F.collect_set(F.struct("hop", "id", "type", "name")))
    return (
        lookup(entries, node_names, ["id", "type"])
        .groupBy(*_REPLY_KEY)
        .agg(ancestors.alias("ancestors"), error.alias("error"))
    )


def sightings(responses: DataFrame) -> DataFrame:
    """Return the ancestry ``path`` of each usable response, in the billing path format."""
    containers = F.filter(
        "ancestors", lambda entry: entry["type"].isin(ORGANIZATION, FOLDER)
    )
    # The empty strings add the leading and trailing slashes; concat_ws skips null ids.
    path = F.concat_ws("/", F.lit(""), F.reverse(containers["id"]), F.lit(""))
    return filter_usable(responses).select(*_REPLY_KEY, path.alias("path"))


def get_last_known_parents(responses: DataFrame) -> DataFrame:
    """Return ``(node_id, node_type, parent_id)`` per node from the latest response listing it."""
    exploded_ancestors = F.posexplode("ancestors").alias("hop", "entry")
    entries = parse(responses).select(*ORDER_COLUMNS, "ancestors", exploded_ancestors)
    parent_id = F.get("ancestors", F.col("hop") + 1)["id"].alias("parent_id")
    observation = F.struct(
        *ORDER_COLUMNS, "hop", F.col("entry.type").alias("node_type"), parent_id
    )
    return (
        entries.where("entry.type IS NOT NULL AND entry.id IS NOT NULL")
        .groupBy(F.col("entry.id").alias("node_id"))
        .agg(F.max(observation).alias("last"))
        .select("node_id", "last.node_type", "last.parent_id")
    )
