"""Member documents: each member's latest model scores as one JSON object in a wide-column cell."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallytree.functions.columns import let, with_columns_once
from tallytree.functions.documents import parse_json, replace_numbers
from tallytree.functions.maps import (
    collect_map,
    keep_last_of_each_key,
    merge_maps_by_max,
)
from tallytree.operators.ordered import with_row_number_and_lead
from tallytree.sources.scratch import materialize

CELL_KEY = ["row_key", "family", "qualifier"]


@dataclass(frozen=True)
class CellColumn:
    """The column family and qualifier under which the documents are stored."""

    family: str = "offers"
    qualifier: str = "category"


OFFERS_COLUMN = CellColumn()


def filter_member_rows(scores: DataFrame) -> DataFrame:
    """Keep score rows with a non-null member id. An empty string is a valid id."""
    return scores.where(F.col("id_no").isNotNull())


def get_latest_values(scores: DataFrame) -> DataFrame:
    """Return the latest non-null value per member and model as a ``(seq, r_bb)`` struct.

    The struct is named ``latest``. A member's rows with a null model or value are collapsed into
    one row with a null ``modelcode``. If the source has no ``seq`` column, the maximum value is
    treated as the latest.
    """
    seq = (
        F.col("seq")
        if "seq" in map(str.lower, scores.columns)
        else F.lit(0).cast("bigint")
    )
    model = F.when(F.col("r_bb").isNotNull(), F.col("modelcode")).alias("modelcode")
    latest = F.max(F.struct(seq.alias("seq"), "r_bb")).alias("latest")
    return filter_member_rows(scores).groupBy("id_no", model).agg(latest)


def collect_member_scores(scores: DataFrame) -> DataFrame:
    """Aggregate to one row per member, with ``scores`` (model to ``(seq, r_bb)``) and ``last_seq``.

    Superseded rows are dropped first, so group size is bounded by the number of models.
    """
    by_member = get_latest_values(scores).groupBy("id_no")
    return by_member.agg(
        collect_map("modelcode", "latest").alias("scores"),
        F.max("latest.seq").alias("last_seq"),
    )


def build_score_history(scores: DataFrame) -> DataFrame:
    """Return each member's deduplicated rows with their row number (``place``) and ``status``.

    A score is 'current', or 'replaced' by the row whose ``seq`` is ``replaced_by``. A row with a
    null model or value is 'unusable'. Rows are numbered in ``seq`` order within ranges of ``seq``,
    so no single task has to hold a long history.
    """
    deduped = materialize(
        filter_member_rows(scores)
        .select("id_no", "seq", "modelcode", "r_bb")
        .distinct()
    )
    block = F.shiftright("seq", 16)
    is_usable = F.isnotnull("modelcode") & F.isnotnull("r_bb")
    with_model = deduped.withColumn("model", F.when(is_usable, F.col("modelcode")))
    with_next_seq = with_row_number_and_lead(
        with_model, ["id_no", "model"], "seq", block
    ).select(*deduped.columns, F.when(is_usable, F.col("next")).alias("replaced_by"))
    status = F.when(~is_usable, "unusable").when(F.isnull("replaced_by"), "current")
    return with_row_number_and_lead(
        materialize(with_next_seq), ["id_no"], "seq", block
    ).select(
        "id_no",
        "place",
        *deduped.columns[1:],
        status.otherwise("replaced").alias("status"),
        "replaced_by",
    )


def merge_member_scores(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Merge each incoming member's score map with the existing one, keeping the latest scores."""
    previous = existing.select(
        "id_no",
        F.col("scores").alias("known_scores"),
        F.col("last_seq").alias("known_seq"),
    )
    return incoming.join(previous, "id_no", "left").select(
        "id_no",
        merge_maps_by_max("known_scores", "scores").alias("scores"),
        F.greatest("known_seq", "last_seq").alias("last_seq"),
    )


def documents(member_scores: DataFrame) -> DataFrame:
    """Serialize each member's scores to a JSON ``document``, sorting keys for determinism."""
    sorted_scores = F.map_from_entries(F.sort_array(F.map_entries(_score_values())))
    return member_scores.select(
        "id_no", F.to_json(sorted_scores).alias("document"), "last_seq"
    )


def to_cells(
    member_documents: DataFrame, column: CellColumn = OFFERS_COLUMN
) -> DataFrame:
    """Convert documents to cells with four UTF-8 encoded binary columns."""
    string_cols = {
        "row_key": F.col("id_no"),
        "family": F.lit(column.family),
        "qualifier": F.lit(column.qualifier),
        "value": F.col("document"),
    }
    binary_cols = [col.cast("binary").alias(name) for name, col in string_cols.items()]
    return member_documents.select(*binary_cols)


def hex_encode_cells(cells: DataFrame) -> DataFrame:
    """Hex-encode cells for display and comparison, since their bytes may not be valid text."""
    return cells.select(
        [F.hex(name).alias(f"{name}_hex") for name in [*CELL_KEY, "value"]]
    )


def from_cells(cells: DataFrame, column: CellColumn = OFFERS_COLUMN) -> DataFrame:
    """Decode the cells of ``column`` to ``id_no`` and ``document`` (null if not valid UTF-8)."""
    in_column = (F.col("family") == F.lit(column.family).cast("binary")) & (
        F.col("qualifier") == F.lit(column.qualifier).cast("binary")
    )
    return cells.where(in_column).select(
        F.col("row_key").cast("string").alias("id_no"),
        F.try_validate_utf8(F.col("value").cast("string")).alias("document"),
    )


def stored_scores(cells: DataFrame, column: CellColumn = OFFERS_COLUMN) -> DataFrame:
    """Return one row per stored score, or one status row for an empty or malformed document."""
    status = (
        F.when(F.col("stored").isNull(), "malformed")
        .when(F.size("stored") == 0, "empty")
        .otherwise("ok")
    )
    return _parse_stored_documents(cells, column).select(
        "id_no",
        F.explode_outer("stored").alias("modelcode", "r_bb"),
        status.alias("status"),
    )


def extract_stored_strings(
    cells: DataFrame, column: CellColumn = OFFERS_COLUMN
) -> DataFrame:
    """Return stored values as ``(id_no, modelcode, r_bb)``, with null in place of JSON numbers."""
    parsed = _parse_stored_documents(cells, column, numbers="null")
    return parsed.select("id_no", F.explode("stored").alias("modelcode", "r_bb"))


def changes(
    scores: DataFrame, cells: DataFrame, column: CellColumn = OFFERS_COLUMN
) -> DataFrame:
    """Return the scores that a load would add, change or remove in the stored documents."""
    value_pairs = F.map_zip_with(
        F.coalesce("stored", F.create_map()),
        _score_values(),
        lambda _, old, new: F.struct(old.alias("old_value"), new.alias("new_value")),
    )
    old = F.col("pair.old_value")
    new = F.col("pair.new_value")
    action = (
        F.when(old.isNull(), "add").when(new.isNull(), "remove").otherwise("change")
    )
    return (
        collect_member_scores(scores)
        .join(_parse_stored_documents(cells, column), "id_no", "left")
        .select("id_no", F.explode(value_pairs).alias("modelcode", "pair"))
        .where(~old.eqNullSafe(new))
        .select("id_no", "modelcode", action.alias("action"), old, new)
    )


def _score_values() -> Column:
    """Return the ``scores`` map without its sequence numbers."""
    return F.transform_values("scores", lambda _, latest: latest["r_bb"])


def _parse_stored_documents(
    cells: DataFrame, column: CellColumn, numbers: str = '"$2"'
) -> DataFrame:
    """Parse each stored document into a string map, or null if it is not one valid JSON object.

    The parser normalizes numbers, e.g. 0.50 to 0.5. A document that may contain any is therefore
    reparsed with each number replaced by ``numbers``, by default its original text in quotes.
    """
    schema = "map<string,string>"
    parsed = with_columns_once(
        from_cells(cells, column), {"stored": parse_json("document", schema)}
    )
    stored = keep_last_of_each_key(F.col("stored"))
    reparsed = let(
        F.from_json(replace_numbers("document", numbers), schema), keep_last_of_each_key
    )
    merged = F.map_zip_with(
        stored,
        reparsed,
        lambda _, old, new: F.when(old.rlike(r"\A[\[{]"), old).otherwise(new),
    )
    may_contain_number = F.isnotnull("stored") & F.col("document").rlike(r":\s*-?[0-9]")
    return parsed.select(
        "id_no", F.when(may_contain_number, merged).otherwise(stored).alias("stored")
    )
