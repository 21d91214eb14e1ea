"""Plans for member scores, their JSON documents and score-based offer selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallytree.jobs import members as jobs
from tallytree.models import completion
from tallytree.operators import members, offers, sketches
from tallytree.plans.trial import create_temp_table
from tallytree.sources.inputs import load


def member_cells_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the member documents into the store and return all of its cells, hex-encoded.

    A document is a JSON object of a member's latest score per model, with sorted keys. It
    overwrites the member's cell in the offers column; all other cells are unchanged.

    The ``load-members`` command runs the same job with a custom query file, family and qualifier.
    """
    target = create_temp_table(spark, load(spark, data_dir, "member_cells"))
    jobs.load_cells(scan_sql_file(spark, data_dir), target)
    return members.hex_encode_cells(target.read())


def write_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the member documents into an empty store and read them back."""
    target = create_temp_table(spark)
    jobs.load_cells(_load_scores(spark, data_dir), target)
    return members.from_cells(target.read())


def scan_sql_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows selected by the load job's source query."""
    return jobs.read_source_scores(
        spark, {"member_scores": _load_scores(spark, data_dir)}
    )


def key_member_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score rows that have a member ID."""
    return members.filter_member_rows(_load_scores(spark, data_dir))


def group_by_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each member's latest row per model into a JSON array sorted by model."""
    entries = F.sort_array(F.map_entries("scores"))
    score_structs = F.transform(
        entries,
        lambda entry: F.struct(
            entry.key.alias("modelcode"), entry.value.seq, entry.value.r_bb
        ),
    )
    typed_scores = score_structs.cast(
        "array<struct<modelcode string, seq bigint, r_bb string>>"
    )
    return members.collect_member_scores(_load_scores(spark, data_dir)).select(
        "id_no",
        F.size("scores").alias("model_count"),
        "last_seq",
        F.to_json(typed_scores).alias("rows"),
    )


def member_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's ordered score history, with the row that superseded each score.

    The ``store-score-history`` command writes it to a given location.
    """
    output = create_temp_table(spark)
    jobs.store_histories(_load_scores(spark, data_dir), output)
    return output.read()


def member_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each member's latest scores as one JSON object."""
    return members.documents(
        members.collect_member_scores(_load_scores(spark, data_dir))
    )


def encode_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that a load would write, hex-encoded."""
    return members.hex_encode_cells(members.to_cells(member_documents(spark, data_dir)))


def read_member_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the scores from the stored documents, reporting empty or malformed documents.

    If a document has duplicate keys, the last value wins.
    """
    return members.stored_scores(load(spark, data_dir, "member_cells"))


def member_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores that a load would add, change or remove (dry run).

    Scores are compared as strings. Members that exist only in the store are unaffected by a load
    and are omitted.
    """
    return members.changes(
        _load_scores(spark, data_dir), load(spark, data_dir, "member_cells")
    )


def model_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between each offer model's new and stored scores."""
    return offers.compute_score_drift(
        _load_scores(spark, data_dir), load(spark, data_dir, "member_cells")
    )


def top_offers_per_member(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return each member's highest-scoring offer models.

    Only a model's latest score is used, and only if it is a plain number.
    """
    return offers.get_top_offers(_load_scores(spark, data_dir), count)


def model_top_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer model's audience: the top decile of its members by score.

    Ranks are exact. The decile size is rounded up, and all members tied at the cutoff are included.
    """
    return offers.build_audiences(_load_scores(spark, data_dir))


def approx_model_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of members shared by each pair of offer models."""
    return sketches.estimate_model_overlap(_load_scores(spark, data_dir))


def member_score_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each member's missing scores.

    A 10% holdout of the known scores is excluded from training and returned as ``held_out``
    alongside the predictions, so the error can be measured directly from the result.
    """
    return completion.impute_scores(_load_scores(spark, data_dir))


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "member_scores")
