"""Run streaming jobs from a file source or by replaying a persisted table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tallytree.errors import InputError
from tallytree.schemas import validate_schema
from tallytree.session import setting
from tallytree.sources.filesystem import FileSystem
from tallytree.sources.inputs import repartition_if_skewed
from tallytree.sources.scratch import new_scratch_path, scratch_scope
from tallytree.streaming.job import StreamJob

# Historical data is mostly sorted, so few tasks write each batch. Small files allow parallel reads.
_ROWS_PER_FILE = 100_000


def run_file_stream(
    job: StreamJob,
    input_dir: str,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Run ``job`` on the Parquet files that arrive in ``input_dir``, oldest first.

    The job polls at ``trigger_interval`` if given, and otherwise stops once all available input is
    processed. Later runs resume from the job's checkpoint.
    """
    if files_per_batch is not None and job.NEEDS_WHOLE_DAYS:
        raise InputError(
            "this job cannot limit its files per batch, since that could split a day"
        )
    fs = FileSystem(job.spark, input_dir)
    if not fs.has_match(input_dir):
        raise InputError(f"inbox not found: {input_dir}")
    # With an explicit schema, files from the wrong table would silently be read as all-null rows.
    if sample_path := next(fs.glob(f"{input_dir}/*.parquet"), None):
        validate_schema(job.spark.read.parquet(sample_path), job.SCHEMA, sample_path)
    reader = job.spark.readStream.schema(job.SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    job.run(reader.parquet(input_dir), trigger_interval)


def replay(
    job: StreamJob,
    df: DataFrame,
    split_column: str,
    in_order: bool = True,
    batches: int = 3,
) -> DataFrame:
    """Replay historical data through a new ``job`` and return its result.

    The data is split into at most ``batches`` file batches of similar size, and the job is
    restarted for each. Rows with the same value of ``split_column`` (date or numeric) share a
    batch. Batches are ordered by that column unless ``in_order`` is false.
    """
    spark = job.spark
    batch_index = (
        _assign_quantile_bucket(df, split_column, batches)
        if in_order
        else F.pmod(F.hash(split_column), F.lit(batches))
    )
    df = repartition_if_skewed(df).select(
        *job.SCHEMA.names, batch_index.alias("delivery")
    )

    with scratch_scope(spark):
        staging_dir = new_scratch_path(spark)
        input_dir = new_scratch_path(spark)
        fs = FileSystem(spark, input_dir)
        # Allow more concurrent writers than output partitions, or Spark sorts all rows first.
        with setting(
            spark, "spark.sql.maxConcurrentOutputFileWriters", str(batches + 1)
        ):
            writer = df.write.partitionBy("delivery").option(
                "maxRecordsPerFile", _ROWS_PER_FILE
            )
            writer.parquet(staging_dir)
        if not fs.has_match(f"{staging_dir}/delivery=*"):
            # A job needs at least one batch, even an empty one, to create its tables.
            df.drop("delivery").write.parquet(f"{staging_dir}/delivery=0")
        fs.make_folder(input_dir)
        for partition in (f"delivery={i}" for i in range(batches)):
            if fs.exists(f"{staging_dir}/{partition}"):
                fs.move(f"{staging_dir}/{partition}", f"{input_dir}/{partition}")
                job.run(spark.readStream.schema(df.schema).parquet(input_dir))
    return job.result()


def _assign_quantile_bucket(df: DataFrame, column: str, num_buckets: int) -> Column:
    """Return each row's zero-based approximate quantile bucket for ``column``."""
    is_date = isinstance(df.schema[column].dataType, DateType)
    numeric_value = F.unix_date(column) if is_date else F.col(column)
    probabilities = [i / num_buckets for i in range(1, num_buckets + 1)]
    bounds = (
        df.select(F.percentile_approx(numeric_value, probabilities, 100)).first()[0]
        or []
    )
    return sum(((numeric_value > bound).cast("int") for bound in bounds[:-1]), F.lit(0))
