"""CSV I/O for label sheets, in the seven-column format and the legacy five-column format.

Every reader returns the seven string columns plus a ``row_no`` that increases in input order,
because later requests override earlier ones and DataFrames are unordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallytree.functions.text import parse_yes_flag, or_empty
from tallytree.schemas import LEGACY_SHEET_COLUMNS, SHEET_COLUMNS
from tallytree.sources.files import EXPORT_KIND, resolve_input_path
from tallytree.sources.versions import VersionedFolder

# Embedded quotes are escaped by doubling. Whitespace is preserved here and trimmed in validation.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Matches zero or more complete fields followed by an unterminated quoted field.
_UNCLOSED_QUOTE_PATTERN = r'\A((?:(?:"(?:[^"]|"")*+"|(?!"))[^,]*+,)*+)"(?:[^"]|"")*+\z'


def read_sheet(
    spark: SparkSession, path: str | None, header: bool = False, multiline: bool = True
) -> DataFrame:
    """Read seven-column CSV files in filename order, mapping columns by position, not by header.

    ``multiline`` allows line breaks in quoted fields but limits parallelism to one task per file.
    Disable it only for large files known to have no embedded line breaks.
    """
    # Without lineSep, the parser would infer the line ending from one field and rewrite the others.
    reader = spark.read.options(
        **CSV_OPTIONS, header=header, multiLine=multiline, lineSep="\n"
    )
    raw_df = reader.csv(
        resolve_input_path(spark, path, "label sheet"),
        schema=_build_string_schema(SHEET_COLUMNS),
    )
    # With that separator, CRLF input leaves a trailing carriage return in each row's last field.
    columns = [
        F.regexp_replace(or_empty(name), r"\r\z", "").alias(name)
        for name in SHEET_COLUMNS
    ]
    return _add_row_numbers(
        raw_df.where(F.concat_ws("", *SHEET_COLUMNS) != "\r")
    ).select("row_no", *columns)


def read_legacy_sheet(
    spark: SparkSession, path: str | None, header: bool = False
) -> DataFrame:
    """Read five-column CSV files in filename order. ``header`` skips each file's first line.

    This format has one record per line. A field with an unclosed quote at the end of the line is
    truncated, so it is read as empty and never applied.
    """
    lines_df = _add_row_numbers(
        spark.read.text(resolve_input_path(spark, path, "label sheet"))
    )
    cleaned_line = F.regexp_replace("value", _UNCLOSED_QUOTE_PATTERN, '$1""')
    return _parse_legacy_lines(
        lines_df, cleaned_line, is_header=F.col("opens_file") & F.lit(header)
    )


def parse_sheet_uploads(uploads_df: DataFrame) -> DataFrame:
    """Parse a table of uploads, each holding a full five-column CSV file and its header flag.

    ``row_no`` is a struct of upload ID and line number.
    """
    lines_df = uploads_df.select(
        "upload_id",
        "header_flag",
        F.posexplode(F.split("csv_text", r"\r?\n")).alias("at", "line"),
    ).withColumn("row_no", F.struct("upload_id", (F.col("at") + 1).alias("line_no")))
    is_header = (F.col("at") == 0) & parse_yes_flag("header_flag")
    return _parse_legacy_lines(lines_df, F.col("line"), is_header)


def write_sheet(requests_df: DataFrame, path: str) -> str:
    """Export requests as seven-column CSV without a header and return the output directory."""
    writer = (
        requests_df.select(*SHEET_COLUMNS)
        .write.format("csv")
        .options(**CSV_OPTIONS, emptyValue="")
    )
    return (
        VersionedFolder(requests_df.sparkSession, path).write(writer, EXPORT_KIND).path
    )


def _build_string_schema(column_names: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in column_names)


def _parse_legacy_lines(
    lines_df: DataFrame, line: Column, is_header: Column
) -> DataFrame:
    parsed_df = lines_df.where((line != "") & ~is_header).select(
        "row_no",
        F.inline(
            F.array(
                F.from_csv(
                    line, _build_string_schema(LEGACY_SHEET_COLUMNS), CSV_OPTIONS
                )
            )
        ),
    )
    columns = [
        (or_empty(c) if c in LEGACY_SHEET_COLUMNS else F.lit("")).alias(c)
        for c in SHEET_COLUMNS
    ]
    return parsed_df.select("row_no", *columns)


def _add_row_numbers(scan_df: DataFrame) -> DataFrame:
    """Add a 1-based ``row_no`` to a file scan and flag each file's first row as ``opens_file``.

    Spark assigns consecutive IDs within each file split, so only one summary row per split has to
    be sorted to compute that split's starting row number.
    """
    split_key = ["_file", "_offset"]
    indexed_df = scan_df.withColumns(
        {
            "_file": F.col("_metadata.file_path"),
            "_offset": F.col("_metadata.file_block_start"),
            "_id": F.monotonically_increasing_id(),
        }
    )
    split_window = Window.orderBy(*split_key)
    splits_df = (
        indexed_df.groupBy(*split_key)
        .agg(F.min("_id").alias("_first_id"), F.count("*").alias("_size"))
        .select(
            *split_key,
            "_first_id",
            (F.sum("_size").over(split_window) - F.col("_size")).alias("_rows_before"),
            (~F.lag("_file").over(split_window).eqNullSafe(F.col("_file"))).alias(
                "_first_split"
            ),
        )
    )
    position = F.col("_id") - F.col("_first_id")
    return indexed_df.join(splits_df, split_key).select(
        (F.col("_rows_before") + position + 1).alias("row_no"),
        (F.col("_first_split") & (position == 0)).alias("opens_file"),
        *scan_df.columns,
    )
