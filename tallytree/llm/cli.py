"""CLI commands for the corpus operators. Each reads an input table and writes a new output table."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tallytree.cli.options import OUTPUT, OVERWRITE, Commands, location, option, pair
from tallytree.errors import InputError
from tallytree.llm import (
    bpe,
    jaccard_join,
    language,
    licences,
    line_dedup,
    mixing,
    neighbours,
    quality,
    substring_dedup,
    suffix_dedup,
)
from tallytree.sources.inputs import read_table
from tallytree.sources.tables import Table

commands = Commands()

_IO_OPTIONS = (location("--input", "the table to read"), OUTPUT, OVERWRITE)
_PERCENT_OPTION = option(
    "--percent", "the least Jaccard index of a link", type=int, default=80
)


@commands.command(*_IO_OPTIONS)
def scan_licences(spark: SparkSession, args: Namespace) -> None:
    """Add the licences detected in each document, along with their terms."""
    _write_output(licences.scan_licences(_read_input(spark, args)), args)


@commands.command(*_IO_OPTIONS)
def filter_quality(spark: SparkSession, args: Namespace) -> None:
    """Keep the documents that pass all quality rules."""
    _write_output(quality.filter_by_quality(_read_input(spark, args)), args)


@commands.command(
    *_IO_OPTIONS, location("--labelled", "texts with their lang, to learn from")
)
def identify_languages(spark: SparkSession, args: Namespace) -> None:
    """Add each document's language."""
    docs = _read_input(spark, args)
    models = language.train_language_models(read_table(spark, args.labelled))
    _write_output(language.identify_language(docs, models), args)


@commands.command(*_IO_OPTIONS, _PERCENT_OPTION)
def dedup_lines(spark: SparkSession, args: Namespace) -> None:
    """Remove near-duplicate lines, keeping one per group."""
    config = line_dedup.LineDedupConfig(args.percent)
    _write_output(
        line_dedup.remove_repeated_lines(_read_input(spark, args), config), args
    )


@commands.command(
    *_IO_OPTIONS,
    _PERCENT_OPTION,
    option("--words", "words per shingle", type=int, default=5),
)
def dedup_documents(spark: SparkSession, args: Namespace) -> None:
    """Remove near-duplicate documents, keeping one per group."""
    config = jaccard_join.JaccardConfig(args.percent, args.words)
    _write_output(
        jaccard_join.drop_near_duplicates(_read_input(spark, args), config), args
    )


@commands.command(
    *_IO_OPTIONS, option("--bytes", "the shortest repeat", type=int, default=50)
)
def dedup_bytes(spark: SparkSession, args: Namespace) -> None:
    """Remove byte sequences that appear in an earlier document."""
    _write_output(
        suffix_dedup.remove_repeated_bytes(_read_input(spark, args), args.bytes), args
    )


@commands.command(
    *_IO_OPTIONS, option("--words", "the shortest repeat", type=int, default=20)
)
def dedup_passages(spark: SparkSession, args: Namespace) -> None:
    """Remove repeated word sequences, keeping the first occurrence."""
    _write_output(
        substring_dedup.remove_repeated_words(_read_input(spark, args), args.words),
        args,
    )


@commands.command(
    *_IO_OPTIONS,
    option(
        "--weights",
        "weights",
        type=pair,
        nargs="+",
        required=True,
        metavar="SOURCE=WEIGHT",
    ),
    option(
        "--total",
        "the size of the mix, as a multiple of the input's",
        type=float,
        default=1.0,
    ),
    option("--max-copies", "how often a document may be taken", type=int, default=2),
)
def mix_sources(spark: SparkSession, args: Namespace) -> None:
    """Resample the sources to the given weights; sources without a weight are excluded."""
    try:
        weight_rows = [(source, float(weight)) for source, weight in args.weights]
    except ValueError as error:
        raise InputError(f"a weight must be a number: {error}") from error
    weights = mixing.weights_from_table(
        spark.createDataFrame(weight_rows, "source string, weight double")
    )
    config = mixing.MixConfig(weights, args.total, args.max_copies)
    _write_output(mixing.mix_sources(_read_input(spark, args), config), args)


@commands.command(
    *_IO_OPTIONS,
    location("--vocabulary", "a local file of token ranks", required=False),
)
def encode(spark: SparkSession, args: Namespace) -> None:
    """Add each document's token ids."""
    _write_output(
        bpe.encode(_read_input(spark, args), bpe.load_tokenizer(args.vocabulary)), args
    )


@commands.command(
    *_IO_OPTIONS,
    location("--queries", "the embeddings to search for"),
    option("--count", "neighbours per query", type=int, default=20),
)
def find_neighbours(spark: SparkSession, args: Namespace) -> None:
    """Find each query's nearest embeddings by inner product."""
    candidates = _read_input(spark, args)
    queries = read_table(spark, args.queries)
    _write_output(neighbours.nearest_neighbours(queries, candidates, args.count), args)


def _read_input(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the input table, failing fast if the output is already complete and overwrite is off."""
    Table(spark, args.output).refuse_if_finished(unless=args.overwrite)
    return read_table(spark, args.input)


def _write_output(df: DataFrame, args: Namespace) -> None:
    Table(df.sparkSession, args.output).replace(df)
