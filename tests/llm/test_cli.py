"""Tests that corpus commands can be chained and do not overwrite existing output."""

from tallytree.cli import main
from tallytree.llm.cli import commands
from tallytree.sources.inputs import read_table


def test_commands_chain_and_reject_existing_output(spark, small_dir, tmp_path):
    def run_command(command, input_path, output_name):
        arguments = [
            command,
            "--input",
            str(input_path),
            "--output",
            str(tmp_path / output_name),
        ]
        return main(arguments, spark, [commands])

    assert run_command("filter-quality", f"{small_dir}/documents.parquet", "good") == 0
    assert run_command("encode", tmp_path / "good", "tokens") == 0
    assert run_command("scan-licences", tmp_path / "good", "tokens") == 2
    encoded_rows = read_table(spark, str(tmp_path / "tokens")).collect()
    assert encoded_rows and all(len(row.token_ids) >= 50 for row in encoded_rows)
