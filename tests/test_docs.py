"""Tests that the documentation lists every CLI command and named query."""

import re
from pathlib import Path

import pytest

from tallytree.cli import main
from tallytree.plans.catalog import get_named_queries

REPO_ROOT = Path(__file__).parents[1]


def test_readme_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    commands = re.findall(r"^ {4}([a-z-]+)", capsys.readouterr().out, re.MULTILINE)
    readme = (REPO_ROOT / "README.md").read_text("utf-8")
    assert commands and [name for name in commands if f"`{name}`" not in readme] == []


def test_query_docs_list_every_named_query():
    text = (REPO_ROOT / "docs" / "queries.md").read_text("utf-8")
    assert re.findall(r"^\| `(\w+)` \|", text, re.MULTILINE) == list(
        get_named_queries()
    )
