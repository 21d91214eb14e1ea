"""Entry point for ``python -m tallytree.llm`` and ``spark-submit``."""

import sys

from tallytree.cli import main
from tallytree.llm.cli import commands

if __name__ == "__main__":
    sys.exit(main(groups=[commands]))
