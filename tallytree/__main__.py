"""Entry point for ``python -m tallytree`` and ``spark-submit``."""

import sys

from tallytree.cli import main

if __name__ == "__main__":
    sys.exit(main())
