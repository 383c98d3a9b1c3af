"""CLI entry point for ``python -m levymill`` and ``spark-submit``."""

import sys

from levymill.cli import main

if __name__ == "__main__":
    sys.exit(main())
