"""CLI entry point for ``python -m chartlake`` and spark-submit."""

import sys

from chartlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
