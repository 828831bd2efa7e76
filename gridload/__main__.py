"""CLI entry point for `python -m gridload` and spark-submit."""

import sys

from gridload.cli import main

if __name__ == "__main__":
    sys.exit(main())
