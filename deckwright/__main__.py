"""CLI entry point for `python -m deckwright` and `spark-submit`."""

import sys

from deckwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
