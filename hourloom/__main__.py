"""CLI entry point for `python -m hourloom` and `spark-submit hourloom/__main__.py`."""

import sys

from hourloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
