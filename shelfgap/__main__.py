"""CLI entry point: run `python -m shelfgap`, or pass this file to spark-submit."""

import sys

from shelfgap.cli import main

sys.exit(main())
