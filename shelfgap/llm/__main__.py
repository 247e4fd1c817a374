"""CLI entry point for the corpus jobs: `python -m shelfgap.llm JOB INPUT_FOLDER [options]`."""

import sys

from shelfgap.cli import main
from shelfgap.jobs import discover_jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(["shelfgap.llm.jobs"])))
