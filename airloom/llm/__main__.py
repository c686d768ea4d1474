"""CLI entry point for corpus jobs: ``python -m airloom.llm <job> <data_dir> [options]``."""

from airloom.catalog import discover_jobs
from airloom.cli import main
from airloom.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs), prog=__package__)
