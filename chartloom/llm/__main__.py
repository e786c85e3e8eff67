"""Command-line entry point for the training data jobs."""

from chartloom.cli import main
from chartloom.llm import jobs
from chartloom.plans.registry import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
