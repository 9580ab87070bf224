"""Command-line entry point for the corpus jobs: ``python -m tickflow.llm batch JOB``."""

from tickflow import cli
from tickflow.llm.reports import JOBS

cli.main(batch_jobs=JOBS, stream_jobs=())
