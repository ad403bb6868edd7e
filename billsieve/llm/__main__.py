"""Command-line entry point: ``python -m billsieve.llm JOB DATA_DIR [options]``."""

from billsieve import cli
from billsieve.llm import jobs

cli.main(jobs=cli.get_module_jobs(jobs))
