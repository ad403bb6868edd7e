"""Command-line interface: ``python -m billsieve JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from billsieve.session import build_session

JOB_PACKAGES = (
    "scans",
    "replies",
    "documents",
    "exports",
    "ledger",
    "audit",
    "model",
    "evaluation",
    "lookup",
    "plans",
    "streaming",
)

# Options that take a Python object, given as "package.module:name".
_OBJECT_OPTIONS = ("ocr_engine", "language_model", "text_model")


def discover_jobs() -> dict[str, Callable]:
    """Return the jobs from all packages in ``JOB_PACKAGES``, keyed by name."""
    return get_module_jobs(
        *(
            importlib.import_module(f"billsieve.{package}.jobs")
            for package in JOB_PACKAGES
        )
    )


def get_module_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="billsieve", description="Data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument("data_dir", help="the folder with the input tables")
        for param in list(inspect.signature(job).parameters.values())[2:]:
            kwargs = (
                {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"}
                if param.name in _OBJECT_OPTIONS
                else {}
            )
            kwargs = (
                {"type": float, "default": param.default}
                if isinstance(param.default, float)
                else kwargs
            )
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                required=param.default is param.empty,
                **kwargs,
            )
        subparser.add_argument(
            "--result",
            help="a new Parquet folder for the returned rows; without it, some are shown",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable] | None = None
) -> None:
    """Run the job named in the arguments. ``jobs`` defaults to the result of :func:`discover_jobs`."""
    jobs = jobs or discover_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("billsieve").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show()
