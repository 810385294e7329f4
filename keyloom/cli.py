"""Command-line interface: ``keyloom JOB --data FOLDER [--output FOLDER] [--config FILE] [--set NAME=VALUE]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from keyloom import plans, streaming
from keyloom.config import ConfigError
from keyloom.models.snapshots import load_snapshots
from keyloom.session import build_session


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all jobs and return them by name. Each module exports its jobs through ``__all__``."""
    modules = (
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    )
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }


def _assignment(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(
    offered: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in sorted(offered.items())
    )
    parser = argparse.ArgumentParser(
        "keyloom",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=offered, metavar="JOB")
    parser.add_argument(
        "--data",
        action="append",
        required=True,
        help="folder with input tables or an earlier output; may be repeated",
    )
    parser.add_argument(
        "--output",
        help="folder for the tables that the job publishes; reuse it to resume",
    )
    parser.add_argument(
        "--config", type=Path, help="JSON file with the settings of the extraction"
    )
    parser.add_argument(
        "--snapshots",
        help="folder with a neural encoder and taggers to use instead of the word list",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_assignment,
        metavar="NAME=VALUE",
        help="another job parameter",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--result",
        help="new folder for the job's result as Parquet; otherwise its start is shown",
    )
    return parser


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run the requested job from ``offered``, which defaults to the keyphrase jobs."""
    offered = offered or jobs()
    parser = _build_parser(offered)
    args = parser.parse_args(argv)
    job = offered[args.job]
    signature = inspect.signature(job)
    options = {
        "output": args.output,
        "config": args.config and args.config.read_text(),
        "snapshots" if "snapshots" in signature.parameters else "model": args.snapshots,
    }
    options = {
        name: value for name, value in options.items() if value is not None
    } | dict(args.set)
    try:
        signature.bind(None, args.data, **options)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    if "output" in signature.parameters and "output" not in options:
        parser.error(f"{args.job} publishes tables, so it needs --output")

    spark = build_session(settings=dict(setting.split("=", 1) for setting in args.conf))
    try:
        if "model" in options:
            options["model"] = load_snapshots(spark, options["model"])
        result = job(spark, args.data, **options)
    except (ConfigError, FileNotFoundError) as error:
        parser.error(f"{args.job}: {error}")
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=60)
