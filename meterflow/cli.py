"""Run a report or job on a folder of input tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterflow.catalog import JOBS
from meterflow.ml.search import SearchPlan
from meterflow.ml.settings import FULL, QUICK
from meterflow.operators.cleaning import CleaningRules
from meterflow.operators.folds import FoldConfig
from meterflow.operators.series_repair import RepairRules
from meterflow.session import build_session
from meterflow.sources.tables import publish
from meterflow.streaming.runner import Pace

TRAINING_PRESETS = {"quick": QUICK, "full": FULL}


def _parse_id_list(text: str) -> list[int]:
    """Parse comma-separated ids and inclusive id ranges, such as '0-15,20'."""
    ranges = [part.split("-") for part in text.split(",") if part]
    return [
        number
        for bounds in ranges
        for number in range(int(bounds[0]), int(bounds[-1]) + 1)
    ]


# Dataclass parameters whose fields are exposed as individual CLI options.
_OPTION_GROUPS = {
    "rules": CleaningRules,
    "pace": Pace,
    "plan": SearchPlan,
    "folding": FoldConfig,
    "repairs": RepairRules,
}
# Option value parsers by parameter type. Parameters of other types are only available through the Python API.
_PARSERS = {
    int: int,
    float: float,
    str: str,
    datetime: datetime.fromisoformat,
    int | None: int,
    str | None: str,
    Sequence[int]: _parse_id_list,
}

_LIMIT_HELP = {
    "rounds": "most trees per model, instead of the effort's",
    "leaves": "leaves per tree where they are not searched, instead of the effort's",
    "patience": "trees without improvement after which the ensemble stops, instead of the effort's",
}
_OPTION_HELP = {
    "band_degrees": "width of a temperature band",
    "batches": "number of batches to cut new deliveries into",
    "bridge_hours": "greatest distance between two good hours that is interpolated",
    "budgets": "numbers of trees to search settings for, such as '1000,2000'",
    "count": "number of places to report",
    "coverage": "share of the actual readings that the ranges should hold",
    "cutoff": "time from which readings decide between the models",
    "deviations": "standard deviations above the mean that make an outlier",
    "fold_seed": "seed for shuffled folds; without it an ensemble's folds are consecutive",
    "folds": "number of folds",
    "forecast_file": "CSV forecasts to use instead of the table prior_forecasts",
    "forecast_start": "time from which weather comes from the table weather_test",
    "guided_trials": "trials that are proposed from earlier scores",
    "holdout_start": "time from which readings are kept for validation",
    "interval": "keep running and look for new files this often, such as '5 minutes'",
    "last_suspect_building": "highest id among the buildings with false zeros",
    "max_bytes": "input bytes per micro-batch",
    "max_files": "input files per micro-batch, instead of bytes",
    "meters_fixed_at": "time at which the false zeros end",
    "min_hours": "shortest run to report",
    "model_store": "folder whose current model is used instead of training one",
    "outlier_building": "building that reads absurdly high",
    "partition_by": "'month' for a new table that will stay small, instead of 'day'",
    "percents": "quantiles to estimate, such as '50,99'",
    "random_trials": "trials that start the search",
    "seed": "seed of the search",
    "sites": "sites that get weather even without any observation, such as '0-15,20'",
    "spike_factor": "multiple of its neighbours above which an hour is a spike",
    "stuck_hours": "hours of zeros that make a meter stuck",
    "suspect_meter": "meter type with false zeros",
    "sweeps": "passes over the five factors",
    "zero_percent": "share of zeros that makes a day dead",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterflow").setLevel(logging.INFO)
    run(build_session(), args).show(args.show, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, taking help from its docstring and options from its parameters."""
    parser = argparse.ArgumentParser(prog="meterflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--output", metavar="DIR", help="folder to write the outputs to"
        )
        subparser.add_argument(
            "--show",
            metavar="N",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
        if "effort" in _get_job_parameters(job):
            subparser.add_argument(
                "--effort",
                choices=TRAINING_PRESETS,
                default="full",
                help="model size (default: full)",
            )
            for limit, help_text in _LIMIT_HELP.items():
                subparser.add_argument(
                    f"--{limit}", metavar="N", type=int, help=help_text
                )
        for option, value_parser, default in _get_job_options(job):
            help_text = _OPTION_HELP[option] + (
                "" if default is None else f" (default: {default})"
            )
            subparser.add_argument(
                "--" + option.replace("_", "-"),
                type=value_parser,
                default=default,
                help=help_text,
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job. If it takes no ``output_dir``, write its result under its name in ``--output``, if set."""
    job, arg_values = JOBS[args.job], vars(args)
    parameters = _get_job_parameters(job)
    kwargs = {name: arg_values[name] for name in parameters if name in arg_values}
    for name, config_cls in _OPTION_GROUPS.items():
        if name in parameters:
            kwargs[name] = config_cls(
                **{
                    field.name: arg_values[field.name]
                    for field in fields(config_cls)
                    if field.name in arg_values
                }
            )
    if "effort" in parameters:
        kwargs["effort"] = TRAINING_PRESETS[args.effort].with_limits(
            **{name: arg_values[name] for name in _LIMIT_HELP}
        )
    if "output_dir" in parameters:
        return job(spark, output_dir=args.output, **kwargs)
    result = job(spark, **kwargs)
    return publish(result, args.output, args.job) if args.output else result


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    return dict(inspect.signature(job).parameters)


def _get_job_options(job: Callable) -> list[tuple[str, Callable, object]]:
    """Return the name, value parser and default for each of a job's CLI options."""
    options = []
    for name, parameter in _get_job_parameters(job).items():
        if name in _OPTION_GROUPS:
            options += [
                (field.name, field.type, field.default)
                for field in fields(_OPTION_GROUPS[name])
            ]
        elif parameter.kind is parameter.KEYWORD_ONLY:
            options.append((name, parameter.annotation, parameter.default))
    return [
        (name, _PARSERS[annotation], default)
        for name, annotation, default in options
        if annotation in _PARSERS
    ]
