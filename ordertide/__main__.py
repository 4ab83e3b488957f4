"""Command-line interface: ``python -m ordertide --help``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordertide.catalog import discover_jobs
from ordertide.models.pretrained import PretrainedScorer
from ordertide.operators.preparation import default_region_map
from ordertide.operators.sentiment import WordWeightScorer
from ordertide.plans.stages import run_stages
from ordertide.schemas import INPUT_SCHEMAS
from ordertide.session import build_session
from ordertide.sources.tables import JobOutputs, read_validated_parquet

UPSTREAM_OUTPUTS = {
    "stage_dir": "stored model input",
    "model_dir": "saved models",
    "store_dir": "updated profile stores",
    "export_dir": "exported profiles",
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ordertide").setLevel(logging.INFO)
    spark = build_session(
        arguments.master, dict(pair.split("=", 1) for pair in arguments.conf)
    )
    handler = _run_job if arguments.command == "run" else _run_stages
    handler(spark, arguments).show(arguments.rows)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[arguments.job]
    dir_kwargs = {
        name: getattr(arguments, name)
        for name in UPSTREAM_OUTPUTS
        if getattr(arguments, name)
    }
    job_params = inspect.signature(job).parameters
    if unsupported := sorted(dir_kwargs.keys() - job_params.keys()):
        raise SystemExit(f"{arguments.job} takes no {', '.join(unsupported)}")
    if "output_dir" in job_params:
        dir_kwargs["output_dir"] = arguments.output
    result = job(spark, arguments.data, **dir_kwargs)
    if arguments.output:
        return JobOutputs(spark, arguments.output).write(
            f"results/{arguments.job}", result
        )
    return result


def _run_stages(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.region_map:
        region_map = read_validated_parquet(
            spark, arguments.region_map, INPUT_SCHEMAS["region_map"]
        )
    else:
        region_map = default_region_map(spark)
    if arguments.network:
        scorer = PretrainedScorer(arguments.network)
    else:
        scorer = WordWeightScorer(
            read_validated_parquet(
                spark, arguments.terms, INPUT_SCHEMAS["sentiment_terms"]
            )
        )
    return run_stages(spark, arguments.exports, arguments.output, region_map, scorer)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ordertide", description="Demand analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument(
        "job", choices=sorted(discover_jobs()), metavar="job", help="a name from 'list'"
    )
    run_parser.add_argument(
        "--data", required=True, help="folder of the Parquet input tables"
    )
    run_parser.add_argument(
        "--output", help="folder for the result, reports and models"
    )
    for name, description in UPSTREAM_OUTPUTS.items():
        run_parser.add_argument(
            f"--{name.replace('_', '-')}",
            help=f"an earlier output folder, for its {description}",
        )

    stages_parser = subparsers.add_parser(
        "stages", help="go from a folder of CSV exports to model results"
    )
    stages_parser.add_argument("exports", help="folder of CSV exports")
    stages_parser.add_argument(
        "output", help="folder for the stage tables; a stopped run resumes there"
    )
    stages_parser.add_argument(
        "--region-map", help="Parquet table of regions; by default those of Ghana"
    )
    scorer_group = stages_parser.add_mutually_exclusive_group(required=True)
    scorer_group.add_argument(
        "--terms", help="Parquet table of word weights, to score names offline"
    )
    scorer_group.add_argument(
        "--network", help="folder of a pretrained sentiment network in ONNX form"
    )

    for subparser in (run_parser, stages_parser):
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--conf", action="append", default=[], metavar="KEY=VALUE"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows of the result to show"
        )
    return parser


if __name__ == "__main__":
    main()
