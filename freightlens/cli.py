"""Command-line interface: ``python -m freightlens <command>``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from freightlens.jobs import all_jobs
from freightlens.plans.intake.exports import NUM_SHARDS, write_shards
from freightlens.plans.intake.profile import summarise_dataset
from freightlens.plans.layers.publish import publish_landed_bookings
from freightlens.plans.layers.refresh import refresh_all_layers
from freightlens.plans.reporting.application import PANELS
from freightlens.plans.reporting.questions import QuestionAnswerer
from freightlens.plans.reporting.requests import parse_question
from freightlens.plans.risk.scoring import what_if
from freightlens.plans.risk.training import load_champion
from freightlens.schemas import INPUT_TABLES
from freightlens.session import build_session, create_literal_df
from freightlens.sources.inputs import read_input
from freightlens.sources.synthetic import generate_bookings
from freightlens.sources.warehouse import Warehouse
from freightlens.streaming.ingest import bronze_to_raw_bookings, ingest_landing

_PATH_OPTIONS = {
    "--data": "folder of the input tables",
    "--landing": "folder of newline-delimited JSON files",
    "--output": "root of the warehouse",
}


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one job over the input tables."""
    job = all_jobs()[args.job]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    return (
        job(spark, args.data, output_dir=args.output)
        if accepts_output_dir
        else job(spark, args.data)
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh the bronze, silver and mart tables from a landing folder."""
    return refresh_all_layers(spark, args.landing, args.output)


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh all layers, then the serving tables, defect categories, dashboards and risk model."""
    return publish_landed_bookings(spark, args.landing, args.output).orderBy(
        "section", "place"
    )


def _load_history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a landing folder and write it as the input table raw_bookings, which must not exist yet."""
    bronze = ingest_landing(args.landing, Warehouse(spark, args.output))
    bronze_to_raw_bookings(bronze).write.parquet(f"{args.data}/raw_bookings.parquet")
    return summarise_dataset(read_input(spark, args.data, "raw_bookings"))


def _show_panel(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show one of the application's panels from a refreshed warehouse."""
    return PANELS[args.panel](Warehouse(spark, args.output))


def _answer_question(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer a question, or list the matching bookings, from a refreshed warehouse."""
    answerer = QuestionAnswerer.over(Warehouse(spark, args.output))
    handler = (
        answerer.drill_down if parse_question(args.question).order else answerer.answer
    )
    question_df = create_literal_df(
        spark, [(1, args.question)], INPUT_TABLES["analyst_questions"]
    )
    return handler(question_df).drop(*question_df.columns).orderBy("place")


def _score_what_if(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score a hypothetical booking with the champion model."""
    features = dict(field.partition("=")[::2] for field in args.fields)
    return what_if(
        spark, load_champion(args.data, Warehouse(spark, args.output)), **features
    )


def _generate_bookings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write synthetic bookings to a new landing folder."""
    bookings = generate_bookings(spark, args.rows, args.seed)
    write_shards(bookings, args.landing, args.shards)
    return summarise_dataset(bookings)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="freightlens", description="Booking volume and quality analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("jobs", help="List the jobs.").set_defaults(action=None)

    def add_command(name: str, action, *path_options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in path_options:
            subparser.add_argument(option, required=True, help=_PATH_OPTIONS[option])
        subparser.add_argument(
            "--show",
            type=int,
            default=40,
            help="result rows to print (default: %(default)s)",
        )
        return subparser

    run_parser = add_command("run", _run_job, "--data")
    run_parser.add_argument(
        "job", choices=all_jobs(), metavar="job", help="a name from the jobs command"
    )
    run_parser.add_argument(
        "--output", help=f"{_PATH_OPTIONS['--output']} (default: a new scratch folder)"
    )
    add_command("refresh", _refresh, "--landing", "--output")
    add_command("publish", _publish, "--landing", "--output")
    add_command("history", _load_history, "--landing", "--output", "--data")
    add_command("panel", _show_panel, "--output").add_argument("panel", choices=PANELS)
    add_command("ask", _answer_question, "--output").add_argument("question")
    add_command("what-if", _score_what_if, "--data", "--output").add_argument(
        "fields", nargs="*", metavar="feature=value"
    )
    generate_parser = add_command("generate", _generate_bookings, "--landing")
    generate_parser.add_argument("--rows", type=int, default=400_000)
    generate_parser.add_argument("--seed", type=int, default=1)
    generate_parser.add_argument("--shards", type=int, default=NUM_SHARDS)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.action is None:
        for name, job in all_jobs().items():
            print(f"{name:<32}{job.__doc__}")
        return
    try:
        args.action(build_session(), args).show(args.show, truncate=100)
    except (ValueError, FileNotFoundError) as exc:
        parser.exit(1, f"freightlens: {exc}\n")
