"""The command line: `python -m panelwise <command>`. Tables are Parquet unless said otherwise."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelwise.functions.draws import DEFAULT_SEED
from panelwise.models import search
from panelwise.models.boosting import Settings
from panelwise.operators.cleaning import clean_labelled
from panelwise.operators.splitting import INNER_FOLDS, OUTER_FOLDS
from panelwise.plans import ingest, nested, preparation, profiles, scoring
from panelwise.plans.corrections import PanelStore
from panelwise.plans.study import run_study
from panelwise.queries.catalogue import QUERIES
from panelwise.schema import FEED_SCHEMA, SCORE_LOG_SCHEMA
from panelwise.session import build_session
from panelwise.sources.exports import Dialect
from panelwise.sources.storage import claim_folder, publish, publish_if_absent
from panelwise.sources.tables import read_stream
from panelwise.streaming import monitors, panels

GRIDS = {
    "full": search.FULL_GRID,
    "oversampling": search.OVERSAMPLING_GRID,
    "shortlist": search.SHORTLIST,
    "quick": search.QUICK_GRID,
}
FEED_STREAMS = {
    "clean": panels.cleaned_messages,
    "upsert": panels.current_panels,
    "gaps": monitors.daily_gaps,
    "genders": monitors.patients_by_gender_and_class,
    "correlations": monitors.running_correlations,
}
STUDY_STREAMS = {
    "prepare": panels.prepared_messages,
    "score": panels.scored_messages,
    "histograms": monitors.drift_histograms,
}

Arguments = argparse.Namespace


def load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load CSV exports into a typed table, setting unreadable lines aside."""
    return (
        ingest.load_files(spark, args.csv, args.output, _build_dialect(args))
        .groupBy("status")
        .count()
    )


def explore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the ends of raw panels and of a working copy, gender counts and a box plot."""
    return profiles.explore(spark.read.parquet(args.panels))


def clean(spark: SparkSession, args: Arguments) -> None:
    """Write raw panels cleaned, without the unlabelled ones."""
    ingest.write_cleaned(spark.read.parquet(args.panels), args.output)


def prepare(spark: SparkSession, args: Arguments) -> None:
    """Write raw panels as a model-ready table."""
    options = preparation.Options(args.clip, args.logs, args.scale)
    preparation.write_prepared(spark.read.parquet(args.panels), args.output, options)


def profile(spark: SparkSession, args: Arguments) -> None:
    """Write a prepared table's correlations, gender counts and histograms."""
    prepared = spark.read.parquet(args.prepared)
    claim_folder(args.output, prepared, "profile")
    profiles.write_profile(prepared, args.output)


def evaluate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run or resume a nested cross-validation on raw panels."""
    raw = spark.read.parquet(args.panels)
    folder = f"{args.output}/{args.method}"
    if args.method == "leak-free":
        return nested.leak_free_nested_cv(
            clean_labelled(raw), folder, _build_protocol(args, "full")
        )
    claim_folder(args.output, raw, "prepare")
    prepared = publish_if_absent(
        spark, f"{args.output}/prepared", lambda: preparation.prepare(raw)
    )
    if args.method == "oversampled":
        protocol = _build_protocol(args, "oversampling")
        return nested.oversampled_nested_cv(prepared, folder, protocol).summary
    return nested.weighted_nested_cv(
        prepared, folder, _build_protocol(args, "full")
    ).summary


def study(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run or resume the whole study, from CSV exports to cross-validated figures."""
    return run_study(
        spark,
        args.csv,
        args.output,
        _build_protocol(args, "full"),
        _build_dialect(args),
    )


def train(spark: SparkSession, args: Arguments) -> None:
    """Fit the study model on raw panels and save it with its donors."""
    scoring.save_study_model(
        spark.read.parquet(args.panels), args.model, Settings(**args.settings)
    )


def tune(spark: SparkSession, args: Arguments) -> None:
    """Search for the study model's settings and threshold on raw panels, and save the winner."""
    grid = _parse_grid(args.grid or "full")
    scoring.save_tuned_model(spark.read.parquet(args.panels), args.model, grid)


def validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write how well a saved model does on each site's labelled raw panels."""
    return scoring.write_site_validation(
        spark.read.parquet(args.panels), args.model, args.output
    )


def score(spark: SparkSession, args: Arguments) -> None:
    """Write the scores that a saved study model gives raw panels."""
    scoring.write_scores(
        spark.read.parquet(args.panels), args.model, args.output, args.fill
    )


def merge(spark: SparkSession, args: Arguments) -> None:
    """Create a store from raw panels if it is absent, and upsert a feed of messages into it."""
    store = PanelStore(spark, args.store)
    store.create(spark.read.parquet(args.panels))
    store.upsert(spark.read.parquet(args.feed))
    if args.compact:
        store.table.compact()


def stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run or resume a streaming job on a folder of messages or, for thresholds, of scores."""
    schema = SCORE_LOG_SCHEMA if args.job == "thresholds" else FEED_SCHEMA
    source = read_stream(spark, args.source, schema, args.files_per_batch)
    if args.thin_copies and schema == FEED_SCHEMA:
        source = panels.thin_copies(source)
    if args.job not in STUDY_STREAMS:
        job = FEED_STREAMS.get(args.job, monitors.best_thresholds)(source, args.output)
    elif args.study:
        job = STUDY_STREAMS[args.job](
            source, spark.read.parquet(args.study), args.output
        )
    else:
        raise SystemExit(f"the {args.job} stream needs --study")
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    return job.catch_up()


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query on a folder of tables."""
    run = QUERIES[args.name]
    if args.grid and "grid" not in inspect.signature(run).parameters:
        raise SystemExit(f"{args.name} searches no grid")
    result = (
        run(spark, args.folder, _parse_grid(args.grid))
        if args.grid
        else run(spark, args.folder)
    )
    return publish(result, args.output) if args.output else result


def build_parser() -> argparse.ArgumentParser:
    """All commands and their arguments."""
    parser = argparse.ArgumentParser(prog="panelwise", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *paths: str, **choices: Sequence[str]
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(run)
        added = commands.add_parser(run.__name__, help=summary, description=summary)
        added.set_defaults(run=run)
        for name, allowed in choices.items():
            added.add_argument(
                name, choices=allowed, metavar=name, help=", ".join(allowed)
            )
        for name in paths:
            added.add_argument(name)
        return added

    _add_dialect_args(command(load, "csv", "output"))
    command(explore, "panels")
    command(clean, "panels", "output")
    options = command(prepare, "panels", "output")
    options.add_argument(
        "--clip", action="store_true", help="cap extreme laboratory values"
    )
    options.add_argument(
        "--logs", action="store_true", help="take logs of long-tailed values"
    )
    options.add_argument(
        "--scale", action="store_true", help="scale by median and quartiles"
    )
    command(profile, "prepared", "output")
    options = _add_protocol_args(command(evaluate, "panels", "output"))
    methods = ("weighted", "oversampled", "leak-free")
    options.add_argument("--method", choices=methods, default="weighted")
    _add_dialect_args(_add_protocol_args(command(study, "csv", "output")))
    options = command(train, "panels", "model")
    options.add_argument(
        "--settings", type=json.loads, default={}, help='like {"trees": 250}'
    )
    _add_grid_args(command(tune, "panels", "model"))
    command(validate, "panels", "model", "output")
    options = command(score, "panels", "model", "output")
    options.add_argument(
        "--fill", choices=list(scoring.Fill), default=scoring.Fill.NEIGHBOURS
    )
    options = command(merge, "panels", "feed", "store")
    options.add_argument(
        "--compact", action="store_true", help="store a snapshot afterwards"
    )
    options = command(
        stream, "source", "output", job=[*FEED_STREAMS, *STUDY_STREAMS, "thresholds"]
    )
    options.add_argument(
        "--study", help=f"raw study panels, for {', '.join(STUDY_STREAMS)}"
    )
    options.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )
    options.add_argument("--files-per-batch", type=int)
    options.add_argument(
        "--thin-copies", action="store_true", help="expect storms of copies"
    )
    options = _add_grid_args(command(query, "folder", name=list(QUERIES)))
    options.add_argument("--output", help="a table to write")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show the first rows of its result if it has one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("panelwise").setLevel(logging.INFO)
    result = args.run(build_session(), args)
    if result is not None:
        result.show(50)


def _add_dialect_args(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--quoted", action="store_true", help="fields may be in double quotes"
    )
    options.add_argument(
        "--measure", action="append", default=[], help="a further numeric header"
    )
    options.add_argument(
        "--text", action="append", default=[], help="a further text header"
    )


def _add_grid_args(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
    example = '{"trees": [50, 100], "depth": [3, 5]}'
    options.add_argument(
        "--grid", help=f"{', '.join(GRIDS)}, or choices like {example}"
    )
    return options


def _add_protocol_args(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
    _add_grid_args(options)
    options.add_argument("--outer-folds", type=int, default=OUTER_FOLDS)
    options.add_argument("--inner-folds", type=int, default=INNER_FOLDS)
    options.add_argument("--seed", type=int, default=DEFAULT_SEED)
    options.add_argument("--parallel-fits", type=int, default=search.PARALLEL_FITS)
    return options


def _build_dialect(args: Arguments) -> Dialect:
    return Dialect(args.quoted, tuple(args.measure), tuple(args.text))


def _parse_grid(asked: str) -> Sequence[Settings]:
    return GRIDS.get(asked) or search.grid(**json.loads(asked))


def _build_protocol(args: Arguments, default_grid: str) -> nested.Protocol:
    grid = _parse_grid(args.grid or default_grid)
    return nested.Protocol(
        grid, args.outer_folds, args.inner_folds, args.seed, args.parallel_fits
    )
