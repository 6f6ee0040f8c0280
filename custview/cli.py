"""The command line: ``python -m custview <command> --help``."""

from __future__ import annotations

import argparse
import time
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from custview.feeds import FEEDS, VALIDATED
from custview.frames import stacked
from custview.jobs import golden
from custview.jobs.arrivals import handle_notices
from custview.jobs.lake import Lake, read_validated_zone
from custview.jobs.reporting import publish_reports
from custview.jobs.run_log import RunLog
from custview.operators import alarms, reports
from custview.operators.curation import Feeds
from custview.plans.catalog import (
    QUERIES,
    persists_tables,
    get_query_description,
    register_views,
)
from custview.sentiment import classifier
from custview.sentiment.clients import HttpClient, with_retries
from custview.sentiment.hosted import HostedScorer, live_model
from custview.sentiment.labels import Scorer, filter_usable_labels
from custview.sentiment.lexicon import default_scorer, lexicon_scorer
from custview.session import build_session
from custview.sinks.tables import InsertOnlyTable, VersionedFolder
from custview.sources.open_records import read_open_records
from custview.sources.raw_folder import list_uploads
from custview.sources.tables import SCHEMAS, read_as, read_records, table_path
from custview.sources.uploads import read_delivered_records
from custview.streaming.live import JOB_NAMES, LiveJob

_READERS = {
    "zones": read_validated_zone,
    "zones-all-fields": partial(read_validated_zone, read=read_open_records),
    "files": read_delivered_records,
    "parquet": read_records,
}

_OPTION_HELP = {
    "lake": "the folder that holds raw/ and receives the zones",
    "target": "where to publish: a folder or a JDBC address",
    "published": "the published detail table: a folder or a JDBC address",
    "data": "the folder with the Parquet input tables",
    "keep_in": "the folder in which the job keeps its tables from one run to the next",
    "table": "the folder of a table that a job keeps",
    "notices": "a Parquet table of file-arrival notices",
    "rules": "a Parquet table of alarm rules",
    "labels": "a Parquet table of hand-labelled feedback",
    "model": "the folder that keeps the classifier",
    "job_name": "what the run log calls this job",
    "customers_path": "the customer records",
    "purchases_path": "the purchase records",
    "feedback_path": "the feedback records",
    "log_table": "the folder of the run log",
    "dq_score": "the validator's percentage of valid records, for the run log",
    "error_count": "the validator's number of invalid records, for the run log",
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name; by default those of the process."""
    options = _build_parser().parse_args(arguments)
    options.command(options)


def _validate(options: argparse.Namespace) -> None:
    """Sort the new files in the lake's raw folder into the zones."""
    lake = Lake(build_session(), options.lake)
    lake.load(list_uploads(lake.spark, lake.raw_folder)).show(truncate=False)


def _answer(options: argparse.Namespace) -> None:
    """Validate the raw files that arrival notices name; with a target, go on through the gate to the batch job."""
    lake = Lake(build_session(), options.lake)
    job = _build_lake_job(lake, options)
    events = read_as(lake.spark, "arrival_events", options.notices)
    handle_notices(events, list_uploads(lake.spark, lake.raw_folder), lake).show(
        truncate=False
    )
    if job:
        job.run().show()


def _watch(options: argparse.Namespace) -> None:
    """Validate files as they land or are rewritten; with a target, publish whenever there were any."""
    lake = Lake(build_session(), options.lake)
    job = _build_lake_job(lake, options)
    may_be_behind = True
    while True:
        has_news = not lake.load(list_uploads(lake.spark, lake.raw_folder)).isEmpty()
        # An earlier process may have stopped between a load and its run, so the first pass always publishes.
        if job and (has_news or may_be_behind):
            job.run().show()
        if not options.every_seconds:
            return
        may_be_behind = False
        time.sleep(options.every_seconds)


def _follow(options: argparse.Namespace) -> None:
    """Run a streaming job on input tables that keep receiving new Parquet files."""
    interval = (
        timedelta(seconds=options.every_seconds) if options.every_seconds else None
    )
    lateness = (
        None
        if options.lateness_hours is None
        else timedelta(hours=options.lateness_hours)
    )
    job = LiveJob(build_session(), options.data, options.keep_in, interval, lateness)
    getattr(job, options.job)().awaitTermination()


def _run(options: argparse.Namespace) -> None:
    """The whole flow: validate new raw files, pass the quality gate, publish the detail table."""
    lake = Lake(build_session(), options.lake)
    job = _build_lake_job(lake, options)
    lake.load(list_uploads(lake.spark, lake.raw_folder))
    job.run().show()


def _batch(options: argparse.Namespace) -> None:
    """The batch job alone, over a lake's validated zones, folders of delivered files, or Parquet tables."""
    parameters = golden.RunParameters.from_text(vars(options))
    spark = build_session()
    scorer = _build_scorer(spark, options, f"{parameters.log_table}_model_calls")
    read = partial(_READERS[options.inputs], spark)
    print(
        golden.run_batch_job(
            spark, parameters, scorer, read, complete_only=not options.keep_incomplete
        )
    )


def _profiles(options: argparse.Namespace) -> None:
    """Publish the table with one row per customer."""
    spark = build_session()
    feeds, inputs = _feeds(spark, options)
    target = golden.open_target(spark, options.target, golden.PROFILES_TABLE)
    with RunLog(spark, options.log_table).track(
        golden.PROFILES_JOB_NAME, inputs
    ) as run:
        golden.publish_profiles(feeds, target, run)
    print(run)


def _reports(options: argparse.Namespace) -> None:
    """Refresh all dashboard tables from one pass over the feeds."""
    spark = build_session()
    scorer = _build_scorer(spark, options, f"{options.keep_in}_model_calls")
    for name in publish_reports(
        spark, _feeds(spark, options)[0], scorer, options.keep_in
    ):
        print(f"{options.keep_in}/{name}")


def _dashboard(options: argparse.Namespace) -> None:
    """Report spend, rating and sentiment per customer, per city and overall from a published detail table."""
    _write_or_show(
        reports.build_dashboard_by_level(
            golden.open_target(build_session(), options.published).read()
        ),
        options.out,
    )


def _train(options: argparse.Namespace) -> None:
    """Train a sentiment classifier on hand labels and save it."""
    spark = build_session()
    model = classifier.train(
        filter_usable_labels(read_as(spark, "sentiment_labels", options.labels))
    )
    if model is None:
        raise SystemExit("there are no usable labels")
    classifier.save(model, VersionedFolder(spark, options.model))


def _monitor(options: argparse.Namespace) -> None:
    """Add the lake's alarms, failed runs and low-quality runs to its outbox."""
    lake = Lake(build_session(), options.lake)
    rules = read_as(lake.spark, "alarm_rules", options.rules)
    log = RunLog(lake.spark, lake.log_table)
    points = stacked([lake.points(), log.metrics.read()])
    outbox = InsertOnlyTable(
        lake.spark, f"{lake.root}/outbox", alarms.NOTIFICATION_COLUMNS
    )
    outbox.insert_new(alarms.build_notifications(points, rules, log.entries())).show(
        truncate=False
    )


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    if options.keep_in and not persists_tables(options.name):
        raise SystemExit(f"{options.name} keeps no tables")
    location = {"out_dir": options.keep_in} if options.keep_in else {}
    _write_or_show(
        QUERIES[options.name](build_session(), options.data, **location), options.out
    )


def _sql(options: argparse.Namespace) -> None:
    """Run a Spark SQL statement over input tables and the results of ready-made queries."""
    spark = build_session()
    register_views(spark, options.data, options.view)
    _write_or_show(spark.sql(options.statement), options.out)


def _list(_options: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name in QUERIES:
        print(f"{name}: {get_query_description(name)}")


def _versions(options: argparse.Namespace) -> None:
    """List a table's folders as current, replaced or unfinished."""
    for state, version in VersionedFolder(build_session(), options.table).history():
        print(f"{state}\t{version.path}")


def _write_or_show(result: DataFrame, out: str | None) -> None:
    if out:
        result.write.parquet(out)
    else:
        result.show()


def _build_lake_job(lake: Lake, options: argparse.Namespace) -> golden.LakeJob | None:
    if not options.target:
        return None
    scorer = _build_scorer(lake.spark, options, f"{lake.root}/model_calls")
    return golden.LakeJob(
        lake, scorer, options.target, options.all_fields, not options.keep_incomplete
    )


def _feeds(spark: SparkSession, options: argparse.Namespace) -> tuple[Feeds, list[str]]:
    """The records of a lake or of a folder of tables, and their paths."""
    if options.lake:
        paths = {
            feed: Lake(spark, options.lake).zone_path(VALIDATED, feed) for feed in FEEDS
        }
    else:
        paths = {feed: table_path(options.data, feed.table) for feed in FEEDS}
    read = read_validated_zone if options.lake else read_records
    return Feeds({feed: read(spark, feed, path) for feed, path in paths.items()}), list(
        paths.values()
    )


def _build_scorer(
    spark: SparkSession, options: argparse.Namespace, call_log: str
) -> Scorer:
    if options.lexicon:
        return lexicon_scorer(read_as(spark, "sentiment_lexicon", options.lexicon))
    if options.model_url:
        return HostedScorer(
            spark, live_model(with_retries(HttpClient(options.model_url))), call_log
        )
    if not options.model:
        if getattr(options, "data", None):
            return default_scorer(spark, options.data)
        raise SystemExit("labelling feedback needs --lexicon, --model or --model-url")
    model = classifier.load(VersionedFolder(spark, options.model))
    if model is None:
        raise SystemExit(f"there is no model in {options.model}")
    return classifier.model_scorer(model)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="custview")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[argparse.Namespace], None], *required: str
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        own.set_defaults(command=command)
        for name in required:
            own.add_argument(
                f"--{name.replace('_', '-')}", required=True, help=_OPTION_HELP[name]
            )
        return own

    run = add(_run, "lake", "target")
    add(_validate, "lake")
    answer = add(_answer, "lake", "notices")
    watch = add(_watch, "lake")
    follow = add(_follow, "data", "keep_in")
    batch = add(_batch, *(field.name for field in fields(golden.RunParameters)))
    profiles = add(_profiles, "target", "log_table")
    reporting = add(_reports, "keep_in")
    dashboard = add(_dashboard, "published")
    add(_train, "labels", "model")
    add(_monitor, "lake", "rules")
    query = add(_query, "data")
    sql = add(_sql, "data")
    add(_list)
    add(_versions, "table")

    follow.add_argument("job", choices=JOB_NAMES)
    follow.add_argument(
        "--lateness-hours",
        type=float,
        help="bound the state by ignoring rows that are further behind",
    )
    batch.add_argument(
        "--inputs", choices=_READERS, default="zones", help="what the three paths hold"
    )
    query.add_argument(
        "name",
        choices=QUERIES,
        metavar="name",
        help="a name that the list command shows",
    )
    query.add_argument("--keep-in", help=_OPTION_HELP["keep_in"])
    sql.add_argument("statement", help="the statement to run")
    sql.add_argument(
        "--view",
        action="append",
        required=True,
        choices=[*SCHEMAS, *QUERIES],
        metavar="NAME",
        help="an input table or query that the statement reads; may be repeated",
    )
    for stream in watch, follow:
        stream.add_argument(
            "--every-seconds",
            type=float,
            help="keep running; by default it catches up and stops",
        )
    for job in answer, watch:
        job.add_argument("--target", help=_OPTION_HELP["target"])
    for job in run, answer, watch:
        job.add_argument(
            "--all-fields",
            action="store_true",
            help="also publish the optional and extra fields",
        )
    for job in run, answer, watch, batch:
        job.add_argument(
            "--keep-incomplete",
            action="store_true",
            help="also publish rows that lack optional fields",
        )
    for job in profiles, reporting:
        source = job.add_mutually_exclusive_group(required=True)
        source.add_argument("--data", help=_OPTION_HELP["data"])
        source.add_argument("--lake", help="a lake, whose validated zone is read")
    for job in run, answer, watch, batch, reporting:
        scorer = job.add_mutually_exclusive_group(required=job in (run, batch))
        scorer.add_argument(
            "--lexicon", help="label feedback with this Parquet word list"
        )
        scorer.add_argument(
            "--model", help="label feedback with the classifier in this folder"
        )
        scorer.add_argument(
            "--model-url", help="label feedback with the hosted model at this address"
        )
    for question in query, sql, dashboard:
        question.add_argument(
            "--out",
            help="write the result to this new Parquet folder instead of showing it",
        )
    return parser
