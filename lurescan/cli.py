"""Command-line interface with one subcommand per job. Options are derived from each function's keyword parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

import lurescan
from lurescan.jobs import blacklist as blacklist_jobs
from lurescan.jobs import crawl as crawl_jobs
from lurescan.jobs import evaluation as evaluation_jobs
from lurescan.jobs import studies, url_lists
from lurescan.jobs.profile import profile_feature_tables
from lurescan.models.classifier import classify_urls
from lurescan.models.families import load_classifier
from lurescan.models.network import CharacterNetwork
from lurescan.models.search import SETTINGS_TRIED
from lurescan.operators.cleaning import clean_urls, decode_urls
from lurescan.operators.host_rules import HostRules
from lurescan.operators.sampling import STANDARD_DESIGN, SampleDesign
from lurescan.session import start_session
from lurescan.sources import csv_tables
from lurescan.sources.blacklists import read_blacklist
from lurescan.sources.suffix_list import read_suffix_list
from lurescan.sources.tables import read_with_schema, read_crawl
from lurescan.streaming import feed as feed_streams
from lurescan.streaming import lookups as lookup_streams
from lurescan.streaming import submissions as post_streams
from lurescan.streaming import verdicts as verdict_streams
from lurescan.streaming.batches import Pace

COMMANDS: dict[str, Callable[..., None]] = {}

_OPTION_HELP = {
    "blacklist": "Parquet of entry_id, url and match_json, or a table kept by merge-replies",
    "checkpoint": "shared folder from which the stream resumes",
    "interval": "seconds between looks for new files; negative to work off what has landed and stop",
    "label": "0 for phishing, 1 for legitimate",
    "rules": "Parquet of entry and list_name, or a copy of the Public Suffix List ending in .dat",
}


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function that takes a SparkSession and keyword parameters as a subcommand."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def split_by_label(
    spark: SparkSession, *, urls: str, phishing: str, legitimate: str
) -> None:
    """Clean a labelled CSV list and append it to one list per class."""
    url_lists.split_by_label(spark, urls, phishing, legitimate)


@command
def extract_features(
    spark: SparkSession, *, label: int, urls: str, rules: str, features: str
) -> None:
    """Extract the 27 features from a CSV list of URLs and append them to a feature table."""
    url_lists.extract_features(
        spark, label, urls, features, _load_host_rules(spark, rules)
    )


@command
def sample_crawl(
    spark: SparkSession,
    *,
    crawl: str,
    output: str,
    day: date = crawl_jobs.CRAWL_DAY,
    client: str = crawl_jobs.CLIENT,
    top_rank: int = STANDARD_DESIGN.top_rank,
    target: int = STANDARD_DESIGN.target_rows,
    http_cap: int = STANDARD_DESIGN.http_cap,
    https_root_cap: int = STANDARD_DESIGN.https_root_cap,
    https_inner_cap: int = STANDARD_DESIGN.https_inner_cap,
    limit: int = crawl_jobs.SAMPLE_SIZE,
) -> None:
    """Write a stratified sample of legitimate URLs from one crawl to CSV."""
    caps = {
        "http_cap": http_cap,
        "https_root_cap": https_root_cap,
        "https_inner_cap": https_inner_cap,
    }
    crawl_jobs.sample_crawl(
        spark, crawl, output, day, client, SampleDesign(target, top_rank, **caps), limit
    )


@command
def build_evaluation_set(
    spark: SparkSession,
    *,
    feed: str,
    crawl: str,
    rules: str,
    features: str,
    day: date = crawl_jobs.CRAWL_DAY,
    client: str = crawl_jobs.CLIENT,
) -> None:
    """Append new entries from feed snapshots and a matching crawl sample to a feature table."""
    pages = read_crawl(spark, crawl, day, client)
    snapshots = read_with_schema(spark, feed, "feed_snapshots")
    crawl_jobs.build_evaluation_set(
        pages, snapshots, _load_host_rules(spark, rules), features
    )


@command
def check_urls(spark: SparkSession, *, urls: str, blacklist: str, log: str) -> None:
    """Check a CSV list against the blacklist and append the verdicts to a log."""
    blacklist_jobs.check_urls(spark, urls, blacklist, log)


@command
def migrate_log(spark: SparkSession, *, old: str, log: str) -> None:
    """Migrate a plain CSV file of verdicts to a verdict log that the other commands can append to."""
    blacklist_jobs.migrate_log(spark, old, log)


@command
def pair_replies(
    spark: SparkSession,
    *,
    calls: str,
    replies: str,
    log: str,
    checkpoint: str,
    interval: int = 0,
) -> None:
    """Join threat service requests to their responses and log a verdict for each requested URL."""
    lookup_streams.log_reply_verdicts(
        spark, calls, replies, log, checkpoint, _build_trigger_config(interval)
    ).awaitTermination()


@command
def report_unanswered(
    spark: SparkSession, *, calls: str, replies: str, report: str
) -> None:
    """Report threat service requests with a failed or missing response."""
    lookup_streams.report_unanswered(spark, calls, replies, report)


@command
def merge_replies(
    spark: SparkSession, *, replies: str, table: str, entries: str = ""
) -> None:
    """Upsert threat service responses into a threat table, optionally seeding it from blacklist entries."""
    if entries:
        blacklist_jobs.seed_threat_table(
            read_with_schema(spark, entries, "threat_entries"), table
        )
    blacklist_jobs.merge_replies(
        read_with_schema(spark, replies, "lookup_responses"), table
    )


@command
def watch_feed(
    spark: SparkSession,
    *,
    landing: str,
    blacklist: str,
    archive: str,
    log: str,
    checkpoint: str,
    interval: int = 300,
) -> None:
    """Archive new feed entries and log a blacklist verdict for each."""
    feed_streams.watch_feed(
        spark,
        landing,
        blacklist,
        archive,
        log,
        checkpoint,
        _build_trigger_config(interval),
    ).awaitTermination()


@command
def score_feed(
    spark: SparkSession,
    *,
    landing: str,
    model: str,
    rules: str,
    blacklist: str,
    output: str,
    checkpoint: str,
    interval: int = 300,
) -> None:
    """Score new feed entries with a saved classifier and check them against the blacklist."""
    scoring_args = (
        load_classifier(spark, model),
        _load_host_rules(spark, rules),
        blacklist,
    )
    feed_streams.score_feed(
        spark,
        landing,
        *scoring_args,
        output,
        checkpoint,
        _build_trigger_config(interval),
    ).awaitTermination()


@command
def ingest_posts(
    spark: SparkSession,
    *,
    landing: str,
    blacklist: str,
    log: str,
    checkpoint: str,
    interval: int = 0,
) -> None:
    """Log a blacklist verdict for every URL in incoming JSON posts."""
    post_streams.ingest_posts(
        spark, landing, blacklist, log, checkpoint, _build_trigger_config(interval)
    ).awaitTermination()


@command
def track_hours(
    spark: SparkSession,
    *,
    landing: str,
    blacklist: str,
    table: str,
    checkpoint: str,
    interval: int = 0,
) -> None:
    """Maintain a table of the hourly volume and hit rate of incoming JSON posts."""
    post_streams.track_hourly_verdicts(
        spark, landing, blacklist, table, checkpoint, _build_trigger_config(interval)
    ).awaitTermination()


@command
def upsert_verdicts(
    spark: SparkSession,
    *,
    landing: str,
    blacklist: str,
    table: str,
    checkpoint: str,
    interval: int = 0,
) -> None:
    """Upsert verdicts for incoming requests into a table keyed by URL."""
    verdict_streams.upsert_verdicts(
        spark, landing, blacklist, table, checkpoint, _build_trigger_config(interval)
    ).awaitTermination()


@command
def track_confusion(
    spark: SparkSession,
    *,
    landing: str,
    truth: str,
    table: str,
    checkpoint: str,
    interval: int = 0,
) -> None:
    """Maintain a running confusion matrix for a detector's incoming verdicts."""
    labels = evaluation_jobs.read_labels(spark, truth)
    verdict_streams.track_confusion(
        spark, landing, labels, table, checkpoint, _build_trigger_config(interval)
    ).awaitTermination()


@command
def reconcile(
    spark: SparkSession, *, features: str, log: str, decode_verdicts: bool = False
) -> None:
    """Filter a feature table and a verdict log to their common URLs and overwrite both."""
    evaluation_jobs.reconcile_tables(spark, features, log, decode_verdicts)


@command
def export_urls(spark: SparkSession, *, features: str, output: str) -> None:
    """Export a feature table's URLs without their labels."""
    url_lists.export_urls(csv_tables.read_feature_table(spark, features), output)


@command
def evaluate(spark: SparkSession, *, truth: str, verdicts: str, report: str) -> None:
    """Evaluate a CSV of url and label, from the blacklist or any other detector, against the ground truth."""
    label_dfs = (evaluation_jobs.read_labels(spark, path) for path in (truth, verdicts))
    evaluation_jobs.evaluate_detector(*label_dfs, report).summary.show()


@command
def profile(
    spark: SparkSession, *, training: str, evaluation: str, report: str
) -> None:
    """Profile the training and evaluation feature tables."""
    profile_feature_tables(
        spark, {"training": training, "evaluation": evaluation}, report
    )


@command
def study_classifiers(
    spark: SparkSession,
    *,
    training: str,
    evaluation: str,
    output: str,
    settings: int = SETTINGS_TRIED,
) -> None:
    """Tune, save and compare the seven classifiers."""
    tables = (
        csv_tables.read_features_with_row_id(spark, path)
        for path in (training, evaluation)
    )
    studies.study_classifiers(*tables, output, studies.Tuning(settings)).sort(
        "model", "split"
    ).show(100, False)


@command
def study_networks(
    spark: SparkSession, *, training: str, evaluation: str, output: str
) -> None:
    """Train, save and compare the two character-level networks."""
    tables = (
        csv_tables.read_features_with_row_id(spark, path)
        for path in (training, evaluation)
    )
    studies.study_networks(*tables, output).sort("model", "split").show()


@command
def study_all_detectors(
    spark: SparkSession,
    *,
    training: str,
    feed: str,
    crawl: str,
    blacklist: str,
    external: str,
    rules: str,
    output: str,
    day: date = crawl_jobs.CRAWL_DAY,
    client: str = crawl_jobs.CLIENT,
    settings: int = SETTINGS_TRIED,
) -> None:
    """Rank all detectors on fresh URLs from feed snapshots and a crawl."""
    leaderboard = studies.study_all_detectors(
        csv_tables.read_features_with_row_id(spark, training),
        crawl_jobs.fresh_urls(
            read_crawl(spark, crawl, day, client),
            read_with_schema(spark, feed, "feed_snapshots"),
        ),
        read_blacklist(spark, blacklist),
        read_with_schema(spark, external, "external_predictions"),
        _load_host_rules(spark, rules),
        output,
        studies.Tuning(settings),
    )
    leaderboard.sort("url_set", "place").show(100)


@command
def score_urls(
    spark: SparkSession, *, urls: str, model: str, rules: str, output: str
) -> None:
    """Score a CSV list of URLs with a saved classifier."""
    urls_df = url_lists.read_url_list(spark, urls, ["url"])
    csv_tables.replace_csv(
        classify_urls(
            urls_df, load_classifier(spark, model), _load_host_rules(spark, rules)
        ),
        output,
    )


@command
def score_by_network(
    spark: SparkSession, *, urls: str, network: str, output: str
) -> None:
    """Score a CSV list of URLs with a saved character-level network. Output URLs are percent-decoded."""
    decoded_df = decode_urls(clean_urls(url_lists.read_url_list(spark, urls, ["url"])))
    csv_tables.replace_csv(
        CharacterNetwork.load(spark, network).predict(decoded_df), output
    )


def _load_host_rules(spark: SparkSession, path: str) -> HostRules:
    rules_df = (
        read_suffix_list(spark, path)
        if path.endswith(".dat")
        else read_with_schema(spark, path, "host_rules")
    )
    return HostRules.from_table(rules_df)


def _build_trigger_config(interval: int) -> Pace:
    return Pace(interval if interval >= 0 else None)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    help_text = _OPTION_HELP.get(parameter.name, "")
    arg_type = (
        date.fromisoformat if parameter.annotation is date else parameter.annotation
    )
    if arg_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=arg_type, required=True, help=help_text)
    else:
        parser.add_argument(
            flag,
            type=arg_type,
            default=parameter.default,
            help=f"{help_text} (default: %(default)s)",
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="lurescan", description=lurescan.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(subparser, parameter)
    options = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(lurescan.__name__).setLevel(logging.INFO)
    COMMANDS[options.pop("command")](start_session(), **options)
