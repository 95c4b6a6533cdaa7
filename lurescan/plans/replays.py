"""Replay stored tables through the streaming jobs. Each plan processes all available input and returns the output."""

from pyspark.sql import DataFrame, SparkSession

from lurescan.jobs import blacklist as blacklist_jobs
from lurescan.models.formula import GaussianNaiveBayes
from lurescan.operators.reconciling import summarize_verdict_history
from lurescan.plans import inputs
from lurescan.plans.classifiers import load_feature_vectors
from lurescan.plans.evaluation import load_ground_truth
from lurescan.plans.inputs import TRAINING
from lurescan.sources.scratch import new_scratch_path
from lurescan.sources.snapshots import write_history_to_landing
from lurescan.sources.tables import read_table, table_path
from lurescan.sources.verdict_log import VerdictLog
from lurescan.streaming import feed, lookups, submissions, verdicts
from lurescan.streaming.batches import AVAILABLE_NOW


def feed_watch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive new feed entries, check them against the blacklist and return the verdict log."""
    archive_path, log_path, checkpoint_path = (
        new_scratch_path(spark, name) for name in ("archive", "verdicts", "stream")
    )
    landing_path = _prepare_feed_landing(spark, data_dir)
    feed.watch_feed(
        spark,
        landing_path,
        _blacklist_path(data_dir),
        archive_path,
        log_path,
        checkpoint_path,
        AVAILABLE_NOW,
    ).awaitTermination()
    return VerdictLog(spark, log_path).read_source("feed")


def feed_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify new feed entries with a naive Bayes model and the blacklist, and return the scored entries."""
    scores_path = new_scratch_path(spark, "scores")
    checkpoint_path = new_scratch_path(spark, "stream")
    model = GaussianNaiveBayes.fit(load_feature_vectors(spark, data_dir, TRAINING))
    landing_path = _prepare_feed_landing(spark, data_dir)
    host_rules = inputs.host_rules(spark, data_dir)
    feed.score_feed(
        spark,
        landing_path,
        model,
        host_rules,
        _blacklist_path(data_dir),
        scores_path,
        checkpoint_path,
        AVAILABLE_NOW,
    ).awaitTermination()
    return spark.read.parquet(scores_path)


def blacklist_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every URL submitted in a post against the blacklist and return the verdict log."""
    log_path = new_scratch_path(spark, "verdicts")
    checkpoint_path = new_scratch_path(spark, "stream")
    posts_path = table_path(data_dir, "ingest_posts")
    submissions.ingest_posts(
        spark,
        posts_path,
        _blacklist_path(data_dir),
        log_path,
        checkpoint_path,
        AVAILABLE_NOW,
    ).awaitTermination()
    return VerdictLog(spark, log_path).read_source("post")


def shared_verdict_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log bulk verdicts, upsert threat service responses into the blacklist, then log feed and post verdicts.

    Return each logged URL's earliest and latest verdict with its ground truth label.
    """
    log_path, threats_path, archive_path, checkpoint_root = (
        new_scratch_path(spark, name)
        for name in ("verdicts", "threats", "archive", "streams")
    )
    requests_path = inputs.as_csv(read_table(spark, data_dir, "lookup_requests"))
    blacklist_jobs.check_urls(spark, requests_path, _blacklist_path(data_dir), log_path)
    blacklist_jobs.seed_threat_table(
        read_table(spark, data_dir, "threat_entries"), threats_path
    )
    blacklist_jobs.merge_replies(
        read_table(spark, data_dir, "lookup_responses"), threats_path
    )
    landing_path = _prepare_feed_landing(spark, data_dir)
    posts_path = table_path(data_dir, "ingest_posts")
    feed.watch_feed(
        spark,
        landing_path,
        threats_path,
        archive_path,
        log_path,
        f"{checkpoint_root}/feed",
        AVAILABLE_NOW,
    ).awaitTermination()
    submissions.ingest_posts(
        spark,
        posts_path,
        threats_path,
        log_path,
        f"{checkpoint_root}/posts",
        AVAILABLE_NOW,
    ).awaitTermination()
    return summarize_verdict_history(
        VerdictLog(spark, log_path).read(), load_ground_truth(spark, data_dir)
    )


def lookup_reply_verdicts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join threat service requests to their responses, report unanswered requests and return the verdicts."""
    log_path, report_path, checkpoint_path = (
        new_scratch_path(spark, name) for name in ("verdicts", "unanswered", "stream")
    )
    landing_paths = [
        table_path(data_dir, table) for table in ("lookup_batches", "lookup_responses")
    ]
    lookups.log_reply_verdicts(
        spark, *landing_paths, log_path, checkpoint_path, AVAILABLE_NOW
    ).awaitTermination()
    lookups.report_unanswered(spark, *landing_paths, report_path)
    return spark.read.parquet(log_path)


def verdict_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate submitted URL volume and blacklist hit rate by hour and return the hourly table."""
    output_path = new_scratch_path(spark, "hours")
    checkpoint_path = new_scratch_path(spark, "stream")
    posts_path = table_path(data_dir, "ingest_posts")
    query = submissions.track_hourly_verdicts(
        spark,
        posts_path,
        _blacklist_path(data_dir),
        output_path,
        checkpoint_path,
        AVAILABLE_NOW,
    )
    query.awaitTermination()
    return submissions.hourly_table(spark, output_path).read()


def verdict_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the lookup requests into a verdict table keyed by URL and return that table."""
    output_path = new_scratch_path(spark, "verdicts")
    checkpoint_path = new_scratch_path(spark, "stream")
    requests_path = table_path(data_dir, "lookup_requests")
    verdicts.upsert_verdicts(
        spark,
        requests_path,
        _blacklist_path(data_dir),
        output_path,
        checkpoint_path,
        AVAILABLE_NOW,
    ).awaitTermination()
    return verdicts.verdict_table(spark, output_path).read()


def detector_confusion_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the external classifier's confusion matrix as predictions arrive and return the matrix."""
    output_path = new_scratch_path(spark, "confusion")
    checkpoint_path = new_scratch_path(spark, "stream")
    predictions_path = table_path(data_dir, "external_predictions")
    verdicts.track_confusion(
        spark,
        predictions_path,
        load_ground_truth(spark, data_dir),
        output_path,
        checkpoint_path,
        AVAILABLE_NOW,
    ).awaitTermination()
    return verdicts.confusion_table(spark, output_path).read()


def _blacklist_path(data_dir: str) -> str:
    return table_path(data_dir, "threat_entries")


def _prepare_feed_landing(spark: SparkSession, data_dir: str) -> str:
    landing_path = new_scratch_path(spark, "landing")
    write_history_to_landing(
        read_table(spark, data_dir, "feed_snapshots"), landing_path
    )
    return landing_path
