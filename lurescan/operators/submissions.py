"""Operators for URL submissions. Each post has a ``post_id``, a ``received_at`` and a JSON array as its ``body``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode_outer

from lurescan.functions import variants
from lurescan.functions.text import null_to_empty
from lurescan.operators.blacklist import clean_requests, with_blacklist_label
from lurescan.session import get_shuffle_parallelism

_VERDICTS_PER_CHUNK = 128


def unreadable_posts(posts_df: DataFrame) -> DataFrame:
    """Return the posts whose body is not a JSON array."""
    return posts_df.filter(
        variants.get_array_field(variants.parse_json(posts_df, "body")).isNull()
    )


def parse_submitted_requests(posts_df: DataFrame) -> DataFrame:
    """Parse one cleaned request per array element that is an object with a string ``url``; ``pos`` is its index."""
    records = posexplode_outer(
        variants.get_array_field(variants.parse_json(posts_df, "body"))
    ).alias("pos", "record")
    requests_df = (
        posts_df.select("post_id", "received_at", records)
        .filter(variants.is_string(variants.get_field("record", "$.url")))
        .withColumns(
            {
                "url": variants.get_string_field("record", "$.url"),
                "discover_time": null_to_empty(
                    variants.get_string_field("record", "$.discover_time")
                ),
                "pulled_time": null_to_empty(
                    variants.get_string_field("record", "$.pulled_time")
                ),
            }
        )
    )
    return clean_requests(requests_df.drop("record"))


def join_verdicts_with_request_times(
    requests_df: DataFrame, blacklist_df: DataFrame
) -> DataFrame:
    """Join each verdict to the timestamps of every request for the same URL in the same post.

    A URL submitted k times in a post yields k * k rows. The join never crosses posts, so the fan-out is bounded by
    the size of a single body rather than of the table. To mitigate skew, a post's verdicts are split into chunks and
    the matching requests are replicated to each chunk, spreading one URL's pairs across many tasks. The verdict log
    does not need this join, since each logged verdict has the timestamps of its own request.
    """
    chunked_df = requests_df.selectExpr(
        "post_id", "pos AS verdict_pos", "url", f"pos div {_VERDICTS_PER_CHUNK} AS tile"
    )
    join_keys = ["post_id", "url", "tile"]
    num_partitions = get_shuffle_parallelism(requests_df.sparkSession)
    times_df = requests_df.withColumnRenamed("pos", "request_pos").join(
        chunked_df.select(join_keys).distinct(), ["post_id", "url"]
    )
    return (
        with_blacklist_label(chunked_df, blacklist_df)
        .repartition(num_partitions, *join_keys)
        .join(times_df.repartition(num_partitions, *join_keys), join_keys)
        .select(
            "post_id",
            "verdict_pos",
            "request_pos",
            "url",
            "label",
            "discover_time",
            "pulled_time",
        )
    )
