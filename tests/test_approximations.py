"""Test that approximate results stay within their documented error bounds."""

import numpy as np

from lurescan.operators import sketches
from lurescan.operators.sketches import (
    approximate_distinct_counts,
    approximate_distribution,
)
from lurescan.operators.tokens import frequent_tokens
from lurescan.plans import model_outputs, model_outputs_sql, profile, profile_sql
from tests.support import collect_sorted_rows


def test_feature_table_distinct_counts_are_within_tolerance(spark, data_dir, duck):
    estimates = {
        row[:2]: row[2:]
        for row in profile.approx_distinct_counts(spark, data_dir).collect()
    }
    assert len(estimates) == 3 * 29
    for dataset, column, _, _, row_count, distinct_count in duck.execute(
        profile_sql.COLUMN_PROFILE
    ).fetchall():
        assert estimates[dataset, column][0] == row_count
        assert abs(estimates[dataset, column][1] - distinct_count) <= max(
            2, 0.05 * distinct_count
        )


def test_high_cardinality_estimates_are_unaffected_by_duplicates(spark):
    df = spark.range(300_000).selectExpr(
        "string(id < 150000) AS dataset", "id % 200000 AS x"
    )
    baseline, with_duplicates = (
        collect_sorted_rows(
            approximate_distinct_counts(
                input_df, ["false", "true", "void"], ["x"]
            ).drop("row_count")
        )
        for input_df in (df, df.union(df).repartition(3))
    )
    np.testing.assert_allclose(
        [row[2] for row in baseline], [200_000, 150_000, 150_000, 0], rtol=0.05
    )
    assert with_duplicates == baseline


def test_quantiles_have_bounded_rank_error(spark, data_dir, duck):
    cursor = duck.execute(
        f"SELECT dataset, column_name, list(value) FROM ({profile_sql.UNPIVOTED_NUMERIC_VALUES}) GROUP BY ALL"
    )
    columns = {
        (dataset, name): np.array(values) for dataset, name, values in cursor.fetchall()
    }
    estimates = profile.approx_feature_quantiles(spark, data_dir).collect()
    assert len(estimates) == 2 * 27 * 4
    for dataset, feature, percent, row_count, estimate in estimates:
        values, tol = columns[dataset, feature], 0.001 * row_count + 1
        assert row_count == len(values) and estimate in values
        assert (
            (values < estimate).sum() + 1 - tol
            <= percent / 100 * row_count
            <= (values <= estimate).sum() + tol
        )


def test_rank_error_stays_bounded_with_skewed_partitions(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_MERGING_LANES", 5)
    df = spark.range(0, 300_000, numPartitions=4).union(
        spark.range(300_000, 300_007, numPartitions=7)
    )
    actual = approximate_distribution(
        df.selectExpr("'all' AS part", "id"), ["part"], "id"
    ).toPandas()
    assert len(actual) <= 5 * 2_000 and set(actual.row_count) == {300_007}
    assert np.abs(actual.below - actual.id / 300_007).max() <= 0.00036
    assert np.abs(actual.up_to - (actual.id + 1) / 300_007).max() <= 0.00036


def assert_frequency_estimates(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {row.token for row in estimates} >= {
        token for token, count in exact_counts.items() if count >= 0.002 * total
    }
    for token, estimate, reported_total in estimates:
        assert reported_total == total
        assert (
            exact_counts[token] >= 0.001 * total >= abs(estimate - exact_counts[token])
        )


def test_frequent_crawl_token_counts_are_within_tolerance(spark, data_dir, duck):
    exact_counts = {
        token: count
        for _, token, count in duck.execute(profile_sql.CRAWL_TOKEN_COUNTS).fetchall()
    }
    assert_frequency_estimates(
        profile.approx_frequent_crawl_tokens(spark, data_dir).collect(), exact_counts
    )


def test_finds_frequent_tokens_when_vocabulary_exceeds_sketch_size(spark):
    urls = spark.range(400_000).selectExpr(
        "concat('t', if(id % 4 = 0, int(sqrt(id % 8000)), id)) AS url"
    )
    assert_frequency_estimates(
        frequent_tokens(urls).collect(),
        dict(collect_sorted_rows(urls.groupBy("url").count())),
    )


def test_approximate_roc_curves_are_within_tolerance(spark, data_dir, duck):
    curves = (
        model_outputs.approx_roc_curves(spark, data_dir)
        .toPandas()
        .groupby(["model", "split"])
    )
    exact = (
        duck.sql(model_outputs_sql.ROC_CURVES)
        .df()
        .sort_values(["fpr", "tpr"])
        .groupby(["model", "split"])
    )
    auc_rows = [
        row
        for row in duck.execute(model_outputs_sql.ROC_AUC).fetchall()
        if row[-1] is not None
    ]
    assert len(curves) == len(auc_rows)
    for model, split, phishing_count, legitimate_count, auc in auc_rows:
        curve = curves.get_group((model, split)).sort_values("fpr_percent")
        points = exact.get_group((model, split))
        assert list(curve.fpr_percent) == list(range(101))
        assert curve.tpr.is_monotonic_increasing and curve.tpr.between(0, 1).all()
        assert set(curve.row_count) == {phishing_count + legitimate_count}
        assert np.abs(curve.auc_estimate - auc).max() <= 0.005
        # FPR and TPR are both monotonic, so interpolating on their sum gives the exact point nearest on both axes.
        nearest_tpr = np.interp(
            curve.fpr_percent / 100 + curve.tpr, points.fpr + points.tpr, points.tpr
        )
        assert np.abs(curve.tpr - nearest_tpr).max() <= 0.005
