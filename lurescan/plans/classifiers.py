"""Plans that train individual classifiers on the labelled URLs and run inference with them.

Each plan named after a classifier fits it with its default hyperparameters, overridden by any keyword arguments,
then saves the model and scores the evaluation set.
"""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, sort_array, struct, transform

from lurescan.jobs.crawl import score_crawl
from lurescan.jobs.studies import feature_importances
from lurescan.models.classifier import Classifier
from lurescan.models.formula import GaussianNaiveBayes, Logistic
from lurescan.models.knn import NearestNeighbours
from lurescan.models.search import random_search
from lurescan.models.svm import RbfSvm
from lurescan.models.trees import BoostedTrees, DecisionTree, RandomForest
from lurescan.operators.features import with_feature_vector
from lurescan.plans import inputs
from lurescan.plans.inputs import EVALUATION, TRAINING
from lurescan.session import run_concurrently
from lurescan.sources.scratch import materialize, new_scratch_path
from lurescan.sources.tables import read_table, create_literal_df


def load_feature_vectors(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Load the ``row_id``, ``label`` and ``features`` columns of a dataset."""
    return with_feature_vector(inputs.features(spark, data_dir, dataset)).drop("url")


def logistic_classifier(spark: SparkSession, data_dir: str, **params: Any) -> DataFrame:
    """Train and apply a regularised logistic regression on the scaled features."""
    return _fit_and_score(Logistic, spark, data_dir, params)


def rbf_svm_classifier(spark: SparkSession, data_dir: str, **params: Any) -> DataFrame:
    """Train and apply an RBF-kernel support vector classifier on the scaled features."""
    return _fit_and_score(RbfSvm, spark, data_dir, params)


def decision_tree_classifier(
    spark: SparkSession, data_dir: str, **params: Any
) -> DataFrame:
    """Train and apply a decision tree."""
    return _fit_and_score(DecisionTree, spark, data_dir, params)


def random_forest_classifier(
    spark: SparkSession, data_dir: str, **params: Any
) -> DataFrame:
    """Train and apply a random forest."""
    return _fit_and_score(RandomForest, spark, data_dir, params)


def boosted_trees_classifier(
    spark: SparkSession, data_dir: str, **params: Any
) -> DataFrame:
    """Train and apply gradient-boosted trees."""
    return _fit_and_score(BoostedTrees, spark, data_dir, params)


def knn_classifier(spark: SparkSession, data_dir: str, **params: Any) -> DataFrame:
    """Train and apply an exact k-nearest-neighbours classifier on the scaled features."""
    return _fit_and_score(NearestNeighbours, spark, data_dir, params)


def gaussian_nb_classifier(
    spark: SparkSession, data_dir: str, **params: Any
) -> DataFrame:
    """Train and apply a Gaussian naive Bayes classifier."""
    return _fit_and_score(GaussianNaiveBayes, spark, data_dir, params)


def approx_nearest_neighbours(
    spark: SparkSession, data_dir: str, recall: float = 0.93
) -> DataFrame:
    """Find five approximate nearest training neighbours per evaluation row, targeting at least the given ``recall``."""
    model = NearestNeighbours.fit(load_feature_vectors(spark, data_dir, TRAINING))
    neighbours_df = model.with_neighbours(
        load_feature_vectors(spark, data_dir, EVALUATION), recall
    )
    sorted_neighbours = sort_array(
        transform(
            "neighbours",
            lambda neighbour: struct(
                neighbour.distance, neighbour.row_id, neighbour.label
            ),
        )
    )
    return neighbours_df.select(
        "row_id", posexplode(sorted_neighbours).alias("pos", "near")
    ).select(
        "row_id",
        (col("pos") + 1).alias("place"),
        col("near.row_id").alias("neighbour_row_id"),
        col("near.label").alias("neighbour_label"),
        "near.distance",
    )


def random_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune logistic regression over 36 random candidates, save the best model and return each candidate's CV scores."""
    search = random_search(Logistic, load_feature_vectors(spark, data_dir, TRAINING))
    search.model.save(spark, new_scratch_path(spark, "model"))
    rows = (
        (
            candidate.number,
            *(candidate.setting[name] for name in Logistic.space),
            candidate.fold_f1,
            candidate.mean_f1,
            candidate is search.best,
        )
        for candidate in search.candidates
    )
    return create_literal_df(
        spark,
        rows,
        "candidate int, c double, penalty string, class_weight string, fold_f1 array<double>, mean_f1 double, "
        "is_best boolean",
    )


def tree_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances for the decision tree and the random forest."""
    training_df = materialize(load_feature_vectors(spark, data_dir, TRAINING))
    models = run_concurrently(
        spark,
        lambda model_cls: model_cls.fit(training_df),
        [DecisionTree, RandomForest],
    )
    return feature_importances(spark, {model.family: model for model in models})


def saved_model_crawl_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the legitimate pages in each crawl that a saved naive Bayes model flags as phishing."""
    model_path = new_scratch_path(spark, "model")
    GaussianNaiveBayes.fit(load_feature_vectors(spark, data_dir, TRAINING)).save(
        spark, model_path
    )
    return score_crawl(
        read_table(spark, data_dir, "crawl_pages"),
        model_path,
        inputs.host_rules(spark, data_dir),
    )


def _fit_and_score(
    model_cls: type[Classifier], spark: SparkSession, data_dir: str, params: dict
) -> DataFrame:
    model = model_cls.fit(load_feature_vectors(spark, data_dir, TRAINING), **params)
    model.save(spark, new_scratch_path(spark, "model"))
    predictions_df = model.predict(load_feature_vectors(spark, data_dir, EVALUATION))
    return predictions_df.select(
        "row_id", col("label").alias("true_label"), "pred_label", "score"
    )
