"""Preprocessing of the labelled URLs for training: splits, class weights, scaling and character encoding."""

from pyspark.sql import DataFrame, SparkSession

from lurescan.models.moments import Scaler
from lurescan.operators import characters, splits
from lurescan.operators.features import with_feature_vector
from lurescan.plans import inputs
from lurescan.plans.inputs import EVALUATION, TRAINING


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to an exact 80/20 train/test split, stratified by label."""
    return splits.with_split(_load_training_labels(spark, data_dir))


def train_validation_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to an exact 64/16/20 stratified split with the same test rows as ``stratified_split``."""
    return splits.with_split(
        _load_training_labels(spark, data_dir), ["test", "validation"]
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to three shuffled, stratified cross-validation folds."""
    return splits.with_folds(_load_training_labels(spark, data_dir))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each training row so that both classes have the same total weight."""
    return splits.with_balanced_weights(_load_training_labels(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the evaluation feature vectors with a scaler fitted on the training set."""
    scaler = Scaler.fit(with_feature_vector(inputs.features(spark, data_dir, TRAINING)))
    evaluation_df = with_feature_vector(inputs.features(spark, data_dir, EVALUATION))
    return evaluation_df.select("row_id", "label", scaler.scaled().alias("scaled"))


def char_sequence_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the neural network input length that covers 95% of the training URLs."""
    return characters.sequence_length(
        inputs.load_decoded_rows(spark, data_dir, TRAINING)
    )


def char_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the character vocabulary of the training URLs, with IDs assigned by descending frequency."""
    return characters.vocabulary(inputs.load_decoded_rows(spark, data_dir, TRAINING))


def encode_url_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the evaluation URLs as fixed-length sequences of training vocabulary IDs, with a padding mask."""
    encoder = characters.CharacterEncoder.fit(
        inputs.load_decoded_rows(spark, data_dir, TRAINING)
    )
    return encoder.encode(inputs.load_decoded_rows(spark, data_dir, EVALUATION)).drop(
        "url"
    )


def _load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.load_valid_rows(spark, data_dir, TRAINING).select("row_id", "label")
