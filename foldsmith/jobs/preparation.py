"""Jobs that preprocess tables for training and assign rows to cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, lit

from foldsmith.jobs.inputs import LABEL, OutputDir
from foldsmith.learning.preparation import Preparation
from foldsmith.learning.stage import PreProcessing
from foldsmith.operators import folds, preparation
from foldsmith.sources.exports import export_folds, lossless_csv_options
from foldsmith.sources.tables import SCREENING_STRING_COLUMNS, SPECIMEN_FEATURES, load

NUM_FOLDS = 5


def prepare_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fill: int = 0,
    encode: bool = True,
) -> DataFrame:
    """Impute missing values in the screenings, label-encode strings and write the result as CSV."""
    output_dir = OutputDir(spark, output, "prepared")
    raw_df = load(spark, data_dir, "screenings")
    stage = PreProcessing(fill=fill, encode=encode)
    preprocessor = Preparation.fit(
        stage, raw_df, raw_df.columns, output_dir("dictionary").path
    )
    return output_dir("prepared").replace(
        preprocessor.apply(raw_df, raw_df.columns),
        notes={"dataset": "screenings", "fill": stage.fill, "encode": stage.encode},
        **lossless_csv_options(has_texts=not stage.encode),
    )


def label_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the label-encoding dictionary for the screenings' strings, for use when scoring."""
    dictionary = preparation.build_text_dictionary(
        load(spark, data_dir, "screenings"), SCREENING_STRING_COLUMNS
    )
    return OutputDir(spark, output, "dictionary")("dictionary").replace(dictionary)


def assemble_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assemble labels and feature vectors for complete specimens and report the dropped count."""
    raw_df = load(spark, data_dir, "specimens")
    is_complete = preparation.is_complete(raw_df, LABEL, SPECIMEN_FEATURES)
    report = raw_df.agg(
        count("*").alias("input_rows"),
        (count("*") - count_if(is_complete)).alias("dropped_rows"),
        lit(list(SPECIMEN_FEATURES)).alias("feature_names"),
    )
    OutputDir(spark, output, "assembled")("report").replace(report)
    return preparation.assemble(raw_df.where(is_complete), LABEL, SPECIMEN_FEATURES)


def _load_specimen_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "specimens").select(
        "row_id", col(LABEL).alias("label")
    )


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the specimen labels for neural network training."""
    return preparation.with_one_hot_labels(_load_specimen_labels(spark, data_dir))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class-balanced sample weights for each fold's training specimens."""
    weighted_df = folds.balanced_training_rows(
        _load_specimen_labels(spark, data_dir).dropna(), NUM_FOLDS
    )
    return weighted_df.select("fold", "row_id", "label", "weight")


def shared_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the classes in both the train and test set of each fold, to spot missing rare ones."""
    return folds.index_shared_classes(
        _load_specimen_labels(spark, data_dir).dropna(), NUM_FOLDS
    )


def repeated_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the specimens to exactly stratified folds for k=3 and k=5, with three repetitions."""
    labelled_df = load(spark, data_dir, "specimens").select("row_id", LABEL).dropna()
    k = col("k")
    return (
        folds.StratifiedShuffle(labelled_df, [LABEL], repetitions=3)
        .positions()
        .withColumn("k", explode(lit([3, NUM_FOLDS])))
        .withColumn("fold", folds.fold_for_position(col("position"), k))
        .withColumn("file_id", folds.pair_id(col("rep"), col("fold"), k))
        .select("k", "rep", "row_id", LABEL, "fold", "file_id")
    )


def kfold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash the screenings into approximately stratified folds that are stable as rows are added."""
    labelled_df = load(spark, data_dir, "screenings").select("row_id", LABEL).dropna()
    return folds.hashed_folds(labelled_df, NUM_FOLDS, repetitions=3).select(
        "rep", "row_id", LABEL, "fold"
    )


def split_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    label: str | None = LABEL,
) -> DataFrame:
    """Export two repetitions of five train/test splits of the screenings and return their index."""
    return export_folds(
        load(spark, data_dir, "screenings"),
        label,
        OutputDir(spark, output, "split").path,
        dataset="screenings",
        folds=NUM_FOLDS,
        repetitions=2,
    )
