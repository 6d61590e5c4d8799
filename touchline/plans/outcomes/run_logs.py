"""Metrics and pass/fail checks computed from the batch logs of past training runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, max_by, when

from touchline.functions.numbers import finite_or_null, total
from touchline.functions.scores import ratio_of_sums, weighted_mean
from touchline.plans.outcomes.classifier import ACCURACY_THRESHOLD
from touchline.sources.tables import read_table


def _value_in_phase(phase: str, column: str) -> Column:
    return when(col("phase") == phase, col(column))


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss and accuracy per logged run and epoch, weighted by batch size."""
    batches = (
        read_table(spark, data_dir, "batch_log").drop("preset", "logged_at").distinct()
    )
    return batches.groupBy("run_id", "epoch").agg(
        total(_value_in_phase("train", "n_rows")).alias("train_rows"),
        total(_value_in_phase("test", "n_rows")).alias("test_rows"),
        weighted_mean(
            finite_or_null(_value_in_phase("train", "mean_loss")), "n_rows"
        ).alias("train_loss"),
        ratio_of_sums(_value_in_phase("train", "hits"), "n_rows").alias("train_acc"),
        ratio_of_sums(_value_in_phase("test", "hits"), "n_rows").alias("test_acc"),
    )


def training_run_gate(
    spark: SparkSession, data_dir: str, threshold: float = ACCURACY_THRESHOLD
) -> DataFrame:
    """Check whether each run's final train and test accuracy qualify its model to be saved."""
    runs = (
        epoch_metrics(spark, data_dir)
        .groupBy("run_id")
        .agg(
            F.max("epoch").alias("last_epoch"),
            count("*").cast("int").alias("n_epochs"),
            max_by("train_acc", "epoch").alias("train_acc"),
            max_by("test_acc", "epoch").alias("test_acc"),
        )
    )

    def is_in_range(column: str) -> Column:
        return isnotnull(column) & (col(column) > threshold) & (col(column) <= 1)

    return runs.withColumn("passed", is_in_range("train_acc") & is_in_range("test_acc"))
