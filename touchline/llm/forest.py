"""Flatten a fitted MLlib random forest into NumPy arrays for inference within a task.

MLlib's model scores one row at a time, so using it to score many items per row would require
exploding the row and shuffling the scores back.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import coalesce, col, get, greatest, lit, nullif, zeroifnull

from touchline.sources.scratch import scratch_path


@dataclass(frozen=True)
class FlatForest:
    """The nodes of all trees in globally indexed arrays. Both children of a leaf point to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    positive_share: np.ndarray

    def votes(self, features: np.ndarray) -> np.ndarray:
        """Return the class 1 probability of each feature row, averaged over all trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        while (self.left[nodes] != nodes).any():
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return self.positive_share[nodes].mean(axis=1)


def flatten_forest(
    spark: SparkSession, model: RandomForestClassificationModel
) -> FlatForest:
    """Flatten a binary classifier by saving it and reading back MLlib's Parquet node table."""
    path = scratch_path(spark, "forest")
    model.save(path)
    negative, positive = (col("impurityStats")[label] for label in (0, 1))
    saved_nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    nodes = saved_nodes.select(
        "treeID",
        "id",
        greatest("split.featureIndex", lit(0)),
        zeroifnull(get("split.leftCategoriesOrThreshold", 0)),
        *(
            coalesce(nullif(child, lit(-1)), "id")
            for child in ("leftChild", "rightChild")
        ),
        positive / (negative + positive),
    ).toArrow()
    sorted_nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
    _, node_id, feature, threshold, left, right, positive_share = (
        c.to_numpy() for c in sorted_nodes.columns
    )
    root_index = np.arange(len(node_id)) - node_id
    return FlatForest(
        np.unique(root_index),
        feature,
        threshold,
        root_index + left,
        root_index + right,
        positive_share,
    )
