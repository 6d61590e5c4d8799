"""Train loss/draw/win classifiers on a pre-split table of examples."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.functions import array_position, coalesce, col, lit

from touchline.models.examples import ShardedDataset, Shard, Sums, sharded
from touchline.models.minibatch import (
    TRAIN_SPLIT,
    SGD,
    EpochResult,
    Run,
    select_inputs,
    train_epochs,
)
from touchline.models.network import Network, cross_entropy, init_normal
from touchline.models.weights import load_network, save_network
from touchline.operators.sampling import DEFAULT_SEED, SplitResult
from touchline.plans.outcomes.presets import Preset
from touchline.plans.outcomes.scoring import NUM_CLASSES
from touchline.schemas import MATCH_KEY
from touchline.sources.tables import save_report

logger = logging.getLogger(__name__)

ACCURACY_THRESHOLD = 0.3
INIT_WEIGHT_STDDEV = 0.01

EPOCH_REPORT_SCHEMA = {
    "epoch": "int",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "train_loss": "double",
    "train_acc": "double",
    "test_acc": "double",
}


@dataclass(frozen=True)
class Classifier:
    """A trained network, its final accuracy per split and an ``EPOCH_REPORT_SCHEMA`` row per epoch.

    Training metrics are measured during each epoch, and test accuracy after it. Metrics for an
    empty split are ``None``. With few units and small initial weights, every ReLU can die: the
    network has ``stalled`` if its training accuracy does not beat the majority-class baseline.
    """

    preset: Preset
    network: Network
    accuracy: dict[str, float | None]
    epochs: list[dict[str, float | None]]
    stalled: bool
    starts: int

    @property
    def passed(self) -> bool:
        """Whether the last epoch's train and test accuracy both exceed the threshold for saving."""
        last_epoch = self.epochs[-1]
        return all(
            (last_epoch[metric] or 0) > ACCURACY_THRESHOLD
            for metric in ("train_acc", "test_acc")
        )


def fit_classifiers(
    split: SplitResult,
    presets: Sequence[Preset],
    seed: int = DEFAULT_SEED,
    levels: Sequence[str] = (),
) -> list[Classifier]:
    """Train one network per preset on the first (training) split, sharing passes over the data.

    ``levels`` names the indicators that the presets' index columns refer to.
    """
    if not split.sizes["train"]:
        return [
            _build_untrained_classifier(
                preset, _init_network(preset, levels, seed), split
            )
            for preset in presets
        ]

    feature_cols = {name: name for preset in presets for name in preset.inputs}
    feature_cols |= {
        name: coalesce(name, lit(-1)) for preset in presets for name in preset.indexes
    }
    split_index = array_position(lit(list(split.sizes)), col("split")) - 1
    classifiers, pending, attempts = {}, list(presets), 0
    with sharded(
        split.rows, MATCH_KEY, feature_cols, "label", split.sizes["train"], split_index
    ) as examples:
        while pending:
            runs = [
                _build_training_run(preset, levels, seed + attempts)
                for preset in pending
            ]
            epochs = train_epochs(
                examples, runs, max(preset.epochs for preset in pending)
            )
            histories = [
                history[: preset.epochs]
                for preset, history in zip(pending, zip(*epochs))
            ]
            label_counts, *correct_by_run = _count_correct_predictions(
                examples, histories, len(split.sizes)
            )
            attempts += 1
            for preset, history, correct_counts in zip(
                pending, histories, correct_by_run
            ):
                classifiers[preset] = _build_trained_classifier(
                    preset, history, correct_counts, label_counts, split, attempts
                )
            pending = [
                preset
                for preset in pending
                if classifiers[preset].stalled and attempts <= preset.redraws
            ]
    return [classifiers[preset] for preset in presets]


def save_classifier(
    spark: SparkSession, classifier: Classifier, output_dir: str
) -> str:
    """Save the network with its input order, and return the path of its weights table."""
    path = model_path(output_dir, classifier.preset)
    save_network(spark, classifier.network, path, classifier.preset.model)
    return path


def save_classifier_if_passed(
    spark: SparkSession, classifier: Classifier, output_dir: str
) -> Network:
    """Write a training report and save the network if it passed. Return it, reloaded if saved."""
    report = {
        "preset": classifier.preset.name,
        "saved": classifier.passed,
        "stalled": classifier.stalled,
        "starts": classifier.starts,
    }
    if classifier.stalled:
        logger.warning(
            "%s is no better than the commonest result", classifier.preset.model
        )
    network = classifier.network
    if classifier.passed:
        saved_network = load_network(
            spark,
            save_classifier(spark, classifier, output_dir),
            classifier.preset.model,
        )
        network = replace(network, layers=saved_network.layers)
        report |= network.describe()
    else:
        report["failure"] = f"a final accuracy is not above {ACCURACY_THRESHOLD}"
        logger.warning(
            "%s was not saved: %s", classifier.preset.model, report["failure"]
        )
    report["epochs"] = classifier.epochs
    save_report(spark, output_dir, f"{classifier.preset.model}_training", report)
    return network


def model_path(output_dir: str, preset: Preset) -> str:
    return f"{output_dir}/models/{preset.model}"


def _init_network(preset: Preset, levels: Sequence[str], seed: int) -> Network:
    layer_sizes = [*preset.hidden_units, NUM_CLASSES]
    network = init_normal(
        [*preset.inputs, *levels], layer_sizes, INIT_WEIGHT_STDDEV, seed
    )
    return replace(network, indexes=preset.indexes, n_levels=len(levels))


def _build_training_run(preset: Preset, levels: Sequence[str], seed: int) -> Run:
    initial_network = _init_network(preset, levels, seed)
    return Run(
        initial_network, cross_entropy, SGD(preset.rate), preset.batch_size, seed
    )


def _count_correct_predictions(
    examples: ShardedDataset, histories: Sequence[Sequence[EpochResult]], n_splits: int
) -> Sums:
    """Count training rows per label, then each run's correct predictions by epoch and split.

    Uses a single pass over the data. The training split is evaluated for the last epoch only.
    """
    feature_cols = examples.inputs

    def count_correct_by_split(epoch: EpochResult, shard: Shard) -> np.ndarray:
        predictions = epoch.network.outputs(
            select_inputs(shard, feature_cols, epoch.network)
        ).argmax(0)
        return np.bincount(
            shard.part[predictions == shard.y].astype(int), minlength=n_splits
        )

    def evaluate_shard(shard: Shard) -> Sums:
        holdout = shard.take(shard.part != TRAIN_SPLIT)
        label_counts = np.bincount(
            shard.y[shard.part == TRAIN_SPLIT].astype(int), minlength=NUM_CLASSES
        )
        return [label_counts] + [
            np.array(
                [
                    *(
                        count_correct_by_split(epoch, holdout)
                        for epoch in earlier_epochs
                    ),
                    count_correct_by_split(last_epoch, shard),
                ]
            )
            for *earlier_epochs, last_epoch in histories
        ]

    return examples.total(evaluate_shard)


def _build_epoch_report(
    epoch_index: int, split: SplitResult, *metrics: float | None
) -> dict[str, float | None]:
    values = (epoch_index, split.sizes["train"], split.sizes.get("test", 0), *metrics)
    return dict(zip(EPOCH_REPORT_SCHEMA, values, strict=True))


def _build_trained_classifier(
    preset: Preset,
    history: Sequence[EpochResult],
    correct_counts: np.ndarray,
    label_counts: np.ndarray,
    split: SplitResult,
    attempts: int,
) -> Classifier:
    reports = []
    for epoch_index, epoch in enumerate(history):
        split_counts = zip(split.sizes.items(), correct_counts[epoch_index].tolist())
        accuracy = {
            name: n_correct / n_rows if n_rows else None
            for (name, n_rows), n_correct in split_counts
        }
        metrics = (epoch.loss, epoch.accuracy, accuracy.get("test"))
        reports.append(_build_epoch_report(epoch_index, split, *metrics))
    stalled = bool(correct_counts[-1, TRAIN_SPLIT] <= label_counts.max())
    return Classifier(preset, history[-1].network, accuracy, reports, stalled, attempts)


def _build_untrained_classifier(
    preset: Preset, initial_network: Network, split: SplitResult
) -> Classifier:
    reports = [
        _build_epoch_report(epoch_index, split, None, None, None)
        for epoch_index in range(preset.epochs)
    ]
    return Classifier(
        preset,
        initial_network,
        dict.fromkeys(split.sizes),
        reports,
        stalled=True,
        starts=0,
    )
