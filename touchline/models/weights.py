"""Convert networks to and from weights tables, and score DataFrames with them."""

import logging
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    tanh,
    when,
)

from touchline.functions.columns import column
from touchline.functions.scores import weighted_sum
from touchline.models.network import Network
from touchline.operators.frames import collect_at_most, create_small_df
from touchline.schemas import MODEL_WEIGHTS_SCHEMA
from touchline.sources.tables import read_parquet

logger = logging.getLogger(__name__)

BIAS_INDEX = -1
MAX_WEIGHTS = 1_000_000

# Larger networks run faster as matrix multiplications than as generated code.
_MAX_INLINE_WEIGHTS = 200


def collect_weight_rows(weights: DataFrame, model: str) -> list[Row]:
    """Collect one model's weight rows, deduplicated by layer, output unit and input unit."""
    model_weights = weights.filter(col("model") == model)
    rows = collect_at_most(model_weights, MAX_WEIGHTS, f"weights in model {model!r}")
    if not rows:
        raise ValueError(f"there is no model {model!r}")
    return list({(row.layer, row.out_unit, row.in_unit): row for row in rows}.values())


def get_weight_column_index(row: Row, inputs: Sequence[str]) -> int | None:
    """Return a weight's column index in its layer's matrix.

    First-layer weights other than biases are matched by input name. Returns ``None`` if that name
    is null.
    """
    if row.layer > 1 or row.in_unit == BIAS_INDEX:
        return row.in_unit
    return None if row.input_name is None else inputs.index(row.input_name)


def network_from_rows(rows: Sequence[Row]) -> Network:
    """Build a network from weight rows, validating layer shapes. Missing weights default to 0."""
    model = rows[0].model
    input_rows = [
        r
        for r in rows
        if r.layer == 1 and r.in_unit != BIAS_INDEX and r.input_name is not None
    ]
    input_rows.sort(key=lambda row: (row.in_unit, row.input_name))
    inputs = tuple(dict.fromkeys(row.input_name for row in input_rows))

    widths: dict[int, int] = {}
    for row in rows:
        widths[row.layer] = max(widths.get(row.layer, 0), row.out_unit + 1)
    if sorted(widths) != list(range(1, len(widths) + 1)):
        raise ValueError(
            f"model {model!r} has layers {sorted(widths)}, not a run from 1"
        )
    fan_in = {layer: widths.get(layer - 1, len(inputs)) for layer in widths}
    layers = tuple(
        np.zeros((widths[layer], fan_in[layer] + 1)) for layer in sorted(widths)
    )

    for row in rows:
        col_index = get_weight_column_index(row, inputs)
        if col_index is None:
            logger.warning(
                "%s: a first-layer weight of unit %d has no input", model, row.out_unit
            )
        elif row.out_unit < 0 or not BIAS_INDEX <= col_index < fan_in[row.layer]:
            raise ValueError(
                f"layer {row.layer} of model {model!r} does not fit the one before it"
            )
        else:
            layers[row.layer - 1][row.out_unit, col_index] += row.weight
    return Network(inputs, layers)


def load_network(spark: SparkSession, path: str, model: str) -> Network:
    """Load one model from the weights table at ``path``."""
    return network_from_rows(
        collect_weight_rows(read_parquet(spark, path, MODEL_WEIGHTS_SCHEMA), model)
    )


def network_to_dataframe(
    spark: SparkSession, network: Network, model: str
) -> DataFrame:
    """Convert a network to weight rows. First-layer weights include their input name and index."""
    if network.activation != "relu":
        raise ValueError("a weights table describes ReLU networks only")
    rows = [
        (
            model,
            layer_number,
            out_unit,
            in_unit,
            (
                network.inputs[in_unit]
                if layer_number == 1 and in_unit != BIAS_INDEX
                else None
            ),
            float(layer[out_unit, in_unit]),
        )
        for layer_number, layer in enumerate(network.layers, start=1)
        for out_unit in range(len(layer))
        for in_unit in range(BIAS_INDEX, layer.shape[1] - 1)
    ]
    return create_small_df(spark, rows, MODEL_WEIGHTS_SCHEMA)


def save_network(spark: SparkSession, network: Network, path: str, model: str) -> None:
    """Overwrite the weights table at ``path`` with one model."""
    network_to_dataframe(spark, network, model).coalesce(1).write.mode(
        "overwrite"
    ).parquet(str(path))


def collect_indicator_names(indicators: DataFrame, n_units: int) -> list[str]:
    """Collect the names from an indicator table in index order.

    Raises ``ValueError`` if feeding them to a layer of ``n_units`` would exceed ``MAX_WEIGHTS``.
    """
    names = indicators.select("index", "name")
    rows = collect_at_most(
        names, MAX_WEIGHTS // n_units, "levels, too many for a model's weights"
    )
    return [name for _, name in sorted(rows)]


def with_network_outputs(
    df: DataFrame,
    network: Network,
    output_col: str,
    inputs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the network's outputs as an array column, which is null if any input is null.

    Each input is read from the column of the same name, unless ``inputs`` overrides it with an
    expression. A null index activates no indicator.
    """
    overrides = {index: coalesce(index, lit(-1)) for index in network.indexes} | dict(
        inputs or {}
    )
    values = (column(overrides.get(source, source)) for source in network.sources)
    input_cols = {f"_unit0_{i}": value.cast("double") for i, value in enumerate(values)}
    result = df.withColumns(input_cols)
    if network.weights.size <= _MAX_INLINE_WEIGHTS and not network.indexes:
        result = _with_inline_outputs(result, network, list(input_cols))
    else:
        result = result.withColumn(
            "_outputs", _compute_outputs_with_udf(network, list(input_cols))
        )
    has_all_inputs = sum(map(col, input_cols), lit(0.0)).isNotNull()
    scored = result.withColumn(output_col, when(has_all_inputs, col("_outputs")))
    return scored.drop(*(set(result.columns) - set(df.columns)))


def _with_inline_outputs(
    df: DataFrame, network: Network, input_cols: list[str]
) -> DataFrame:
    def apply_activation(value: Column) -> Column:
        return (
            greatest(value, lit(0.0)) if network.activation == "relu" else tanh(value)
        )

    for layer_number, layer in enumerate(network.layers, start=1):
        inputs = [col(name) for name in input_cols]
        values = (
            weighted_sum(inputs, weights, bias) for *weights, bias in layer.tolist()
        )
        if layer_number < len(network.layers):
            values = map(apply_activation, values)
        unit_cols = {
            f"_unit{layer_number}_{i}": value for i, value in enumerate(values)
        }
        df, input_cols = df.withColumns(unit_cols), list(unit_cols)
    return df.withColumn("_outputs", array(*input_cols))


def _compute_outputs_with_udf(network: Network, input_cols: list[str]) -> Column:
    def predict_batch(*inputs: pa.Array) -> pa.Array:
        x = np.stack([values.to_numpy(zero_copy_only=False) for values in inputs])
        results = network.outputs(x)
        offsets = np.arange(0, results.size + 1, len(results), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, results.T.ravel())

    return arrow_udf(predict_batch, "array<double>")(*input_cols)
