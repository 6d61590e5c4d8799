"""Imputation, scaling and encoding, fitted on one DataFrame and applied to any other."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    from_json,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from touchline.functions.columns import alias_columns, column
from touchline.functions.numbers import finite_or_null
from touchline.operators.encoding import INDICATOR_SCHEMA, build_indicator_table
from touchline.operators.frames import create_small_df
from touchline.sources.filesystem import Location
from touchline.sources.tables import read_parquet, save_parquet

MISSING_LEVEL = "missing"


@dataclass(frozen=True)
class FeatureStats:
    """The mean, minimum and maximum of a measure's finite training values."""

    mean: float
    low: float
    high: float


@dataclass(frozen=True)
class Scaling:
    """Min-max scaling statistics per measure; ``None`` if it has no finite training values."""

    ranges: dict[str, FeatureStats | None]
    fitted_rows: int

    def scaled(self, measure: str) -> Column:
        """Impute missing values with the mean and scale so the training range maps to [0, 1]."""
        stats = self.ranges[measure]
        if stats is None:
            return lit(0.0)
        imputed = coalesce(finite_or_null(measure), lit(stats.mean))
        return (imputed - stats.low) / (stats.high - stats.low or 1.0)

    def inputs(self) -> dict[str, Column]:
        """Return the scaled measures, keyed by model input name."""
        return {f"{measure}_scaled": self.scaled(measure) for measure in self.ranges}

    def save(self, spark: SparkSession, path: str) -> None:
        Location(spark, path).write_text(json.dumps(asdict(self), indent=2) + "\n")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaling":
        saved = json.loads(Location(spark, path).read_text())
        ranges = {
            name: stats and FeatureStats(**stats)
            for name, stats in saved["ranges"].items()
        }
        return cls(ranges, saved["fitted_rows"])


@dataclass(frozen=True)
class Preprocessor:
    """Fitted scaling plus an indicator table for categorical columns of any cardinality.

    Inputs are indexed from 0: first the measures, then each category's levels, in list order.
    """

    scaling: Scaling
    categories: tuple[str, ...]
    levels: DataFrame

    @property
    def index_names(self) -> tuple[str, ...]:
        return tuple(f"{category}_index" for category in self.categories)

    @cached_property
    def width(self) -> int:
        """The number of inputs."""
        return len(self.scaling.ranges) + self.levels.count()

    def input_table(self) -> DataFrame:
        """Return each ``input_index`` and ``input_name`` (a measure or ``<category>_<level>``)."""
        schema = {"input_index": "int", "input_name": "string"}
        measures = create_small_df(
            self.levels.sparkSession, enumerate(self.scaling.ranges), schema
        )
        return measures.union(
            self.levels.select(col("index") + len(self.scaling.ranges), "name")
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the scaled measures and each category's indicator index (null for unseen levels)."""
        result = df.drop(*self.index_names).withColumns(self.scaling.inputs())
        for category, index_name in zip(self.categories, self.index_names):
            lookup = self.levels.filter(col("column") == category).select(
                "level", "index"
            )
            result = result.withColumn("_level", fill_missing_level(category))
            result = result.join(
                lookup.toDF("_level", index_name), "_level", "left"
            ).drop("_level")
        return result

    def with_vector(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Add all inputs as one sparse ``pyspark.ml`` vector, with an entry for every measure."""
        scaled = self.scaling.inputs()
        source_cols = [*self.scaling.ranges, *self.categories]
        packed = df.select(
            struct("*").alias("_row"), *map(column, dict.fromkeys(source_cols))
        )
        one_hot_indices = (column(index) + len(scaled) for index in self.index_names)
        indices = array_compact(array(*map(lit, range(len(scaled))), *one_hot_indices))
        values = array(*map(column, scaled), *[lit(1.0)] * len(self.categories))
        vector = _sparse_vector(
            self.width, indices, F.slice(values, 1, F.size(indices))
        )
        row_with_vector = col("_row").withField(f"`{output_col}`", vector).alias("_row")
        return self.apply(packed).select(row_with_vector).select("_row.*")

    def save(self, spark: SparkSession, folder: str) -> None:
        self.scaling.save(spark, f"{folder}/scaling.json")
        Location(spark, f"{folder}/categories.json").write_text(
            json.dumps(self.categories) + "\n"
        )
        save_parquet(self.levels, f"{folder}/levels")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Preprocessor":
        categories = json.loads(
            Location(spark, f"{folder}/categories.json").read_text()
        )
        levels = read_parquet(spark, f"{folder}/levels", INDICATOR_SCHEMA)
        return cls(
            Scaling.load(spark, f"{folder}/scaling.json"), tuple(categories), levels
        )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector through a JSON round trip, since Spark has no built-in for it."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector_json = to_json(struct(struct(*alias_columns(fields)).alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def fill_missing_level(category: str) -> Column:
    """Cast a categorical column to string, replacing nulls with ``MISSING_LEVEL``."""
    return coalesce(column(category).cast("string"), lit(MISSING_LEVEL))


def fit_scaling(train: DataFrame, measures: Sequence[str]) -> Scaling:
    """Compute scaling statistics from the training data in a single aggregation."""
    values = (finite_or_null(name).cast("double") for name in measures)
    agg_exprs = (struct(avg(value), F.min(value), F.max(value)) for value in values)
    n_rows, *stats = train.agg(count("*"), *agg_exprs).first()
    ranges = {
        name: (
            None if mean is None else FeatureStats(min(max(mean, low), high), low, high)
        )
        for name, (mean, low, high) in zip(measures, stats)
    }
    return Scaling(ranges, n_rows)


def fit_preprocessor(
    train: DataFrame, measures: Sequence[str], categories: Sequence[str]
) -> Preprocessor:
    """Fit scaling for the measures, and find the levels of all categories in one pass.

    Either list may be empty. Duplicate names within a list are ignored.
    """
    categories = tuple(dict.fromkeys(categories))
    imputed = train.select(
        *(fill_missing_level(category).alias(category) for category in categories)
    )
    levels = build_indicator_table(imputed, categories)
    return Preprocessor(fit_scaling(train, measures), categories, levels)
