"""From raw documents to a training mix, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Its
output is written to the shared checkpoint directory and read back by the next stage. All stages but
the last take and return the ``documents`` schema, dropping any extra columns. Texts are never
truncated, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_PATH
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.decontamination import drop_contaminated
from touchline.llm.jobs import build_weighted_mixture, redact_with_default_model
from touchline.llm.language import drop_unidentified, train_language_model
from touchline.llm.near_duplicates import drop_near_duplicates
from touchline.llm.tables import CORPUS_TABLES, read_corpus, settle
from touchline.session import get_session

DOCUMENT_COLUMNS = list(CORPUS_TABLES["documents"])


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents not confidently classified as one of the corpus's declared languages.

    Null texts and texts with no letters are dropped. A null ``lang``, ``source`` or id never causes
    a row to be dropped, and duplicate rows are kept or dropped together. If no row declares a
    language, there are no labels to train on and all rows are kept.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    model = train_language_model(docs)
    return drop_unidentified(docs, model) if model.languages else docs


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Null and blank texts never match other documents. Null ids sort last, identical rows are kept
    once, and distinct texts that tie for the smallest id are all kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept. Each row is checked on its own text, regardless of its id.
    """
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_corpus(spark, sf_dir, "benchmark")
    )


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a placeholder and update ``n_chars``. Preserves all rows and nulls."""
    return redact_with_default_model(docs.select(DOCUMENT_COLUMNS)).select(
        DOCUMENT_COLUMNS
    )


def mix_into_blocks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack texts into blocks and assign them to output shard slots by source weight.

    Null sources are grouped as one source, null and blank texts contribute no words, and rows are
    not deduplicated.
    """
    return build_weighted_mixture(docs).blocks()


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", blank_out_secrets),
    ("source_mix", mix_into_blocks),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument(
        "output_path", help="a new path for the blocks, with a folder per shard"
    )
    arguments = parser.parse_args()
    blocks = run(get_session(), arguments.data_dir)
    in_order = blocks.repartition("shard").sortWithinPartitions("shard", "slot")
    in_order.write.partitionBy("shard").parquet(arguments.output_path)
