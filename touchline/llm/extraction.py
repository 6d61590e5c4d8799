"""Extract the main text of web pages with a CRF that labels each block as article or boilerplate.

Training pages are rows of ``html`` and ``main_text``, with one line per block. They can be labelled
by hand, weakly labelled from unambiguous markup (``weakly_label_pages``), or generated
(``page_examples``). Extraction runs in a single pass without a shuffle.
"""

import json
import sys
from collections.abc import Iterator
from dataclasses import asdict
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from touchline.llm.crf import LinearChainCRF, fit_crf
from touchline.llm.html_blocks import Block, extract_blocks
from touchline.llm.tables import hash_sample


def train_extractor(
    labelled_pages: DataFrame,
    max_pages: int = 3000,
    max_page_blocks: int = 500,
    max_blocks: int = 100_000,
) -> LinearChainCRF:
    """Fit a CRF on a hash sample of labelled pages, in a single task.

    The sample is limited to ``max_pages`` pages of at most ``max_page_blocks`` blocks each, and to
    ``max_blocks`` blocks in total; pages are never truncated to fit. Pages with no HTML, no blocks
    or a null ``main_text`` are skipped, and at least one page must remain. An empty ``main_text``
    means the page has no article.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = []
        labels = []
        remaining_blocks = max_blocks
        for page in (page for batch in batches for page in batch.to_pylist()):
            blocks = extract_blocks(page["html"])
            if 0 < len(blocks) <= min(max_page_blocks, remaining_blocks):
                sequences.append(
                    [list(map(sys.intern, block.features)) for block in blocks]
                )
                labels.append(_align_block_labels(blocks, page["main_text"]))
                remaining_blocks -= len(blocks)
        if sequences:
            yield pa.record_batch(
                {"model": [json.dumps(asdict(fit_crf(sequences, labels)))]}
            )

    valid_pages = labelled_pages.select("html", "main_text").dropna()
    model_rows = (
        hash_sample(valid_pages, max_pages, *valid_pages.columns)
        .mapInArrow(fit_partition, "model string")
        .collect()
    )
    if not model_rows:
        raise ValueError("there is no labelled page to learn from")
    return LinearChainCRF(**json.loads(model_rows[0].model))


def with_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add a ``text`` column with the article blocks of the full ``html``, one per line in page order.

    Character references are decoded and whitespace within a block is collapsed to a single space.
    Null or empty HTML and pages without an article give an empty string; malformed markup is parsed
    on a best-effort basis. Rows are processed independently, including duplicates. An existing
    ``text`` column is replaced and all other columns are preserved. Empty input gives empty output.
    """

    def extract_main_text(html: str | None) -> str:
        blocks = extract_blocks(html)
        labels = model.decode([block.features for block in blocks])
        return "\n".join(block.text for block, label in zip(blocks, labels) if label)

    @arrow_udf("string")
    def extract_main_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(html.as_py()) for html in html_batch), pa.string()
        )

    return pages.withColumn("text", extract_main_text_udf("html"))


def weakly_label_pages(pages: DataFrame, max_pages: int = 300) -> DataFrame:
    """Infer ``main_text`` from the markup of a hash sample of ``max_pages`` pages.

    A page is labelled only if it has exactly one ``article`` element, no block inside it has a
    boilerplate hint, and every block outside it has one. Otherwise ``main_text`` is null.
    """

    def infer_main_text(html: str | None) -> str | None:
        blocks = extract_blocks(html)
        article_blocks = [block for block in blocks if "in article" in block.features]
        unhinted_blocks = [block for block in blocks if not block.is_hinted()]
        is_unambiguous = (
            article_blocks
            and article_blocks == unhinted_blocks
            and html.lower().count("<article") == 1
        )
        return (
            "\n".join(block.text for block in article_blocks)
            if is_unambiguous
            else None
        )

    @arrow_udf("string")
    def infer_main_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(infer_main_text, html_batch.to_pylist()), pa.string())

    sample = hash_sample(pages.select("html"), max_pages, "html")
    return sample.withColumn("main_text", infer_main_text_udf("html"))


def _align_block_labels(blocks: list[Block], main_text: str) -> list[int]:
    """Label blocks that match lines of the main text, resolving duplicates by sequence alignment."""
    labels = [0] * len(blocks)
    texts = [block.text for block in blocks]
    matching_runs = SequenceMatcher(
        None, texts, main_text.split("\n"), autojunk=False
    ).get_matching_blocks()
    for start, _, length in matching_runs:
        labels[start : start + length] = [1] * length
    return labels
