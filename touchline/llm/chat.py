r"""Format conversations as training windows within a token budget.

Each turn is serialised as ``<turn>role<say>text</turn>`` followed by a newline. Roles and texts
are escaped by inserting a backslash before every backslash and after the "<" of every marker, so
content can never close its turn or open another, and unescaping restores it exactly.

Window boundaries are computed from prefix sums of the turns' token counts. Each window repeats the
system turn and some recent history. Its loss mask covers only the assistant turns that did not
appear in an earlier window.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    arrow_udf,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.functions.columns import ColumnOrName, alias_columns
from touchline.llm.expressions import (
    WORD_PATTERN,
    floor_div,
    let,
    matches,
    null_to_empty,
    total,
)
from touchline.llm.vocabularies import read_ranks
from touchline.operators.running import (
    PrecedingRowCount,
    RunningSum,
    apply_running_aggregates,
)
from touchline.operators.skew import apply_per_group, with_group_aggregates

OPEN, SAY, CLOSE = "<turn>", "<say>", "</turn>\n"
SYSTEM, ASSISTANT = "system", "assistant"

# Pre-tokenisation pattern that byte-level BPE applies before merging bytes.
BPE_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TokenCounter = Callable[[Column], Column]

_ROWS_PER_BATCH = 4096


def count_words(text: Column) -> Column:
    """Count whitespace-separated words. This is the default token counter without a vocabulary."""
    return size(matches(text, WORD_PATTERN))


def make_bpe_counter(spark: SparkSession, ranks_path: str) -> TokenCounter:
    """Build a BPE token counter from a file of base64 tokens and ranks.

    The ranks are broadcast, so executors do not need access to the file.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = tiktoken.Encoding(
            "",
            pat_str=BPE_SPLIT_PATTERN,
            mergeable_ranks=ranks.value,
            special_tokens={},
        )
        for texts in batches:
            yield pa.array(
                [len(bpe.encode_ordinary(text)) for text in texts.to_pylist()],
                pa.int64(),
            )

    return count_tokens


def format_windows(
    turns: DataFrame,
    budget: int = 1024,
    history: int = 256,
    count_tokens: TokenCounter = count_words,
    section_budgets: int = 16,
) -> DataFrame:
    """Split conversations (rows of ``conv_id``, ``turn``, ``role`` and ``text``) into windows.

    Returns one row per window with ``conv_id``, ``first_turn`` (the rank of its first new turn),
    ``n_repeated`` (the number of turns before that one), ``n_tokens``, ``text`` and ``loss_spans``
    (zero-based code point offsets, end exclusive). A window repeats the leading system turn, if
    any, and as many recent turns as fit within both ``history`` tokens and the budget.

    Conversations are processed in sections of ``section_budgets * budget`` tokens, which bounds how
    much of one a task holds at once. A section's last window ends at the section boundary, even if
    the next turn would fit.

    Turns are never truncated or dropped: an oversized turn gets a window that exceeds the budget.
    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows count as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be at least 0 and less than the budget")
    formatted = concat(
        lit(OPEN),
        _escape_markers("role"),
        lit(SAY),
        _escape_markers("text"),
        lit(CLOSE),
    )
    conversation = struct("conv_id").alias("conversation")
    counted_turns = turns.select(
        conversation,
        isnull("turn").alias("is_unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    ).withColumn("tokens", greatest(count_tokens(formatted).cast("bigint"), lit(1)))
    group_keys = ["conversation"]
    order_by = ["is_unnumbered", "turn", "role", "text"]
    section_tokens = section_budgets * budget

    def build_sections(df: DataFrame, hot: bool) -> DataFrame:
        with_offsets = apply_running_aggregates(
            df,
            group_keys,
            order_by,
            {"start": RunningSum("tokens"), "rank": PrecedingRowCount()},
            hot,
        )
        # Replicate the last turns of each section into the next one to serve as its history.
        section_range = (
            floor_div(col("start") + lookahead, section_tokens)
            for lookahead in (0, history)
        )
        turn = struct("start", "tokens", "rank", "role", formatted.alias("written"))
        is_system = (col("rank") == 0) & (col("role") == SYSTEM)
        replicated = with_offsets.withColumn(
            "section", explode(sequence(*section_range))
        )
        grouped = replicated.groupBy(*group_keys, "section").agg(
            sort_array(collect_list(turn)).alias("turns"),
            F.max(when(is_system, turn)).alias("own_system"),
        )
        return with_group_aggregates(
            grouped, group_keys, {"system": F.max("own_system")}, hot
        )

    sections = apply_per_group(
        counted_turns, group_keys, build_sections, sized_by=turns.select(conversation)
    )
    spans = _compute_window_spans(col("section") * section_tokens, budget, history)
    return sections.select(
        "conversation.conv_id", inline(transform(spans, _render_window))
    )


def parse_turns(text: ColumnOrName) -> Column:
    """Parse a formatted window into the original ``role`` and ``text`` of each turn."""
    pattern = lit(f"(?s){OPEN}(.*?){SAY}(.*?){CLOSE}")
    roles, texts = (regexp_extract_all(text, pattern, group) for group in (1, 2))

    def unescape_turn(role: Column, content: Column) -> Column:
        return struct(
            _unescape_markers(role).alias("role"),
            _unescape_markers(content).alias("text"),
        )

    return zip_with(roles, texts, unescape_turn)


def extract_loss_targets(text: ColumnOrName, loss_spans: ColumnOrName) -> Column:
    """Return the unescaped text of each span in a window's loss mask."""

    def extract_span(span: Column) -> Column:
        return _unescape_markers(
            substring(text, span["start"] + 1, span["end"] - span["start"])
        )

    return transform(loss_spans, extract_span)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Reconstruct and hash each conversation from its windows, to verify each turn appears once.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over roles and texts, each followed by a
    newline), ``loss_chars`` and ``loss_sha256`` (over all targets), ``formatted_chars`` and
    ``n_windows``. Hashing is order-dependent, so each conversation is streamed through a single
    task, one batch at a time.
    """
    new_turns = F.filter(
        parse_turns("text"), lambda _, index: index >= col("n_repeated")
    )
    lines = transform(
        new_turns, lambda t: concat(t["role"], lit("\n"), t["text"], lit("\n"))
    )
    parsed_windows = windows.select(
        "conv_id",
        "first_turn",
        lines.alias("turns"),
        concat_ws("", extract_loss_targets("text", "loss_spans")).alias("targets"),
        length("text").alias("n_chars"),
    )
    metrics_ddl = (
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, n_windows long"
    )
    schema = StructType([windows.schema["conv_id"], *StructType.fromDDL(metrics_ddl)])
    column_names = schema.names
    arrow_schema = to_arrow_schema(schema)

    def digest_conversation(conv_id: object, records: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        targets_hash = hashlib.sha256()
        n_turns = loss_chars = n_chars = n_windows = 0
        for n_windows, record in enumerate(records, start=1):
            turns_hash.update("".join(record["turns"]).encode())
            targets_hash.update(record["targets"].encode())
            n_turns += len(record["turns"])
            loss_chars += len(record["targets"])
            n_chars += record["n_chars"]
        digests = n_turns, turns_hash.hexdigest(), loss_chars, targets_hash.hexdigest()
        return conv_id, *digests, n_chars, n_windows

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        rows = (
            dict(zip(column_names, digest_conversation(*group)))
            for group in groupby(records, itemgetter("conv_id"))
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    sorted_windows = parsed_windows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_windows.mapInArrow(digest_partition, schema)


def _escape_markers(text: ColumnOrName) -> Column:
    markers = "|".join(marker.strip()[1:] for marker in (OPEN, SAY, CLOSE))
    return regexp_replace(text, rf"\\|(?<=<)(?:{markers})", r"\\$0")


def _unescape_markers(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")


def _compute_window_spans(section_start: Column, budget: int, history: int) -> Column:
    """Compute the token offsets of each window in a section.

    ``opening`` is the start of the history, ``first`` is the start of the first new turn, and
    ``limit`` is where the budget runs out.
    """
    system_tokens = zeroifnull("system.tokens")
    available_tokens = budget - system_tokens

    def add_turn(spans: Column, turn: Column) -> Column:
        start = turn["start"]
        end = turn["start"] + turn["tokens"]
        min_start = least(greatest(start - history, end - available_tokens), start)
        window_start = F.filter("turns.start", lambda offset: offset >= min_start)[0]
        window_start = greatest(window_start, system_tokens)
        span = struct(
            *alias_columns(
                {
                    "opening": window_start,
                    "first": start,
                    "limit": window_start + available_tokens,
                }
            )
        )
        fits_last_window = end <= try_element_at(spans, lit(-1))["limit"]
        return when(fits_last_window, spans).otherwise(array_append(spans, span))

    section_turns = F.filter("turns", lambda turn: turn["start"] >= section_start)
    empty_spans = array().cast(
        "array<struct<opening bigint, first bigint, limit bigint>>"
    )
    return aggregate(section_turns, empty_spans, add_turn)


def _render_window(span: Column) -> Column:
    def is_in_window(turn: Column) -> Column:
        start = turn["start"]
        end = turn["start"] + turn["tokens"]
        return (start == span["first"]) | (start >= span["opening"]) & (
            end <= span["limit"]
        )

    def update_loss_mask(state: Column, turn: Column) -> Column:
        end = state["offset"] + length(turn["written"])
        target = {
            "start": state["offset"] + len(OPEN + ASSISTANT + SAY),
            "end": end - len(CLOSE),
        }
        is_target = (turn["role"] == ASSISTANT) & (turn["start"] >= span["first"])
        extended_spans = array_append(state["spans"], struct(*alias_columns(target)))
        spans = when(is_target, extended_spans).otherwise(state["spans"])
        return struct(end.alias("offset"), spans.alias("spans"))

    def build_window(window_turns: Column) -> Column:
        n_repeated = size(
            F.filter(window_turns, lambda turn: turn["start"] < span["first"])
        )
        empty_spans = array().cast("array<struct<start int, end int>>")
        initial_state = struct(lit(0).alias("offset"), empty_spans.alias("spans"))
        fields = {
            "first_turn": window_turns[n_repeated]["rank"],
            "n_repeated": n_repeated,
            "n_tokens": total(window_turns["tokens"]),
            "text": concat_ws("", window_turns["written"]),
            "loss_spans": aggregate(window_turns, initial_state, update_loss_mask)[
                "spans"
            ],
        }
        return struct(*alias_columns(fields))

    system_prefix = array_compact(array(when(span["first"] > 0, col("system"))))
    return let(concat(system_prefix, F.filter("turns", is_in_window)), build_window)
