"""Mix sources according to target weights, in blocks with a fixed word count.

Each source's documents are shuffled, concatenated and packed into numbered blocks. Every output
shard samples a multinomial count of slots per source. A source's slots are numbered across shards
and mapped to its blocks by a pseudorandom permutation that changes with each epoch. A join on
source and block number then fills the slots. No step holds a whole source in one task or the list
of sources on one machine, and the same seed produces the same mixture on any cluster.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    pmod,
    rtrim,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from touchline.llm.expressions import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    ceil_div,
    floor_div,
    let,
    matches,
    index_range,
)
from touchline.llm.offsets import (
    hash_prefix_bucket,
    compute_bucket_totals,
    exclusive_prefix_sum,
    with_offsets,
)
from touchline.llm.tables import settle
from touchline.operators.skew import get_task_count

BLOCK_WORDS = 1024
SHARD_BLOCKS = 4096

_SHUFFLE_ROUNDS = 64
_TICKETS_PER_BUCKET = 1024


@dataclass(frozen=True)
class Packing:
    """Documents packed into one word stream per source.

    ``documents`` holds each document's ``size`` and ``start`` offset, and ``sources`` holds each
    ``source`` and its ``source_size``. In both, ``origin`` is a null-safe join key for the source.
    """

    documents: DataFrame
    sources: DataFrame
    block_words: int


@dataclass(frozen=True)
class Mixture:
    """A sampling plan: ``targets`` has one row per source and ``slots`` maps slots to blocks."""

    packing: Packing
    targets: DataFrame
    slots: DataFrame

    def blocks(self) -> DataFrame:
        """Return the mixed blocks, one row per slot.

        The columns are ``shard``, ``slot``, ``source``, ``epoch``, ``doc_ids``, ``n_words`` and
        ``text``. Documents within a block are separated by a blank line. Only the last block of a
        source's stream and the slot that completes its target can be partial.
        """
        block_words = self.packing.block_words

        def spans_with_text(words: Column) -> Column:
            def span_text(span: Column) -> Column:
                return concat_ws(
                    "", F.slice(words, span["skipped"] + 1, span["length"])
                )

            return transform(
                _document_block_spans(block_words),
                lambda span: span.withField("text", span_text(span)),
            )

        exploded_spans = inline(
            let(_words_with_trailing_space(col("text")), spans_with_text)
        )
        spans_df = self.packing.documents.select("origin", "doc_id", exploded_spans)
        sorted_spans = sort_array(
            collect_list(struct("offset", "length", "doc_id", "text"))
        )
        blocks_df = spans_df.groupBy("origin", "block").agg(
            sorted_spans.alias("pieces")
        )

        def truncate_span(span: Column) -> Column:
            remaining_words = (col("n_words") - span["offset"]).cast("int")
            prefix = concat_ws(
                "",
                F.slice(_words_with_trailing_space(span["text"]), 1, remaining_words),
            )
            text = when(span["length"] > remaining_words, prefix).otherwise(
                span["text"]
            )
            return rtrim(text, lit(" \t\n\v\f\r"))

        used_spans = F.filter("pieces", lambda span: span["offset"] < col("n_words"))
        return blocks_df.join(self.slots, ["origin", "block"]).select(
            "shard",
            "slot",
            "origin.source",
            "epoch",
            used_spans["doc_id"].alias("doc_ids"),
            "n_words",
            concat_ws("\n\n", transform(used_spans, truncate_span)).alias("text"),
        )

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, words ``taken`` over all epochs and source ``target``."""
        doc_cols = ["origin", "lane", "place", "doc_id", "size"]
        exploded_spans = inline_outer(_document_block_spans(self.packing.block_words))
        spans_df = self.packing.documents.select(*doc_cols, exploded_spans)
        # Texts without words have no block. Salt their join key with a negative id to avoid skew.
        spans_df = spans_df.withColumn("block", coalesce("block", -1 - col("lane")))
        joined_df = spans_df.join(self.slots, ["origin", "block"], "left")
        remaining_words = greatest(col("n_words") - col("offset"), lit(0))
        usage_df = joined_df.groupBy(*doc_cols).agg(
            F.sum(least(remaining_words, "length")).alias("taken")
        )
        return usage_df.join(self.targets, "origin").select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )


def pack_sources(
    docs_df: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0
) -> Packing:
    """Shuffle each ``source``'s documents by ``seed`` and pack them into one stream of words.

    Null sources are treated as one source. Null and blank texts have size 0 and belong to no block,
    while a long text can span multiple blocks. Every row counts as a document, even if its id is
    null or duplicated. Other columns are ignored; empty input produces no sources.
    """
    sort_key = xxhash64(lit(seed), "doc_id", "text")
    bucketed_df = docs_df.select(
        _source_join_key(),
        "doc_id",
        "text",
        size(matches("text", WORD_PATTERN)).cast("bigint").alias("size"),
        sort_key.alias("rank"),
        hash_prefix_bucket(docs_df.sparkSession, sort_key),
    )
    bucket_totals_df = compute_bucket_totals(bucketed_df, ["origin"], "size")
    sizes_df = bucket_totals_df.groupBy("origin").agg(
        F.sum("lane_size").alias("source_size")
    )
    packed_df = with_offsets(
        bucketed_df, ["origin"], ["rank", "doc_id"], "size", bucket_totals_df
    )
    return Packing(
        packed_df,
        sizes_df.select("origin", "origin.source", "source_size"),
        block_words,
    )


def mix_sources(
    packing: Packing,
    weights_df: DataFrame,
    fraction: float = 1.0,
    max_repeats: int = 3,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> Mixture:
    """Sample ``fraction`` of the total word count in proportion to each ``source``'s ``weight``.

    Each target is capped at ``max_repeats`` times the source size, and the excess is redistributed
    to the other sources by weight. Every source meets its target to the nearest word. Sampling is
    without replacement within an epoch, and each epoch of a source completes before the next.

    Sources without a positive weight are excluded, and duplicate weights for a source are summed.
    """
    grouped_weights = weights_df.filter(col("weight") > 0).groupBy(_source_join_key())
    weighted_df = packing.sources.join(
        grouped_weights.agg(F.sum("weight").alias("weight")), "origin", "left"
    )
    targets_df = _allocate_targets(
        settle(weighted_df, "weights"), fraction, max_repeats
    )
    slots_df = _assign_slots(targets_df, packing.block_words, shard_blocks, seed)
    return Mixture(packing, targets_df, settle(slots_df, "slots"))


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map ``index`` through a keyed pseudorandom permutation of 0 to ``count`` - 1.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which needs no lookup table.
    """

    def swap_or_not(value: Column, round_index: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_index), count) - value, count)
        should_swap = xxhash64(key, round_index, greatest(value, partner)) < 0
        return when(should_swap, partner).otherwise(value)

    return aggregate(
        index_range(lit(_SHUFFLE_ROUNDS)), index.cast("bigint"), swap_or_not
    )


def _source_join_key() -> Column:
    return struct("source").alias("origin")


def _words_with_trailing_space(text: Column) -> Column:
    return matches(text, f"{WORD_PATTERN}{WHITESPACE_PATTERN}*")


def _document_block_spans(block_words: int) -> Column:
    """Split a document's word range into one span per block that it overlaps."""
    start = col("start")
    end = col("start") + col("size")

    def build_span(block: Column) -> Column:
        span_start = greatest(start, block * block_words)
        return struct(
            block.alias("block"),
            (span_start - block * block_words).alias("offset"),
            (span_start - start).cast("int").alias("skipped"),
            (least(end, (block + 1) * block_words) - span_start)
            .cast("int")
            .alias("length"),
        )

    block_ids = sequence(floor_div(start, block_words), floor_div(end - 1, block_words))
    return when(end > start, transform(block_ids, build_span))


def _allocate_targets(
    sources_df: DataFrame, fraction: float, max_repeats: int
) -> DataFrame:
    """Allocate words by weight, redistributing the excess until no more sources reach their cap."""
    weight = zeroifnull("weight").cast("double")
    cap = (max_repeats * col("source_size")).cast("double")
    target, prev_n_capped = lit(0.0), -1
    while True:
        is_capped = target >= cap
        total_words, capped_words, uncapped_weight, n_capped = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources_df.withColumn("target", least(target, cap))
        target = (fraction * total_words - capped_words) * weight / uncapped_weight
        prev_n_capped = n_capped


def _assign_slots(
    targets_df: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    source_size = col("source_size")
    target_words = F.round("target").cast("bigint")
    blocks_per_epoch = ceil_div(source_size, block_words)
    quota = floor_div(target_words, source_size) * blocks_per_epoch + ceil_div(
        target_words % source_size, block_words
    )
    quotas_df = targets_df.filter(target_words > 0).select(
        "origin", source_size, "target", quota.alias("quota")
    )

    shard_window = Window.partitionBy("shard")
    runs_df = _sample_shard_counts(quotas_df, shard_blocks, seed).withColumns(
        {
            "first_slot": exclusive_prefix_sum(
                "count", shard_window.orderBy("origin", "first_draw")
            ),
            "shard_size": F.sum("count").over(shard_window),
        }
    )
    runs_df = runs_df.repartition(
        get_task_count(targets_df.sparkSession), "shard", "origin"
    )
    draws_df = runs_df.withColumn("step", explode(index_range(col("count"))))

    draw_index = col("first_draw") + col("step")
    epoch = floor_div(draw_index, blocks_per_epoch)
    index = draw_index % blocks_per_epoch
    # Keep a source's partial block last in every epoch, so word counts follow from the index.
    n_full_blocks = floor_div(source_size, block_words)
    shuffled_index = permute_index(
        index, n_full_blocks, xxhash64(lit(seed), "origin", epoch)
    )
    remaining_words = (
        least(source_size, target_words - epoch * source_size) - index * block_words
    )
    slot_index = col("first_slot") + col("step")
    return draws_df.select(
        "shard",
        permute_index(
            slot_index, col("shard_size"), xxhash64(lit(seed), "shard")
        ).alias("slot"),
        "origin",
        epoch.alias("epoch"),
        when(index < n_full_blocks, shuffled_index).otherwise(index).alias("block"),
        least(remaining_words, lit(block_words)).alias("n_words"),
    )


def _sample_shard_counts(
    quotas_df: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Sample a run of ``count`` draws per source and ``shard``, starting at ``first_draw``.

    Each source is assigned a range of ticket numbers as long as its quota, and every slot draws one
    ticket uniformly at random. Sampling error would leave each total off by about its square root,
    so each source's cumulative count is rescaled to end at its quota. This spreads the correction
    evenly over the source's shards.
    """
    spark = quotas_df.sparkSession
    sort_key = xxhash64("origin")
    bucketed_df = quotas_df.select(
        "origin", "quota", lit(0).alias("urn"), hash_prefix_bucket(spark, sort_key)
    )
    bucket_totals_df = compute_bucket_totals(bucketed_df, ["urn"], "quota")
    n_slots = bucket_totals_df.agg(F.sum("lane_size")).first()[0] or 1
    n_shards = -(-n_slots // shard_blocks)

    first_ticket = col("start")
    last_ticket = col("start") + col("quota") - 1
    buckets = sequence(
        *(
            floor_div(bound, _TICKETS_PER_BUCKET)
            for bound in (first_ticket, last_ticket)
        )
    )
    ranges_df = with_offsets(
        bucketed_df, ["urn"], [sort_key, "origin"], "quota", bucket_totals_df
    )
    ranges_df = settle(ranges_df.withColumn("bucket", explode(buckets)), "tickets")
    ticket = pmod(xxhash64(lit(seed), "id"), n_slots)
    slots_df = spark.range(n_slots, numPartitions=get_task_count(spark))
    candidates_df = slots_df.join(
        ranges_df, floor_div(ticket, _TICKETS_PER_BUCKET) == col("bucket")
    )
    shard = floor_div(col("id"), shard_blocks).alias("shard")
    counts_df = (
        candidates_df.filter(ticket.between(first_ticket, last_ticket))
        .groupBy("origin", shard)
        .count()
    )

    # A small source may never be sampled; give it one draw in a pseudorandom shard.
    fallback_shard = pmod(xxhash64(lit(seed), "origin"), n_shards)
    filled_cols = {
        "shard": coalesce("shard", fallback_shard),
        "count": coalesce("count", lit(1)),
    }
    runs_df = quotas_df.join(counts_df, "origin", "left").withColumns(filled_cols)

    def scale_to_quota(n_draws: Column) -> Column:
        return floor_div(
            n_draws.cast("decimal(19)") * col("quota"),
            F.sum("count").over(source_window),
        )

    source_window = Window.partitionBy("origin")
    preceding_draws = exclusive_prefix_sum("count", source_window.orderBy("shard"))
    start = scale_to_quota(preceding_draws)
    end = scale_to_quota(preceding_draws + col("count"))
    return runs_df.withColumns({"first_draw": start, "count": end - start}).filter(
        "count > 0"
    )
