"""Fallback source search for spans that do not match the earliest documents with their min-hashes.

Each span is compared with earlier occurrences of its rarest shingles, at least one of which any
near duplicate must contain (prefix filtering). Candidates are checked in rounds of increasing size
until a source is found or none remain. This avoids all-pairs comparisons, both for variants of a
common passage and for spans that cross its boundaries.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    first,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.llm.bloom import BloomFilter
from riskloom.llm.kernels.stretches import (
    choose_probes,
    compare_aligned,
    cut_pieces,
    cut_regions,
)
from riskloom.llm.kernels.windows import PassageDedupConfig
from riskloom.llm.staging import Stage
from riskloom.llm.text_functions import map_batches

ROUND_GROWTH_FACTOR = 16
_CHUNKS_SCHEMA = "doc_id bigint, first bigint, tokens array<bigint>"
_REGIONS_SCHEMA = (
    f"{_CHUNKS_SCHEMA}, leanest array<int>, widths array<int>, starts array<bigint>"
)
_PROBED_SCHEMA = (
    f"piece bigint, {_CHUNKS_SCHEMA}, starts array<bigint>, probes array<struct<token: bigint, "
    "position: bigint, low: bigint, high: bigint, widest: bigint, n_holders: bigint, "
    "limits: array<struct<lead: bigint, widest: bigint>>>>"
)
_MATCHES_SCHEMA = (
    "piece bigint, doc_id bigint, source_id bigint, start bigint, source_start bigint, "
    "similarity double"
)


def _get_unresolved_chunks(
    regions: DataFrame, confirmed: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    starts = sequence("start", col("end") - rule.min_words)
    resolved = confirmed.groupBy("doc_id").agg(
        flatten(collect_list(starts)).alias("settled")
    )
    query_regions = regions.drop("leanest", "widths").filter("size(starts) > 0")
    unresolved = _drop_resolved_spans(query_regions, resolved, "doc_id")
    chunks = map_batches(unresolved, partial(cut_pieces, rule=rule), _CHUNKS_SCHEMA)
    return chunks.withColumn("piece", xxhash64("doc_id", "first", "tokens"))


def _drop_resolved_spans(df: DataFrame, resolved: DataFrame, key: str) -> DataFrame:
    unresolved_starts = coalesce(array_except("starts", "settled"), "starts")
    joined = df.join(resolved.hint("merge"), key, "left")
    return (
        joined.withColumn("starts", unresolved_starts)
        .drop("settled")
        .filter("size(starts) > 0")
    )


def _deduplicate_sources(regions: DataFrame) -> DataFrame:
    """Deduplicate identical regions, keeping the earliest occurrence."""
    earliest = F.min(
        struct(col("doc_id").alias("source_id"), col("first").alias("begin"))
    )
    sources = regions.groupBy(xxhash64("tokens").alias("region")).agg(
        earliest.alias("earliest"),
        first("tokens").alias("theirs"),
        first("leanest").alias("leanest"),
        first("widths").alias("widths"),
    )
    return sources.select("region", "earliest.*", "theirs", "leanest", "widths")


def _find_token_occurrences(
    sources: DataFrame, query_tokens: DataFrame, rule: PassageDedupConfig, stage: Stage
) -> DataFrame:
    """Find all source occurrences of each query ``token``, plus some Bloom filter false positives.

    ``widths`` holds the distinct shingle counts of the spans starting 0, 1, ... shingles before the
    occurrence. It is null if none of those spans contains a duplicate shingle.
    """
    widths_expr = f"slice(widths, greatest(index + 2 - {rule.span}, 1), least(index + 1, {rule.span}))"
    occurrences = sources.select(
        "*", posexplode("theirs").alias("index", "token")
    ).selectExpr(
        "token",
        "region",
        "source_id",
        "begin + index AS place",
        "leanest[index] AS leanest",
        f"IF(leanest[index] < {rule.span}, reverse({widths_expr}), NULL) AS widths",
    )
    return stage(
        BloomFilter.of_all(query_tokens, col("token"), stage).split(
            occurrences, col("token")
        )[0]
    )


def _meetings(
    chunks: DataFrame,
    occurrences: DataFrame,
    rule: PassageDedupConfig,
    prev_max_rank: int,
) -> DataFrame:
    """Join each probe to earlier occurrences that pass the size filter on distinct shingle count.

    The first round has few occurrences per probe. Later rounds apply the size filter to the exact
    source span aligned with an unresolved span, and prefilter occurrences by the loosest limits for
    their token. Occurrences that satisfy no probe, such as those at the boundaries of a common
    passage, are therefore checked only once.
    """
    probes = chunks.select("piece", "doc_id", inline("probes"))
    coarse_filter = "source_id < doc_id AND leanest <= widest"
    if not prev_max_rank:
        return probes.join(occurrences, "token").filter(coarse_filter)
    size_filter = f"exists(limits, l -> coalesce(get(widths, int(l.lead)), {rule.span}) <= l.widest)"
    by_offset = probes.select("token", inline("limits")).groupBy("token", "lead")
    by_token = by_offset.agg(F.max("widest").alias("widest")).groupBy("token")
    max_limits = by_token.agg(collect_list(struct("lead", "widest")).alias("limits"))
    eligible = occurrences.join(max_limits, "token").filter(size_filter).drop("limits")
    return probes.join(eligible, "token").filter(f"{coarse_filter} AND {size_filter}")


def _find_earliest_matches(
    chunks: DataFrame,
    candidates: DataFrame,
    sources: DataFrame,
    rule: PassageDedupConfig,
    stage: Stage,
) -> DataFrame:
    """Return the earliest near-duplicate source in ``candidates`` for each span."""
    shift = (col("place") - col("position")).alias("shift")
    pairs = candidates.groupBy("piece", "region", shift).agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )
    low = col("low")
    high = col("high")
    begin = col("begin") - col("shift")
    end = begin + size("theirs") - rule.span
    length = high - low + rule.span
    clipped_pairs = (
        stage(pairs)
        .join(sources.drop("leanest", "widths").hint("merge"), "region")
        .withColumns({"low": greatest(low, begin), "high": least(high, end)})
        .filter(low <= high)
        .withColumn("theirs", F.slice("theirs", low - begin + 1, length))
    )
    query_columns = {
        "tokens": F.slice("tokens", low - col("first") + 1, length),
        "starts": F.filter("starts", lambda start: start.between(low, high)),
    }
    aligned = (
        stage(clipped_pairs)
        .join(chunks.drop("probes").hint("merge"), "piece")
        .withColumns(query_columns)
    )
    matches = map_batches(aligned, partial(compare_aligned, rule=rule), _MATCHES_SCHEMA)
    best = F.min(struct("source_id", -col("similarity"), "source_start", "similarity"))
    best_matches = matches.groupBy("piece", "doc_id", "start").agg(best.alias("best"))
    fields = "best.source_id", "best.source_start", "best.similarity"
    return stage(best_matches.select("piece", "doc_id", "start", *fields))


def _get_pending_probes(prev_max_rank: int) -> Column:
    """Return probes with unchecked occurrences, keeping only the limits for unresolved spans."""

    def prune_limits(probe: Column) -> Column:
        def is_unresolved(limit: Column) -> Column:
            return array_contains("starts", probe["position"] - limit["lead"])

        return probe.withField("limits", F.filter(probe["limits"], is_unresolved))

    pending = F.filter("probes", lambda probe: probe["n_holders"] > prev_max_rank)
    return F.filter(
        transform(pending, prune_limits), lambda probe: size(probe["limits"]) > 0
    )


def find_remaining_passages(
    texts: DataFrame,
    intervals: DataFrame,
    confirmed: DataFrame,
    rule: PassageDedupConfig,
    stage: Stage,
) -> Iterator[DataFrame]:
    """Yield DataFrames of duplicate spans missing from ``confirmed``, with the same columns.

    ``intervals`` holds the ``shared_*`` and ``borrowed_*`` intervals of each document that has any.
    """
    key = xxhash64("doc_id")
    candidate_texts, _ = BloomFilter.of_all(intervals, key, stage).split(texts, key)
    candidate_texts = candidate_texts.join(
        intervals.drop("sources", "shifts", "firsts", "lasts"), "doc_id"
    )
    regions = stage(
        map_batches(candidate_texts, partial(cut_regions, rule=rule), _REGIONS_SCHEMA)
    )
    chunks = stage(_get_unresolved_chunks(regions, confirmed, rule))
    if chunks.isEmpty():
        return
    sources = stage(_deduplicate_sources(regions))
    query_tokens = chunks.select(
        "piece", "doc_id", posexplode("tokens").alias("index", "token")
    )
    occurrences = _find_token_occurrences(sources, query_tokens, rule, stage)
    token_stats = occurrences.groupBy("token").agg(
        count("*").alias("n_holders"),
        F.min("source_id").alias("earliest"),
        F.min("leanest").alias("least"),
    )
    token_stats = stage(token_stats)
    seen_tokens = stage(
        query_tokens.join(token_stats, "token").filter("earliest < doc_id")
    ).groupBy("piece")
    seen_tokens = seen_tokens.agg(
        collect_list(struct("index", "n_holders", "least")).alias("known")
    )
    chunks_with_stats = chunks.join(seen_tokens.hint("merge"), "piece")
    chunks = stage(
        map_batches(
            chunks_with_stats, partial(choose_probes, rule=rule), _PROBED_SCHEMA
        )
    )

    # The earliest source gets rank 1; the rest hash to a rank from 2 to the occurrence count.
    hashed_rank = (
        pmod(xxhash64("source_id"), greatest(col("n_holders") - 1, lit(1))) + 2
    )
    rank = when(col("source_id") == col("earliest"), 1).otherwise(hashed_rank)
    probe_stats = token_stats.join(
        chunks.select(inline("probes")).select("token").distinct(), "token"
    )
    occurrences = stage(
        occurrences.join(probe_stats, "token").select(
            *occurrences.columns, rank.alias("ticket")
        )
    )
    prev_max_rank, max_rank = 0, 2
    while not chunks.isEmpty():
        batch = occurrences.filter(col("ticket").between(prev_max_rank + 1, max_rank))
        matches = _find_earliest_matches(
            chunks, _meetings(chunks, batch, rule, prev_max_rank), sources, rule, stage
        )
        yield matches.drop("piece").withColumn("end", col("start") + rule.min_words)
        resolved = matches.groupBy("piece").agg(collect_list("start").alias("settled"))
        chunks = _drop_resolved_spans(chunks, resolved, "piece")
        chunks = chunks.withColumn("probes", _get_pending_probes(max_rank))
        chunks = stage(chunks.filter("size(probes) > 0"))
        prev_max_rank = max_rank
        max_rank = max_rank * ROUND_GROWTH_FACTOR
