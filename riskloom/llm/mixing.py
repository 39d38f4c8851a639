"""Mix sources to target weights with capped water-filling, using only built-in Spark functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    octet_length,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from riskloom.frames import MAX_BROADCAST_BYTES, get_parallelism
from riskloom.llm.documents import (
    WORD_PATTERN,
    document_id,
    join_salted,
    text_or_empty,
    row_struct,
)
from riskloom.llm.staging import store

_SAMPLE_KEY_BITS = 62
_PLAN_ROW_BYTES = 96


@dataclass(frozen=True)
class MixConfig:
    """``budget`` is a multiple of the corpus word count; ``max_epochs`` caps passes per source."""

    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("key")


def _sample_key(seed: int) -> Column:
    """Return a seeded hash that defines the random sampling order of documents."""
    hashed = xxhash64(lit(seed), "doc_id", "text")
    return shiftrightunsigned(hashed, 64 - _SAMPLE_KEY_BITS).alias("draw")


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1.0, 2.0, 3.0)
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    order = col("source").asc_nulls_last()
    sources = (
        docs.select(col("source").cast("string")).distinct().repartitionByRange(order)
    )
    partitioned = store(sources.withColumn("slice", spark_partition_id()))
    offset = F.sum("count").over(Window.orderBy("slice")) - col("count")
    partition_offsets = (
        partitioned.groupBy("slice").count().withColumn("before", offset)
    )
    position = (
        col("before")
        + row_number().over(Window.partitionBy("slice").orderBy(order))
        - 1
    )
    weight = lit(list(cycle))[(position % len(cycle)).cast("int")]
    return partitioned.join(partition_offsets, "slice").select(
        "source", weight.alias("weight")
    )


def water_fill(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count for each source, based on its ``source_size`` and ``weight``.

    Each target is the source's weight times a shared level, clamped to the source's cap. Excess
    budget from clamped sources is redistributed by raising the level until no more sources reach
    their cap. If every source is clamped, the mix stays under budget.
    """
    cap = col("source_size") * float(config.max_epochs)
    weight = col("weight")
    level, n_clamped = 0.0, None
    while True:
        is_clamped = cap <= weight * level
        stats = sources.agg(
            count_if(is_clamped).alias("n_clamped"),
            F.sum(when(~is_clamped, weight)).alias("free_weight"),
            F.sum(when(is_clamped, cap).otherwise(0)).alias("clamped_words"),
            F.sum("source_size").alias("words"),
        ).first()
        if stats.n_clamped == n_clamped or not stats.free_weight:
            return sources.withColumn("target", least(cap, weight * level))
        n_clamped = stats.n_clamped
        level = max(
            level,
            (config.budget * stats.words - stats.clamped_words) / stats.free_weight,
        )


def _find_sample_cutoffs(doc_sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find the sample key cutoff per source that selects closest to ``remainder`` words.

    Word counts are pre-aggregated into key range buckets, so only one bucket per source is sorted.
    """
    bucket_bits = max(8, get_parallelism(doc_sizes).bit_length())
    bucketed = doc_sizes.withColumn(
        "range", shiftright("draw", _SAMPLE_KEY_BITS - bucket_bits)
    )
    size = col("size")
    remainder = col("remainder")
    offset = col("before")

    def sum_preceding_words(order_col: str) -> Column:
        return F.sum(size).over(Window.partitionBy("key").orderBy(order_col)) - size

    bucket_totals = bucketed.groupBy("key", "range").agg(F.sum(size).alias("size"))
    cutoff_buckets = (
        bucket_totals.withColumn("before", sum_preceding_words("range"))
        .join(remainders, "key")
        .filter((offset < remainder) & (remainder <= offset + size))
        .drop("size")
    )
    candidates = (
        bucketed.join(store(cutoff_buckets), ["key", "range"])
        .groupBy("key", offset, remainder, "draw")
        .agg(F.sum(size).alias("size"))
        .withColumn(
            "fits", offset + sum_preceding_words("draw") + size / 2 <= remainder
        )
    )
    cutoff = coalesce(F.max(when(col("fits"), col("draw"))), F.min("draw") - 1)
    return candidates.groupBy("key").agg(cutoff.alias("last_draw"))


def _build_sampling_plan(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Return document sizes and a per-source plan: target, full epochs and partial-epoch cutoff."""
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    doc_sizes = store(
        docs.select(document_id(), _source_key(), size, _sample_key(config.seed))
    )
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    source_weights = weights.groupBy(_source_key()).agg(F.max(weight).alias("weight"))
    source_sizes = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    targets = water_fill(
        store(source_sizes.join(source_weights, "key", "left").fillna(0, "weight")),
        config,
    )

    epochs = zeroifnull(floor(try_divide("target", "source_size")))
    remainder = (col("target") - epochs * col("source_size")).alias("remainder")
    cutoffs = _find_sample_cutoffs(doc_sizes, targets.select("key", remainder))
    return doc_sizes, store(
        targets.withColumn("epochs", epochs).join(cutoffs, "key", "left")
    )


def _with_copy_counts(df: DataFrame, plan: DataFrame) -> DataFrame:
    row_bytes = zeroifnull(octet_length("key.source")) + _PLAN_ROW_BYTES
    if plan.agg(zeroifnull(F.sum(row_bytes))).first()[0] <= MAX_BROADCAST_BYTES:
        joined = df.join(broadcast(plan), "key")
    else:
        joined = join_salted(df, plan, "key", spread="draw")
    extra_copy = when(col("draw") <= col("last_draw"), 1).otherwise(0)
    return joined.withColumn("copies", col("epochs") + extra_copy)


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the sampling plan for each input row: ``doc_id``, ``size`` in words, the source's
    ``source_size`` and ``target``, the sampled word count ``taken``, ``source`` and ``copies``.

    ``weights`` has ``source`` and ``weight`` columns; sources without a positive weight are not
    sampled. Each document is included once per full epoch of its source. The remainder of the
    target is sampled in seeded random order, to within half a document.

    Null and empty texts have size 0, and long texts are not truncated. A null source is treated as
    a regular source, and null ids are preserved. Duplicate rows are each counted and get the same
    number of copies. Empty input returns an empty result. Other columns are ignored, regardless of
    name.
    """
    doc_plan = _with_copy_counts(*_build_sampling_plan(docs, weights, config))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return doc_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "key.source", "copies"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Resample documents according to :func:`plan_mix`, giving each copy a zero-based ``epoch``.

    All columns are preserved, but an existing ``epoch`` column is overwritten.
    """
    _, plan = _build_sampling_plan(docs, weights, config)
    doc_plan = _with_copy_counts(
        docs.select(row_struct(docs), _source_key(), _sample_key(config.seed)), plan
    )
    epochs = explode(sequence(lit(0), col("copies") - 1)).alias("epoch")
    exploded = doc_plan.filter("copies > 0").select("row", epochs)
    row_with_epoch = col("row").withField("epoch", col("epoch"))
    return exploded.select(row_with_epoch.alias("row")).select("row.*")
