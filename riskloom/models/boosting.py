"""Gradient-boosted trees implemented as a sequence of Spark aggregations.

MLlib's booster has no leaf limit, L1 or L2 regularization or missing value support, and it scans
the data once per tree level and per model. Ranking, tuning and cross-validation need up to 24
models, so all models trained in one call share their scans:

* Each model's rows are binned once, to one byte per value, and written as blocks to shared storage.
* A *pass* grows every model's current tree by one level. It aggregates the cached blocks into
  gradient histograms by leaf, feature and bin, whose size is independent of the row count. Only
  the smaller of two sibling leaves by weight is aggregated.
* If each fit has only one block, there is nothing to merge and all passes run in a single job.

A pass is a pure function of the stored blocks and the trees built so far. Executor loss therefore
only causes a task retry, and the model is independent of file layout and cluster size.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import count, starmap
from operator import add, or_

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.fields import TARGET
from riskloom.frames import broadcast_if_small
from riskloom.functions.names import double_array
from riskloom.kernels.blocks import (
    BLOCK_SCHEMA,
    FRAGMENT_SCHEMA,
    add_trees,
    as_batch,
    cut_pieces,
    from_chunks,
    from_row,
    in_chunks,
    pack,
    sum_blocks,
    unpack_blocks,
)
from riskloom.kernels.edges import (
    MERGED_VALUE_COUNTS_SCHEMA,
    VALUE_COUNTS_SCHEMA,
    choose_edges,
    merge_tallies,
    tally,
)
from riskloom.kernels.growth import FitProgress, advance_fits, finish_single_blocks
from riskloom.kernels.repeats import repeated
from riskloom.kernels.trees import to_feature_matrix
from riskloom.models.base import ClassCounts, FitSpec
from riskloom.models.ensemble import TreeEnsemble
from riskloom.models.tree_growth import Boosting, start_fit, to_model
from riskloom.operators.sampling import ticket, uniform
from riskloom.sources.workspace import materialize

# A shard with fewer rows would be smaller than the histograms it shuffles.
MIN_SHARD_ROWS = 4_096
MAX_SHARD_BYTES = 128 << 20

_BYTES_PER_ROW = 17
_BYTES_PER_BIN = 16
_SLICE_ROWS = 500_000
_SAMPLES_PER_SLICE = 16
_MAX_PARTIAL_BYTES = 64 << 20
_MERGE_FAN_IN = 64
_PASSES_PER_REFRESH = 24
_PASSES_PER_CHECKPOINT = 96


def _compute_slice_bounds(df: DataFrame, fields: Sequence[str]) -> np.ndarray:
    """Compute bounds that range-partition each feature into bounded slices for parallel work."""
    if df.count() <= _SLICE_ROWS:
        return np.zeros((len(fields), 0))
    sample_df = df.sample(_SAMPLES_PER_SLICE / _SLICE_ROWS, seed=0).select(
        double_array(fields)
    )
    values = to_feature_matrix(sample_df.toArrow()[0].combine_chunks(), len(fields))
    return np.sort(values)[:, _SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]


def compute_bin_edges(
    df: DataFrame, fields: Sequence[str], bin_specs: Sequence[tuple[Column, int]]
) -> list[dict[str, np.ndarray]]:
    """Compute every feature's upper bin edges for each ``(subset, n_bins)`` pair.

    Bins are equal-frequency within the subset, and the last bin has no upper bound. Values are
    counted map-side, and the counts are then merged by feature and value slice.
    """
    subset_flags = [
        subset.eqNullSafe(True).alias(f"in{i}")
        for i, (subset, _) in enumerate(bin_specs)
    ]
    count_values = partial(tally, bounds=_compute_slice_bounds(df, fields))
    flagged_df = df.select(double_array(fields).alias("vector"), *subset_flags)
    value_counts_df = flagged_df.mapInArrow(count_values, VALUE_COUNTS_SCHEMA)
    by_slice = value_counts_df.groupBy("field", "slice")
    merged_df = materialize(
        by_slice.applyInArrow(merge_tallies, MERGED_VALUE_COUNTS_SCHEMA)
    )
    slice_stats = collect_list(struct("slice", "n_rows", "n_kinds")).alias("slices")
    joined_df = merged_df.join(
        broadcast_if_small(merged_df.groupBy("field").agg(slice_stats)), "field"
    )
    select_edges = partial(choose_edges, n_bins=[n_bins for _, n_bins in bin_specs])
    edges_df = joined_df.mapInArrow(
        select_edges, "binning bigint, field bigint, value double"
    )
    edges = defaultdict(list)
    for spec_idx, field_idx, value in zip(*edges_df.toArrow().to_pydict().values()):
        edges[spec_idx, fields[field_idx]].append(value)
    return [
        {name: np.sort(edges[i, name]) for name in fields}
        for i in range(len(bin_specs))
    ]


def _compute_edges_by_fit(
    df: DataFrame, fields: Sequence[str], fits: Sequence[FitSpec]
) -> list[list]:
    """Return each fit's bin edges in feature order, computed once per subset and bin count."""
    keys = [(str(fit.subset), fit.learner.max_bins) for fit in fits]
    bin_specs = {
        key: (fit.subset, fit.learner.max_bins - 1) for key, fit in zip(keys, fits)
    }
    edges = dict(
        zip(bin_specs, compute_bin_edges(df, fields, list(bin_specs.values())))
    )
    return [[edges[key][field] for field in fit.fields] for key, fit in zip(keys, fits)]


def _map_in_arrow(df: DataFrame, transform: Callable, schema: pa.Schema) -> DataFrame:
    return df.mapInArrow(transform, from_arrow_schema(schema))


def _signed_weight(fit: FitSpec, counts: ClassCounts) -> Column:
    """Return a fit's row weights: 0 outside its subset, negative if held out for early stopping."""
    params: Boosting = fit.learner
    weight = counts.weight_column(params.positive_weight)
    if params.patience is not None:
        is_held_out = uniform("early stopping", params.seed) < params.held_out_share
        weight = when(is_held_out, -weight).otherwise(weight)
    return when(fit.subset, weight).otherwise(0.0)


def _count_shards(
    fits: Sequence[FitSpec], counts: Sequence[ClassCounts], n_cores: int
) -> int:
    """Choose a shard count so that each shard fits in memory and the fits together use every core.

    A pass waits for its last task, so when the data is too large for one task the count is rounded
    up to a multiple of the core count.
    """
    row_counts = [fit_counts.negative + fit_counts.positive for fit_counts in counts]
    n_bytes = sum(
        n_rows * (len(fit.fields) + _BYTES_PER_ROW)
        for n_rows, fit in zip(row_counts, fits)
    )
    if n_bytes > MAX_SHARD_BYTES:
        return math.ceil(n_bytes / MAX_SHARD_BYTES / n_cores) * n_cores
    return max(
        min(max(row_counts) // MIN_SHARD_ROWS, math.ceil(n_cores / len(fits))), 1
    )


def _merge_partial_sums(partial_sums: RDD, n_groups: int, n_partitions: int) -> RDD:
    """Reduce the partial sums to at most ``n_groups`` per key in one shuffle."""
    salted_sums = partial_sums.mapPartitionsWithIndex(
        lambda partition_id, pairs: (
            ((key, partition_id % n_groups), value) for key, value in pairs
        )
    )
    return salted_sums.reduceByKey(add, n_partitions).map(
        lambda pair: (pair[0][0], pair[1])
    )


def _run_pass(blocks: RDD, n_partials: int, requests: dict) -> dict:
    """Scan the blocks once and return the sums for every requested fit and leaf.

    A leaf has up to ``n_partials`` partial histograms. If they are too many or too large to
    collect, they are tree-reduced first. Training runs thousands of passes, so an RDD is used to
    avoid query planning overhead.
    """
    n_leaves = sum(len(request["leaves"]) for request in requests.values())
    n_bins = sum(
        len(request["leaves"]) * request["widths"].sum()
        for request in requests.values()
    )
    max_partials = min(
        max(_MAX_PARTIAL_BYTES // (n_bins * _BYTES_PER_BIN), 1), _MERGE_FAN_IN
    )
    aggregate = repeated(sum_blocks)
    deserialize = repeated(from_chunks)
    sums = blocks.mapPartitions(
        lambda partition: aggregate(deserialize(partition), requests=requests).items()
    )
    while n_partials > max_partials:
        n_partials = math.ceil(n_partials / _MERGE_FAN_IN)
        sums = _merge_partial_sums(
            sums, n_partials, min(n_partials * n_leaves, blocks.getNumPartitions())
        )
    return sums.reduceByKeyLocally(add)


def _get_new_trees(
    fits: Sequence[FitProgress], applied_tree_counts: Sequence[int]
) -> dict[int, list]:
    return {
        i: fit.finished[applied_tree_counts[i] :]
        for i, fit in enumerate(fits)
        if not fit.is_done
    }


def _update_cached_margins(
    blocks: RDD, trees: dict[int, list], checkpoint: bool
) -> RDD:
    """Add ``trees`` to the block margins and re-cache, so later passes need not reapply them.

    Checkpointing copies the cached bytes unchanged to shared storage and truncates the lineage.
    """
    deserialize, apply_trees, serialize = map(
        repeated, (from_chunks, add_trees, in_chunks)
    )
    updated_blocks = blocks.mapPartitions(
        lambda partition: serialize(apply_trees(deserialize(partition), trees))
    )
    if checkpoint:
        # Unlike a mapped RDD, a union releases its parents, so older checkpoints can be cleaned up.
        updated_blocks = blocks.context.union([updated_blocks])
        updated_blocks.checkpoint()
    updated_blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER).count()
    blocks.unpersist()
    return updated_blocks


def _grow_trees(
    blocks_df: DataFrame, n_partials: int, fits: Sequence[FitProgress]
) -> DataFrame:
    """Run passes until all fits finish, or until the first checkpoint after any fit finishes.

    Returns the blocks of the unfinished fits with the new trees added to their margins.
    """
    stored_tree_counts = cached_tree_counts = [len(fit.finished) for fit in fits]
    n_initially_active = sum(not fit.is_done for fit in fits)
    blocks = blocks_df.rdd.map(from_row).mapPartitions(in_chunks)
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        for n_passes in count():
            active_indices = [i for i, fit in enumerate(fits) if not fit.is_done]
            checkpoint = n_passes % _PASSES_PER_CHECKPOINT == 0
            if not active_indices or (
                checkpoint and len(active_indices) < n_initially_active
            ):
                break
            if n_passes and (checkpoint or n_passes % _PASSES_PER_REFRESH == 0):
                blocks = _update_cached_margins(
                    blocks, _get_new_trees(fits, cached_tree_counts), checkpoint
                )
                cached_tree_counts = [len(fit.finished) for fit in fits]
            requests = {
                i: fits[i].next_request(cached_tree_counts[i]) for i in active_indices
            }
            advance_fits(fits, requests, _run_pass(blocks, n_partials, requests))
    finally:
        blocks.unpersist()
    trees = _get_new_trees(fits, stored_tree_counts)
    return _map_in_arrow(
        blocks_df,
        lambda batches: starmap(as_batch, add_trees(unpack_blocks(batches), trees)),
        BLOCK_SCHEMA,
    )


def _train_until_done(
    blocks_df: DataFrame, n_partitions: int, fits: Sequence[FitProgress]
) -> None:
    """Run passes until every fit is done.

    The blocks of active fits are range-partitioned evenly in fit order. This keeps the number of
    partial histograms per leaf low and lets long-running fits use the cores freed by finished ones.
    """
    while True:
        updated_df = _grow_trees(blocks_df, _max_tasks_per_fit(blocks_df), fits)
        if all(fit.is_done for fit in fits):
            return
        repartitioned_df = materialize(updated_df).repartitionByRange(
            n_partitions, "fit", xxhash64("kinds", "bins")
        )
        blocks_df = materialize(repartitioned_df)


def _max_tasks_per_fit(blocks_df: DataFrame) -> int:
    return _max_rows_per_fit(blocks_df.select("fit", spark_partition_id()).distinct())


def _max_rows_per_fit(df: DataFrame) -> int:
    return df.groupBy("fit").count().agg(F.max("count")).first()[0]


def fit_boosted(
    df: DataFrame,
    fits: Sequence[FitSpec],
    counts: Sequence[ClassCounts],
    shards: int | None = None,
) -> list[TreeEnsemble]:
    """Train multiple boosted models together, in as many passes as the longest fit needs.

    Each model, including its bin edges, is fitted only on the rows in its own subset.
    """
    fields = list(dict.fromkeys(name for fit in fits for name in fit.fields))
    train_df = df.where(
        col(TARGET).isNotNull() & reduce(or_, [fit.subset for fit in fits])
    )
    edges = _compute_edges_by_fit(train_df, fields, fits)
    fit_states = list(map(start_fit, fits, counts, edges))
    examples_df = train_df.select(
        ticket("boosting", 0).alias("ticket"),
        col(TARGET).alias("label"),
        double_array(fields).alias("vector"),
        array(*map(_signed_weight, fits, counts)).alias("weights"),
    )
    layouts = [
        (list(map(fields.index, fit.fields)), fit_edges)
        for fit, fit_edges in zip(fits, edges)
    ]
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    shards = shards or _count_shards(fits, counts, n_cores)
    n_partitions = max(min(shards * len(fits), n_cores), shards)
    build_fragments = partial(
        cut_pieces, n_fields=len(fields), layouts=layouts, shards=shards
    )
    fragments_df = _map_in_arrow(examples_df, build_fragments, FRAGMENT_SCHEMA)
    partition_id = expr(
        f"int((bigint(fit) * {shards} + shard) * {n_partitions} DIV {shards * len(fits)})"
    )
    repartitioned_df = fragments_df.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions("fit", "shard")
    # Only fits that run longer than others are repartitioned, which requires one block per shard.
    training_lengths = {(fit.learner.rounds, fit.learner.max_depth) for fit in fits}
    group_cols = ["fit", "shard"] if len(training_lengths) > 1 else ["fit"]
    prior_margins = [state.prior_margin for state in fit_states]
    row_fractions = [fit.learner.row_fraction for fit in fits]
    pack_blocks = partial(
        pack, apart=group_cols, prior_margins=prior_margins, row_fractions=row_fractions
    )

    blocks_df = materialize(_map_in_arrow(repartitioned_df, pack_blocks, BLOCK_SCHEMA))
    if _max_rows_per_fit(blocks_df) == 1:
        train_single_blocks = partial(finish_single_blocks, fits=fit_states)
        result_rows = blocks_df.mapInArrow(
            train_single_blocks, "fit bigint, trees string"
        ).collect()
        trees = [json.loads(row.trees) for row in sorted(result_rows)]
    else:
        _train_until_done(blocks_df, n_partitions, fit_states)
        trees = [fit.kept_trees for fit in fit_states]
    return list(map(to_model, fits, trees, edges))
