"""Repair the roles in chat transcripts at minimum cost and render them as training text.

The repair is a shortest path through the state machine of valid turns. A conversation too long for
one row is split into parts. Each part is reduced to a matrix of minimum costs between states, the
matrices are tree-reduced with the min-plus product, and the optimal path's states at the part
boundaries are propagated back down. The repair is therefore optimal for the whole conversation,
although no task ever holds more than one part of it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    struct,
    trim,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.bloom import BloomFilter
from riskloom.llm.documents import text_or_empty
from riskloom.llm.kernels.roles import (
    END,
    START,
    RepairCosts,
    ConversationRepairer,
    Template,
    min_plus_product,
    find_min_cost_path,
)
from riskloom.llm.staging import store
from riskloom.operators.joins import null_safe_join
from riskloom.operators.ordering import with_row_number

RENDERED_SCHEMA = (
    "conv_id bigint, part bigint, text string, roles array<string>, "
    "assistant_spans array<struct<start: bigint, end: bigint>>, "
    "n_turns bigint, n_merged bigint, n_inserted bigint, n_relabelled bigint, repair_cost double"
)
_PART_KEYS = ["conv_id", "part"]
_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]
_MATRIX_TYPE = "array<array<double>>"
_BATCH_ROWS = 256


def _collect_turns(turns: DataFrame) -> DataFrame:
    """Collect each part's distinct turns into one row of ordered ``roles`` and ``texts`` arrays."""
    sorted_turns = sort_array(collect_set(struct(*_TURN_SORT_COLUMNS))).alias("turns")
    array_cols = col("turns.role").alias("roles"), col("turns.text").alias("texts")
    return turns.groupBy(_PART_KEYS).agg(sorted_turns).select(*_PART_KEYS, *array_cols)


def _find_boundary_states(parts: DataFrame, fan_in: int) -> DataFrame:
    """Find each part's optimal ``first`` and ``last`` state from the ``costs`` matrices."""

    @arrow_udf(_MATRIX_TYPE)
    def combine_costs(steps: pa.Array) -> pa.Array:
        return pa.array(
            [
                min_plus_product(np.array(matrices)).tolist()
                for matrices in steps.to_pylist()
            ]
        )

    @arrow_udf("array<int>")
    def find_paths(
        steps: pa.Array, first_states: pa.Array, last_states: pa.Array
    ) -> pa.Array:
        rows = zip(steps.to_pylist(), first_states.to_pylist(), last_states.to_pylist())
        paths = [
            find_min_cost_path(np.array(matrices), first, last)
            for matrices, first, last in rows
        ]
        return pa.array(paths, pa.list_(pa.int32()))

    ordered_costs = sort_array(collect_list(struct("part", "costs")))["costs"].alias(
        "steps"
    )
    groups = parts.groupBy("conv_id", expr(f"part DIV {fan_in}").alias("group")).agg(
        ordered_costs
    )
    groups = store(groups.withColumnRenamed("group", "part"))
    if groups.where("part > 0").isEmpty():
        groups = groups.withColumns({"first": lit(START), "last": lit(END)})
    else:
        boundary_states = _find_boundary_states(
            groups.select(*_PART_KEYS, combine_costs("steps").alias("costs")), fan_in
        )
        groups = null_safe_join(groups, boundary_states, _PART_KEYS)
    group_paths = groups.select(
        *_PART_KEYS, find_paths("steps", "first", "last").alias("path")
    )
    step = explode(sequence(lit(0), size("path") - 2))
    return group_paths.withColumn("step", step).selectExpr(
        "conv_id",
        f"part * {fan_in} + step AS part",
        "path[step] AS first",
        "path[step + 1] AS last",
    )


def _split_into_parts(
    turns: DataFrame, repairer: ConversationRepairer, part_turns: int
) -> DataFrame:
    @arrow_udf(_MATRIX_TYPE)
    def compute_min_costs(part_roles: pa.Array) -> pa.Array:
        return pa.array(
            [
                min_plus_product(repairer.steps(roles)).tolist()
                for roles in part_roles.to_pylist()
            ]
        )

    numbered = with_row_number(turns.distinct(), ["conv_id"], _TURN_SORT_COLUMNS)
    parts = store(
        _collect_turns(
            numbered.withColumn("part", expr(f"(position - 1) DIV {part_turns}"))
        )
    )
    costs = parts.select(*_PART_KEYS, compute_min_costs("roles").alias("costs"))
    return null_safe_join(parts, _find_boundary_states(costs, part_turns), _PART_KEYS)


def format_conversations(
    turns: DataFrame,
    template: Template = Template(),
    costs: RepairCosts = RepairCosts(),
    part_turns: int = 512,
) -> DataFrame:
    """Repair and render conversations, returning rows with ``RENDERED_SCHEMA``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A conversation of up to
    ``part_turns`` turns produces one row, with ``part`` 0. A longer one produces several rows whose
    texts concatenate to the full transcript. ``roles`` lists the messages that begin in the row,
    and ``assistant_spans`` holds the code point ranges of its text to train on. No turn is dropped,
    and no text is truncated or escaped.

    Roles are trimmed and lower-cased; a null or unknown role is always relabelled. Null text is
    treated as empty. Turns with a null number sort last, and ties are broken by role and text.
    Duplicate rows count once. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input returns an empty result.
    """
    if part_turns < 2:
        raise ValueError("part_turns must be at least 2")
    repairer = ConversationRepairer(costs, template)
    schema = to_arrow_schema(StructType.fromDDL(RENDERED_SCHEMA))
    turns = turns.select(
        col("conv_id").cast("bigint"),
        col("turn").isNull().alias("unnumbered"),
        col("turn").cast("bigint"),
        lower(trim(text_or_empty("role"))).alias("role"),
        text_or_empty(),
    )
    long_conv_ids = store(
        turns.groupBy("conv_id").count().where(col("count") > part_turns)
    )
    key = xxhash64("conv_id")
    boundary_cols = {"first": lit(START), "last": lit(END)}
    long_candidates, short_conv_turns = BloomFilter.of_all(long_conv_ids, key).split(
        turns, key
    )
    parts = _collect_turns(
        short_conv_turns.withColumn("part", lit(0).cast("bigint"))
    ).withColumns(boundary_cols)
    if not long_conv_ids.isEmpty():
        parts = parts.unionByName(
            _split_into_parts(long_candidates, repairer, part_turns)
        )

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                rows = [
                    row
                    | repairer.render(
                        row["roles"], row["texts"], row["first"], row["last"]
                    )
                    for row in batch.slice(start, _BATCH_ROWS).to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return parts.mapInArrow(render_batches, RENDERED_SCHEMA)
