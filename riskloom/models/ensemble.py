"""Additive tree ensemble: scoring, exact Shapley attributions and table serialization."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, posexplode

from riskloom.fields import PROBABILITY
from riskloom.frames import collect_bounded, local_frame
from riskloom.functions.names import double_array
from riskloom.functions.numeric import sigmoid
from riskloom.kernels.batches import iter_coalesced_matrices
from riskloom.kernels.shapley import (
    attributions,
    get_leaf_values_and_widths,
    count_patterns,
    pattern_shapley_values,
)
from riskloom.kernels.trees import LEAF, Node, to_feature_matrix, leaf_sums
from riskloom.models.base import Model
from riskloom.sources.tables import read_table, overwrite_table

TREE_TABLE = "model_trees"
TREE_SCHEMA = (
    "tree_id bigint, nodes array<struct<field string, threshold double, missing_left boolean, "
    "left_child int, right_child int, leaf_value double, gain double>>"
)

# Size limits on the data shipped to every task.
MAX_NODES = 2_000_000
MAX_PATH_FIELDS = 10
MAX_PATTERNS = 1 << 24


@dataclass(frozen=True)
class TreeEnsemble(Model):
    """Trees whose leaf values sum to a row's *margin*, the log-odds of default."""

    fields: tuple[str, ...]
    trees: Sequence[Sequence[Node]]

    @classmethod
    def from_table(cls, trees_df: DataFrame, fields: Sequence[str]) -> Self:
        """Build an ensemble from one ``TREE_SCHEMA`` row per tree. ``gain`` is optional."""
        nodes_df = trees_df.select("tree_id", posexplode("nodes")).select(
            "tree_id", "pos", "col.*"
        )
        field_indices = {name: i for i, name in enumerate(fields)}
        trees = defaultdict(list)
        for row in sorted(
            collect_bounded(nodes_df, MAX_NODES, "tree nodes"), key=lambda row: row[:2]
        ):
            if row.field is None:
                node = Node(value=row.leaf_value)
            elif row.field in field_indices:
                split = field_indices[row.field], row.threshold, bool(row.missing_left)
                node = Node(
                    *split,
                    row.left_child,
                    row.right_child,
                    gain=getattr(row, "gain", 0.0),
                )
            else:
                raise ValueError(
                    f"tree {row.tree_id} tests {row.field!r}, which is no model field"
                )
            trees[row.tree_id].append(node)
        return cls(tuple(fields), list(trees.values()) or [[Node()]])

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the ensemble to one row per tree; the inverse of :meth:`from_table`."""

        def serialize_node(node: Node) -> tuple:
            if node.field == LEAF:
                return None, None, None, None, None, node.value, None
            return self.fields[node.field], *node[1:5], None, node.gain

        rows = [
            (tree_id, list(map(serialize_node, tree)))
            for tree_id, tree in enumerate(self.trees)
        ]
        return local_frame(spark, rows, TREE_SCHEMA)

    def _plain_trees(self) -> list[list[tuple]]:
        return [list(map(tuple, tree)) for tree in self.trees]

    def margin(self, features: Column) -> Column:
        """Compute the margin from an array of doubles in ``fields`` order."""
        trees = self._plain_trees()
        n_features = len(self.fields)

        @arrow_udf("double")
        def tree_margin(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for matrix in iter_coalesced_matrices(batches, n_features):
                yield pa.array(leaf_sums(trees, matrix))

        return tree_margin(features)

    def score(self, df: DataFrame, output_col: str = PROBABILITY) -> DataFrame:
        return df.withColumn(
            output_col, sigmoid(self.margin(double_array(self.fields)))
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total split gain."""
        gains = np.zeros(len(self.fields))
        for tree in self.trees:
            for node in tree:
                if node.field != LEAF:
                    gains[node.field] += node.gain
        return dict(zip(self.fields, (gains / (gains.sum() or 1)).tolist()))

    def explain(self, df: DataFrame, background_df: DataFrame) -> DataFrame:
        """Add Shapley values using one background aggregation and one map over ``df`` (no join)."""
        trees = self._plain_trees()
        n_features = len(self.fields)
        leaf_values, depths = get_leaf_values_and_widths(trees, n_features)
        if depths.max() > MAX_PATH_FIELDS or (1 << depths).sum() > MAX_PATTERNS:
            raise ValueError(
                "the trees are too deep or too many for exact attributions"
            )

        pattern_counts = self._count_patterns(background_df, int((1 << depths).sum()))
        n_background = pattern_counts[: 1 << depths[0]].sum()
        pattern_freqs = pattern_counts / max(n_background, 1)
        leaf_probabilities = pattern_freqs[(1 << depths).cumsum() - (1 << depths)]
        shapley_tables = [
            pattern_shapley_values(depth) for depth in range(depths.max() + 1)
        ]

        @arrow_udf("array<double>")
        def shapley_values(vectors: pa.Array) -> pa.Array:
            contributions = attributions(
                trees,
                to_feature_matrix(vectors, n_features),
                pattern_freqs,
                shapley_tables,
            )
            offsets = np.arange(len(vectors) + 1, dtype=np.int32) * n_features
            return pa.ListArray.from_arrays(offsets, contributions.T.ravel())

        return (df if n_background else df.limit(0)).withColumns(
            {
                "attributions": shapley_values(double_array(self.fields)),
                "base_margin": lit(float(leaf_values @ leaf_probabilities)),
            }
        )

    def _count_patterns(self, background_df: DataFrame, n_patterns: int) -> np.ndarray:
        trees = self._plain_trees()
        n_features = len(self.fields)

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_counts = np.zeros(n_patterns, np.int64)
            for batch in batches:
                partition_counts += count_patterns(
                    trees, to_feature_matrix(batch[0], n_features)
                )
            patterns = np.flatnonzero(partition_counts)
            yield pa.record_batch(
                {"pattern": patterns, "n": partition_counts[patterns]}
            )

        totals = (
            background_df.select(double_array(self.fields).alias("vector"))
            .mapInArrow(count_partition, "pattern bigint, n bigint")
            .groupBy("pattern")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts = np.zeros(n_patterns)
        counts[totals["pattern"].to_numpy()] = totals["n"].to_numpy()
        return counts

    def save(self, spark: SparkSession, directory: str) -> dict:
        overwrite_table(self.to_table(spark).coalesce(1), directory, TREE_TABLE)
        return {}

    @classmethod
    def load(
        cls, spark: SparkSession, directory: str, fields: tuple[str, ...], state: dict
    ) -> Self:
        return cls.from_table(read_table(spark, directory, TREE_TABLE), fields)
