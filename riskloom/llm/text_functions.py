"""Apply Arrow functions to full texts with bounded memory usage."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from riskloom.llm.documents import text_or_empty
from riskloom.llm.kernels.memory import BatchTransform, releasing
from riskloom.llm.kernels.words import text_slices


def map_batches(df: DataFrame, transform: BatchTransform, schema: str) -> DataFrame:
    """Apply ``transform`` to each partition's Arrow batches and release unused worker memory."""
    return df.mapInArrow(releasing(transform), schema)


def map_texts(
    transform: Callable[[pa.Array], pa.Array], return_type: str, text_col: str = "text"
) -> Column:
    """Return a column that applies ``transform`` to ``text_col``, a few megabytes at a time."""

    @releasing
    def transform_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            transform(texts[text_slice])
            for texts in batches
            for text_slice in text_slices(texts)
        )

    @arrow_udf(return_type)
    def apply_step(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return transform_slices(batches)

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in filters on its result.
    return apply_step.asNondeterministic()(text_or_empty(text_col))
