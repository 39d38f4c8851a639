"""Batch inference with ONNX models."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from riskloom.fields import PROBABILITY
from riskloom.functions.names import double_array
from riskloom.kernels.trees import to_feature_matrix
from riskloom.sources.workspace import read_small_file


def score_with_onnx(df: DataFrame, model_path: str, fields: Sequence[str]) -> DataFrame:
    """Add the class 1 ``probability`` from an ONNX model. Requires ``onnxruntime`` on executors.

    The model must accept a single float32 matrix of ``fields``. Its second output must contain the
    class probabilities, either as a matrix or as one map per row.
    """
    spark = df.sparkSession
    model_bc = spark.sparkContext.broadcast(read_small_file(spark, model_path))
    n_features = len(fields)

    @arrow_udf("double")
    def onnx_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            model_bc.value, options, ["CPUExecutionProvider"]
        )
        model_input = session.get_inputs()[0]
        output_name = session.get_outputs()[1].name
        fixed_batch_size = (
            model_input.shape[0] if isinstance(model_input.shape[0], int) else None
        )
        for batch in batches:
            matrix = to_feature_matrix(batch, n_features).T.astype(np.float32)
            chunk_size = fixed_batch_size or max(len(matrix), 1)
            scores = [np.empty(0)]
            for start in range(0, len(matrix), chunk_size):
                chunk = np.resize(
                    matrix[start : start + chunk_size], (chunk_size, n_features)
                )
                (class_probs,) = session.run([output_name], {model_input.name: chunk})
                is_zipmap = isinstance(class_probs, list)
                scores.append(
                    [row[1] for row in class_probs] if is_zipmap else class_probs[:, 1]
                )
            yield pa.array(np.concatenate(scores)[: len(matrix)])

    return df.withColumn(PROBABILITY, onnx_probability(double_array(fields)))
