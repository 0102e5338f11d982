"""Helpers for running NumPy code over a text column as an Arrow UDF and adding the results as columns."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradewatch.llm.arrays import iter_balanced_slices
from gradewatch.schema import make_unique_column_name

# Tasks process this much text at a time, or one longer document. Intermediate arrays use about 20x as much memory.
CHUNK_BYTES = 2 << 20


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each up to about ``chunk_bytes`` in size."""
    return iter_balanced_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, chunk_bytes
    )


def make_text_udf(
    compute: Callable[..., Sequence[np.ndarray | pa.Array | list]],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct with the schema ``schema_ddl``.

    ``compute`` takes a chunk of texts and the same rows of any additional columns, and returns one array per field.
    """
    result_type = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(result_type)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(
                list(compute(*(column[chunk] for column in columns))), schema=schema
            ).to_struct_array()
            for chunk in iter_text_chunks(columns[0], chunk_bytes)
        ]
        return pa.chunked_array(results, pa.struct(schema)).combine_chunks()

    # The UDF is deterministic; marking it nondeterministic stops the optimizer from re-evaluating it for a filter.
    return F.arrow_udf(apply_in_chunks, result_type).asNondeterministic()


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once and add its fields as columns, replacing columns of the same names."""
    temp_col = make_unique_column_name("fields", df)
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
