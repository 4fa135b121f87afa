"""Adding the findings of Python code to a table of documents."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fleetlens.llm.batches import slice_batches
from fleetlens.llm.corpus import unpack_struct, temp_column_name


def annotate(
    docs: DataFrame,
    describe: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    slice_bytes: int,
    **inputs: Column
) -> DataFrame:
    """Add the columns that ``describe`` computes from slices of ``text`` and of any further ``inputs``.

    Only these inputs travel to Python. Each task has its own copy of ``describe`` and of what it refers to.
    """
    result_type = StructType.fromDDL(schema)
    arrow_schema = pa.schema(to_arrow_type(result_type))

    def describe_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in slice_batches(
            map(pa.RecordBatch.from_struct_array, batches), "text", slice_bytes
        ):
            yield pa.RecordBatch.from_pydict(
                describe(rows), arrow_schema
            ).to_struct_array()

    arguments = struct(
        *(value.alias(name) for name, value in {"text": col("text"), **inputs}.items())
    )
    packed = temp_column_name()
    described = arrow_udf(describe_texts, result_type)(arguments)
    # Behind a generator, the call is not repeated in each filter that uses one of its results.
    return unpack_struct(docs.withColumn(packed, explode(array(described))), packed)
