"""Read and write fleet tables in external formats. CSV and databases lack nested types and store them as JSON."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, to_json
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from fleetlens.sources.json_files import read_json, write_json
from fleetlens.sources.schemas import TABLE_SCHEMAS
from fleetlens.sources.sheets import read_lossless_csv, write_lossless_csv


def get_table_schema(table: str, fields: Sequence[str] | None = None) -> StructType:
    """Return a table's schema, optionally projected to ``fields`` in the given order."""
    schema = DataType.fromDDL(TABLE_SCHEMAS[table])
    return schema if fields is None else StructType([schema[name] for name in fields])


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, (ArrayType, StructType))


def encode_nested_columns(df: DataFrame) -> DataFrame:
    """Serialize nested columns to JSON strings, preserving nulls."""
    return df.select(
        *(to_json(f.name).alias(f.name) if _is_nested(f) else f.name for f in df.schema)
    )


def decode_nested_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast a flat DataFrame to ``schema``, parsing nested columns from JSON strings."""
    typed_cols = (
        from_json(f.name, f.dataType) if _is_nested(f) else col(f.name).cast(f.dataType)
        for f in schema
    )
    return df.select(*typed_cols).toDF(*schema.names)


def write_table(df: DataFrame, path: str, file_format: str) -> None:
    """Write a DataFrame as ``csv``, ``json``, ``orc`` or ``parquet`` files."""
    if file_format == "csv":
        write_lossless_csv(encode_nested_columns(df), path)
    elif file_format == "json":
        write_json(df, path)
    else:
        df.write.save(path, format=file_format)


def read_table(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read a table written by ``write_table``."""
    if file_format == "csv":
        flat_ddl = ", ".join(
            f"`{f.name}` {'string' if _is_nested(f) else f.dataType.simpleString()}"
            for f in schema
        )
        return decode_nested_columns(read_lossless_csv(spark, path, flat_ddl), schema)
    if file_format == "json":
        return read_json(spark, path, schema)
    return spark.read.schema(schema).load(path, format=file_format)


def read_database_table(
    spark: SparkSession, url: str, table: str, num_partitions: int = 8
) -> DataFrame:
    """Read a table over JDBC, range-partitioned on its first bigint column with one connection per partition."""
    schema = get_table_schema(table)
    partition_col = next(
        field.name for field in schema if field.dataType.simpleString() == "bigint"
    )
    bounds_query = f"(SELECT min({partition_col}) AS lowest, max({partition_col}) AS highest FROM {table}) AS bounds"
    lower_bound, upper_bound = spark.read.jdbc(url, bounds_query).first()
    df = spark.read.jdbc(
        url, table, partition_col, lower_bound or 0, upper_bound or 0, num_partitions
    )
    return decode_nested_columns(df, schema)
