"""CSV I/O for the asset roster, which must round-trip, and for the checksummed capacity report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, posexplode, regexp_replace
from pyspark.sql.types import StructType

from fleetlens.sources import files
from fleetlens.sources.json_files import TIMESTAMP_OPTIONS

# RFC 4180 quoting, preserving line breaks and leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **TIMESTAMP_OPTIONS,
}
_NULL_MARKER = r"\N"
_RECORD_TERMINATOR = "\r\n"
_CHECKSUM_LABEL = "Checksum"


def write_sheets(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a directory of CSV files with headers. Nulls and empty strings are indistinguishable in the output."""
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    rows.write.partitionBy(*partition_by).options(**_CSV_OPTIONS, quoteAll=True).csv(
        path
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Read a directory of CSV files, failing if any header does not match the schema."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **options, multiLine=True, enforceSchema=False)
        .csv(path)
    )


def write_lossless_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files that distinguish nulls from strings, backslash-escaping values that resemble the null marker."""
    escaped_df = _replace_in_string_columns(rows, r"\A(?=\\+N\z)", r"\\")
    escaped_df.write.options(**_CSV_OPTIONS, quoteAll=True, nullValue=_NULL_MARKER).csv(
        path
    )


def read_lossless_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    return _replace_in_string_columns(
        read_csv(spark, path, schema, nullValue=_NULL_MARKER), r"\A\\(?=\\+N\z)", ""
    )


def _replace_in_string_columns(
    rows: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    string_cols = (name for name, data_type in rows.dtypes if data_type == "string")
    return rows.withColumns(
        {name: regexp_replace(name, pattern, replacement) for name in string_cols}
    )


def write_checksummed_csv(
    records_df: DataFrame, output_dir: str, file_name: str
) -> DataFrame:
    """Write ``(line_no, line)`` records, numbered from 1, to a single file with an MD5 checksum footer.

    Part files are written in parallel, but a single file with one MD5 requires concatenating and hashing them
    sequentially, so use this for reports rather than tables. Returns the input records plus the two footer records
    (an empty record and the checksum).
    """
    spark = records_df.sparkSession
    path = f"{output_dir}/{file_name}"
    temp_dir = files.TemporaryFolder(spark, output_dir)
    records_df.orderBy("line_no").select("line").write.text(
        f"{temp_dir.path}/parts", lineSep=_RECORD_TERMINATOR
    )
    parts = (
        part
        for part in files.list_names(spark, f"{temp_dir.path}/parts")
        if part.startswith("part-")
    )
    digest = files.concatenate_with_signature(
        spark, [f"{temp_dir.path}/parts/{part}" for part in parts], path, _footer_text
    )
    temp_dir.remove()
    footer_df = records_df.agg(count("*").alias("count")).select(
        "count", posexplode(lit(_footer_records(digest)))
    )
    return records_df.select("line_no", "line").union(
        footer_df.selectExpr("count + pos + 1", "col")
    )


def verify_csv_checksum(spark: SparkSession, path: str) -> None:
    """Raise ValueError if a CSV file's checksum footer does not match its content."""
    digest, footer = files.read_digest_and_trailer(
        spark, path, len(_footer_text("0" * 32))
    )
    if footer != _footer_text(digest).encode():
        raise ValueError(f"the checksum of {path} does not match its content")


def _footer_records(digest: str) -> list[str]:
    return ["", f"{_CHECKSUM_LABEL},{digest}"]


def _footer_text(digest: str) -> str:
    return "".join(record + _RECORD_TERMINATOR for record in _footer_records(digest))
