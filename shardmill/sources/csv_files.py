"""Read and write CSV with a header, ISO dates, `true`/`false` booleans, minimal quoting and doubled inner quotes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from shardmill.sources.partitioned import BY_DATE, write_partitions

# Values may contain newlines, so files are not splittable. Cap the row count to keep each read task manageable.
_ROWS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = BY_DATE,
    scope: DataFrame | None = None,
) -> None:
    """Overwrite the partitions present in `df` or `scope`. Empty strings are written as empty fields."""
    write_partitions(df, path, partition_by, scope, _save)


def _save(writer: DataFrameWriter, path: str) -> None:
    # A first field starting with the comment character gets quoted. Use a comma, which requires quoting anyway.
    writer.options(
        **_CSV_OPTIONS, emptyValue="", comment=",", maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output. Empty fields become empty strings; a header mismatch or malformed row fails the job."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path).select(*schema.names).fillna("")
