"""Extract archives into a table of numbered lines for jobs that take text input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shardmill.functions.naming import replace_extension
from shardmill.scratch import output_folder, stage
from shardmill.sources.archives import lineage_columns, unzip_lines
from shardmill.sources.partitioned import BY_DATE, replace_rows
from shardmill.sources.tables import read_downloads


def unpack_archives(archives: DataFrame, output: str) -> DataFrame:
    """Return the lines of all members of readable archives, recording failures in `<output>/unreadable_archives`."""
    extracted = stage(unzip_lines(archives, "all"))
    unreadable = extracted.filter(col("problem").isNotNull()).select(
        *lineage_columns(archives), "problem"
    )
    replace_rows(
        unreadable, f"{output}/unreadable_archives", extracted.select(*BY_DATE)
    )
    has_expected_name = col("member_name") == replace_extension("file_name", ".txt")
    return (
        extracted.filter(col("line_no").isNotNull())
        .withColumn("is_named", has_expected_name)
        .drop("problem")
    )


def read_archive_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unzip every member of every downloaded archive into numbered lines."""
    lines = unpack_archives(
        read_downloads(spark, data_dir), output_folder(spark, output)
    )
    return lines.select(
        "archive_id", "member_no", "member_name", "is_named", "line_no", "raw_line"
    )
