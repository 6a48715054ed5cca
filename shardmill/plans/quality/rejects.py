"""Diagnose validation errors in rejected lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from shardmill.operators.faults import with_validation_errors
from shardmill.operators.records import is_rejected, parse_records
from shardmill.plans.ingest.lines import LINE_LINEAGE_COLUMNS
from shardmill.scratch import output_folder
from shardmill.sources.partitioned import BY_DATE, read_partitions, replace_rows
from shardmill.sources.tables import read_lines


def diagnose_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write each rejected line's lineage, text and `faults` to `<output>/diagnosed_quarantine`, and return that table.

    Existing rows are replaced for every date in `lines`, including dates that no longer have rejected lines.
    """
    rejects = parse_records(lines.select(*LINE_LINEAGE_COLUMNS, "raw_line")).filter(
        is_rejected()
    )
    diagnosed = with_validation_errors(
        rejects.select(*LINE_LINEAGE_COLUMNS, "line_text")
    )
    path = f"{output}/diagnosed_quarantine"
    replace_rows(diagnosed, path, lines.select(*BY_DATE))
    return read_partitions(lines.sparkSession, path, diagnosed.schema)


def diagnose_rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each rejected line's validation errors: the field path, what was found there, and an error message."""
    diagnosed = diagnose_lines(
        read_lines(spark, data_dir), output_folder(spark, output)
    )
    return diagnosed.select("line_id", inline("faults"))
