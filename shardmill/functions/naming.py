"""Column expressions for shard file names and storage keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
)

from shardmill.functions.text import as_column
from shardmill.schema import ARCHIVE_NAME_FORMAT, RAW_ZONE, SHARDS_PER_SNAPSHOT

# A zone's partition columns in directory order, mapped to their date formats.
DATE_PARTITION_FORMATS = {"year": "yyyy", "month": "MM", "day": "dd"}

_DATE_AND_SHARD_PATTERN = r"-([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]+)of[0-9]+\.zip\z"


def format_archive_name(
    snapshot_date: Column | str, shard: Column | str, total: int = SHARDS_PER_SNAPSHOT
) -> Column:
    return format_string(
        ARCHIVE_NAME_FORMAT, as_column(snapshot_date).cast("string"), shard, lit(total)
    )


def parse_archive_date(file_name: Column | str) -> Column:
    """Extract the snapshot date from an archive name; null if the name does not match."""
    return regexp_extract(file_name, _DATE_AND_SHARD_PATTERN, 1).try_cast("date")


def parse_archive_shard(file_name: Column | str) -> Column:
    """Extract the shard number from an archive name; null if the name does not match."""
    return regexp_extract(file_name, _DATE_AND_SHARD_PATTERN, 2).try_cast("int")


def replace_extension(file_name: Column | str, extension: str) -> Column:
    """Replace the `.zip` suffix of an archive name with `extension`."""
    return regexp_replace(file_name, r"\.zip\z", extension)


def build_partition_prefix(snapshot_date: Column | str, zone: str = RAW_ZONE) -> Column:
    """Build the partition prefix `<zone>/year=YYYY/month=MM/day=DD/`."""
    path_format = "".join(
        f"'{name}='{pattern}/" for name, pattern in DATE_PARTITION_FORMATS.items()
    )
    return concat(lit(f"{zone}/"), date_format(snapshot_date, path_format))


def build_storage_key(
    snapshot_date: Column | str, file_name: Column | str, zone: str = RAW_ZONE
) -> Column:
    """Build a file's date-partitioned storage key, relative to its feed's storage root."""
    return concat(build_partition_prefix(snapshot_date, zone), file_name)
