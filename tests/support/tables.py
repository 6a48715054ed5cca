"""Helpers for building small input tables in tests."""

import io
import json
import zipfile
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_DATE = date(2026, 1, 6)
NOON = datetime(2026, 1, 6, 12, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_STRING_LIST_TYPE = pa.list_(pa.string())


def _make_struct_type(string_fields: str, **other_fields: pa.DataType) -> pa.DataType:
    return pa.struct(dict.fromkeys(string_fields.split(), pa.string()) | other_fields)


_DATA_STRUCT = _make_struct_type(
    "name kind etag ceased_on notified_on country_of_residence nationality statement",
    ceased=pa.bool_(),
    natures_of_control=_STRING_LIST_TYPE,
    name_elements=_make_struct_type("forename middle_name surname title"),
    date_of_birth=_make_struct_type("", month=pa.int64(), year=pa.int64()),
    address=_make_struct_type(
        "address_line_1 address_line_2 country locality postal_code premises region"
    ),
    identification=_make_struct_type(
        "country_registered legal_authority legal_form place_registered registration_number"
    ),
    verification_details=_make_struct_type(
        "appointment_verification_statement_date appointment_verification_statement_due_on identity_verified_on"
        " appointment_verification_start_on appointment_verification_end_on",
        anti_money_laundering_supervisory_bodies=_STRING_LIST_TYPE,
    ),
    links=_make_struct_type("self"),
    exemptions=pa.list_(_make_struct_type("exempt_from exempt_to")),
)
_FEED_DATE_FIELDS = {"feed_id": pa.int64(), "snapshot_date": pa.date32()}

SCHEMAS = {
    "control_records": pa.schema(
        {
            "record_id": pa.int64(),
            "snapshot_date": pa.date32(),
            "company_number": pa.string(),
            "data": _DATA_STRUCT,
        }
    ),
    "snapshot_lines": pa.schema(
        {
            "line_id": pa.int64(),
            **_FEED_DATE_FIELDS,
            "shard": pa.int32(),
            "line_no": pa.int64(),
        }
        | {"received_at": _TIMESTAMP_TYPE, "raw_line": pa.string()}
    ),
    "shard_archives": pa.schema(
        {
            "archive_id": pa.int64(),
            **_FEED_DATE_FIELDS,
            "file_name": pa.string(),
            "served_at": _TIMESTAMP_TYPE,
        }
        | {"http_status": pa.int32(), "content": pa.binary()}
    ),
    "ingest_requests": pa.schema(
        {
            "request_id": pa.int64(),
            **_FEED_DATE_FIELDS,
            "base_url": pa.string(),
            "requested_at": _TIMESTAMP_TYPE,
        }
        | {"first_shard": pa.int32(), "last_shard": pa.int32()}
    ),
    "landed_files": pa.schema(
        {
            "feed_id": pa.int64(),
            "object_key": pa.string(),
            "size_bytes": pa.int64(),
            "modified_at": _TIMESTAMP_TYPE,
        }
    ),
    "reviewed_pairs": pa.schema(
        {
            "pair_id": pa.int64(),
            "left_record_id": pa.int64(),
            "right_record_id": pa.int64(),
        }
        | {"reviewed_on": pa.date32(), "same_person": pa.bool_()}
    ),
}


def write_table(data_dir: Path, name: str, rows: Iterable[Mapping[str, Any]]) -> None:
    pq.write_table(
        pa.Table.from_pylist(list(rows), SCHEMAS[name]), data_dir / f"{name}.parquet"
    )


def read_table_rows(data_dir: str, name: str) -> list[dict[str, Any]]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_table_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[name]))


def make_record(
    company_number: str | None,
    link: str | None = None,
    day: date = SNAPSHOT_DATE,
    **data: Any,
) -> dict[str, Any]:
    return {
        "snapshot_date": day,
        "company_number": company_number,
        "data": {"links": {"self": link}, **data},
    }


def make_records_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]]
) -> DataFrame:
    return make_table_df(
        spark,
        "control_records",
        ({"record_id": record_id, **row} for record_id, row in enumerate(records, 1)),
    )


def make_line_rows(
    lines: Iterable[str], day: date = SNAPSHOT_DATE, first_id: int = 1
) -> list[dict[str, Any]]:
    metadata = {"feed_id": 1, "snapshot_date": day, "shard": 1, "received_at": NOON}
    numbered_lines = enumerate(lines, first_id)
    return [
        {**metadata, "line_id": line_no, "line_no": line_no, "raw_line": text}
        for line_no, text in numbered_lines
    ]


def make_lines_df(
    spark: SparkSession,
    lines: Iterable[str],
    day: date = SNAPSHOT_DATE,
    first_id: int = 1,
) -> DataFrame:
    return make_table_df(spark, "snapshot_lines", make_line_rows(lines, day, first_id))


def line(company_number: str = "00000001", **data: Any) -> str:
    return json.dumps(
        {"company_number": company_number, "data": data}, ensure_ascii=False
    )


def make_shard_filename(
    shard: int, day: date = SNAPSHOT_DATE, extension: str = "zip"
) -> str:
    return f"psc-snapshot-{day}_{shard}of31.{extension}"


def make_zip_bytes(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def answer(
    shard: int, lines: Iterable[str], day: date = SNAPSHOT_DATE, **overrides: Any
) -> dict[str, Any]:
    """Build a successful HTTP response row for feed 1 containing a valid archive of the given lines."""
    content = make_zip_bytes(
        {make_shard_filename(shard, day, "txt"): "".join(f"{text}\n" for text in lines)}
    )
    metadata = {
        "feed_id": 1,
        "snapshot_date": day,
        "file_name": make_shard_filename(shard, day),
        "served_at": NOON,
    }
    return {
        "archive_id": day.day * 100 + shard,
        **metadata,
        "http_status": 200,
        "content": content,
        **overrides,
    }


def make_archives_df(
    spark: SparkSession, responses: Iterable[Mapping[str, Any]]
) -> DataFrame:
    return make_table_df(spark, "shard_archives", responses).drop(
        "served_at", "http_status"
    )
