"""Compare the jobs that read ZIP archives with the pure-Python reference implementation on the same input tables."""

from collections import defaultdict
from contextlib import suppress

import pytest

from shardmill.plans.ingest.curated import ingest_curated_csv, resume_curated_ingest
from shardmill.plans.ingest.exploded import (
    ingest_exploded_parquet,
    ingest_requested_snapshots,
)
from shardmill.plans.ingest.unzipped import read_archive_lines
from shardmill.plans.quality.archives import (
    archive_integrity_report,
    reconcile_curated_exploded,
)
from shardmill.plans.quality.fields import infer_record_schema
from shardmill.streaming.ingest import stream_ingest_archives
from tests.support import plain_python as plain
from tests.support.compare import assert_same_rows, run_statement
from tests.support.tables import read_table_rows

SHARD_KEY = ("feed_id", "snapshot_date", "shard")


@pytest.fixture
def answers(data_dir):
    return read_table_rows(data_dir, "shard_archives")


@pytest.fixture
def downloads(answers):
    return [archive for archive in answers if archive["http_status"] == 200]


@pytest.fixture
def requested(data_dir, answers):
    """Pair each requested shard with the publisher's response, or an empty dict if there is none."""
    responses_by_file = {
        (archive["feed_id"], archive["file_name"]): archive for archive in answers
    }
    shards = {
        (row["feed_id"], row["file_name"]): row
        for row in run_statement("request_shards", data_dir)
    }
    return [
        (shard, responses_by_file.get(file_key, {}))
        for file_key, shard in shards.items()
    ]


def select_fields(row, *names):
    return {name: row.get(name) for name in names}


def is_successful_response(archive):
    return archive.get("http_status") == 200 and archive["content"] is not None


def attempt(read_fn, *args):
    with suppress(plain.ParseError):
        return read_fn(*args)


def get_expected_explode_result(archive):
    documents = (
        attempt(plain.named_documents, archive)
        if is_successful_response(archive)
        else None
    )
    if documents is None:
        return {
            "status": "failed" if is_successful_response(archive) else "unavailable",
            "record_count": None,
            "row_count": None,
        }
    row_count = sum(len(plain.explode_document(document)) for document in documents)
    return {"status": "done", "record_count": len(documents), "row_count": row_count}


def test_curated_ingest_keeps_valid_lines_and_quarantines_invalid_lines(
    spark, data_dir, downloads, tmp_path
):
    lines = [
        (
            {
                **select_fields(archive, "archive_id", "snapshot_date"),
                "line_no": line_no,
            },
            text,
        )
        for archive in downloads
        for line_no, text in enumerate(
            attempt(plain.member_lines, archive["content"]) or [], 1
        )
    ]
    valid = [
        metadata | plain.build_curated_row(text)
        for metadata, text in lines
        if plain.verdict(text) == "valid"
    ]
    rejected = [
        metadata | {"reason": plain.verdict(text), "line_text": plain.trimmed(text)}
        for metadata, text in lines
        if plain.verdict(text) not in ("valid", "blank")
    ]
    assert_same_rows(ingest_curated_csv(spark, data_dir, str(tmp_path)), valid)
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_same_rows(
        quarantine_df.drop("feed_id", "file_name", "faulty_field"), rejected
    )


def test_exploded_ingest_emits_cartesian_product_of_arrays(spark, data_dir, downloads):
    result_df = ingest_exploded_parquet(spark, data_dir)
    expected = [
        select_fields(
            row | select_fields(archive, "archive_id", "snapshot_date"),
            *result_df.columns
        )
        for archive in downloads
        for document in attempt(plain.named_documents, archive) or []
        for row in plain.explode_document(document)
    ]
    assert_same_rows(result_df, expected)


def test_daily_job_reports_each_requested_shard(spark, data_dir, requested):
    expected = [
        select_fields(shard, *SHARD_KEY)
        | get_expected_explode_result(archive)
        | {"raw_key": shard["raw_key"] if is_successful_response(archive) else None}
        for shard, archive in requested
    ]
    assert_same_rows(ingest_requested_snapshots(spark, data_dir), expected)


def test_streaming_ingest_matches_reference_results(spark, data_dir, answers):
    metadata_columns = ("archive_id", "feed_id", "snapshot_date")
    expected = [
        select_fields(archive, *metadata_columns) | get_expected_explode_result(archive)
        for archive in answers
    ]
    assert_same_rows(stream_ingest_archives(spark, data_dir), expected)


def test_resumed_ingest_fetches_only_missing_shards(
    spark, data_dir, requested, tmp_path
):
    landed_keys = {
        (row["feed_id"], row["object_key"])
        for row in read_table_rows(data_dir, "landed_files")
    }
    expected = []
    for shard, archive in requested:
        is_landed = (shard["feed_id"], shard["raw_key"]) in landed_keys
        action = (
            "reused"
            if is_landed
            else "fetched" if is_successful_response(archive) else "unavailable"
        )
        lines = (
            None
            if action == "unavailable"
            else attempt(plain.member_lines, archive.get("content"))
        )
        row = select_fields(shard, *SHARD_KEY, "curated_rows", "rejected_lines") | {
            "action": action
        }
        if lines is not None:
            statuses = [plain.verdict(text) for text in lines if plain.trimmed(text)]
            row |= {
                "curated_rows": statuses.count("valid"),
                "rejected_lines": len(statuses) - statuses.count("valid"),
            }
        expected.append(row)
    assert_same_rows(resume_curated_ingest(spark, data_dir, str(tmp_path)), expected)
    assert len(list(tmp_path.rglob("*.zip"))) == sum(
        row["action"] == "fetched" for row in expected
    )


def test_extracts_all_members_of_valid_archives(spark, data_dir, downloads, tmp_path):
    expected, unreadable = [], []
    for archive in downloads:
        try:
            names = plain.open_zip(archive["content"]).namelist()
            members = [
                plain.member_lines(archive["content"], name) for name in names or [None]
            ]
        except plain.ParseError:
            unreadable.append(select_fields(archive, "archive_id", "file_name"))
            continue
        expected += [
            {
                "archive_id": archive["archive_id"],
                "member_no": member_no,
                "member_name": name,
                "is_named": name == archive["file_name"].replace(".zip", ".txt"),
                "line_no": line_no,
                "raw_line": text,
            }
            for member_no, (name, lines) in enumerate(
                zip(names, members, strict=True), 1
            )
            for line_no, text in enumerate(lines, 1)
        ]
    assert_same_rows(read_archive_lines(spark, data_dir, str(tmp_path)), expected)
    report_df = spark.read.parquet(str(tmp_path / "unreadable_archives"))
    assert_same_rows(report_df.select("archive_id", "file_name"), unreadable)


def test_integrity_report_returns_highest_priority_error(spark, data_dir, answers):
    def inspect_archive(archive):
        content = archive["content"]
        expected_member = archive["file_name"].replace(".zip", ".txt")
        if archive["http_status"] is None or content is None:
            return "no_answer", None
        if archive["http_status"] != 200:
            return "http_error", None
        if not attempt(plain.open_zip, content):
            return "not_zip", None
        members = plain.open_zip(content).infolist()
        errors = []
        for name in [member.filename for member in members] + [expected_member]:
            try:
                plain.member_lines(content, name)
            except plain.ParseError as error:
                errors.append(str(error))
        if errors:
            return (
                min(
                    errors,
                    key=["no_member", "damaged", "not_utf8", "named_missing"].index,
                ),
                members,
            )
        return (
            "ok" if members[0].filename == expected_member else "named_not_first"
        ), members

    expected = []
    for archive in answers:
        status, members = inspect_archive(archive)
        expected.append(
            {
                "archive_id": archive["archive_id"],
                "verdict": status,
                "content_bytes": (
                    None if archive["content"] is None else len(archive["content"])
                ),
                "member_count": None if members is None else len(members),
                "unpacked_bytes": (
                    None
                    if members is None
                    else sum(member.file_size for member in members)
                ),
            }
        )
    assert_same_rows(archive_integrity_report(spark, data_dir), expected)


def test_reconciliation_counts_match_reference_line_sets(spark, data_dir, downloads):
    expected = []
    for archive in downloads:
        content, expected_member = archive["content"], archive["file_name"].replace(
            ".zip", ".txt"
        )
        first_member_lines, exploded_ok = (
            attempt(plain.member_lines, content),
            attempt(plain.named_documents, archive) is not None,
        )
        curated_keys = {
            (plain.open_zip(content).namelist()[0], index)
            for index, text in enumerate(first_member_lines or [])
            if plain.verdict(text) == "valid"
        }
        expected_member_lines = (
            plain.member_lines(content, expected_member) if exploded_ok else []
        )
        exploded_keys = {
            (expected_member, index)
            for index, text in enumerate(expected_member_lines)
            if plain.trimmed(text)
        }
        expected.append(
            {
                "archive_id": archive["archive_id"],
                "curated_ok": first_member_lines is not None,
                "exploded_ok": exploded_ok,
                "in_both": len(curated_keys & exploded_keys),
                "curated_only": len(curated_keys - exploded_keys),
                "exploded_only": len(exploded_keys - curated_keys),
            }
        )
    assert_same_rows(reconcile_curated_exploded(spark, data_dir), expected)


def test_schema_report_covers_all_leaf_values(spark, data_dir, downloads):
    types_by_field = defaultdict(set)
    lines_by_field = defaultdict(set)
    for archive in downloads:
        for index, document in enumerate(attempt(plain.named_documents, archive) or []):
            for path, value in plain.iter_leaf_values(document):
                overflows_bigint = type(value) is int and not -(2**63) <= value < 2**63
                types_by_field[archive["snapshot_date"], path].add(
                    float if overflows_bigint else type(value)
                )
                lines_by_field[archive["snapshot_date"], path].add(
                    (archive["archive_id"], index)
                )
    type_rules = (({bool}, "boolean"), ({int}, "bigint"), ({int, float}, "double"))
    expected = [
        {
            "snapshot_date": snapshot_date,
            "path": path,
            "leaf_type": next(
                (
                    name
                    for allowed_types, name in type_rules
                    if observed_types <= allowed_types
                ),
                "string",
            ),
            "line_count": len(lines_by_field[snapshot_date, path]),
            "archive_count": len(
                {archive_id for archive_id, _ in lines_by_field[snapshot_date, path]}
            ),
        }
        for (snapshot_date, path), observed_types in types_by_field.items()
    ]
    assert_same_rows(infer_record_schema(spark, data_dir), expected)
