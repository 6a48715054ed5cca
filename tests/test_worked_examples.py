"""Test report edge cases (ties, nulls and boundaries) against hand-computed results. All records are synthetic."""

from datetime import date

import pytest

from shardmill.catalog import discover_jobs
from tests.support.tables import (
    SNAPSHOT_DATE,
    answer,
    line,
    make_line_rows,
    make_record,
    make_shard_filename,
    write_table,
)

PREVIOUS_DATE = date(2026, 1, 5)
UNKNOWN = "No data provided"


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job_name, records, expected):
        write_table(
            tmp_path,
            "control_records",
            (
                {"record_id": record_id, **row}
                for record_id, row in enumerate(records, 1)
            ),
        )
        rows = discover_jobs()[job_name](spark, str(tmp_path)).collect()
        actual = [
            tuple(str(value) if isinstance(value, date) else value for value in row)
            for row in rows
        ]
        assert sorted(actual, key=repr) == sorted(expected, key=repr)

    return assert_job_output


def spell(link, notified_on, ceased_on=None, company="1", **fields):
    return make_record(
        company,
        link,
        **{
            "kind": "legal",
            "notified_on": notified_on,
            "ceased_on": ceased_on,
            **fields,
        },
    )


def person(company, link=None, surname="Ash", month=6, year=2000, **fields):
    name_elements = {"surname": surname, "forename": "Al"}
    date_of_birth = {"month": month, "year": year}
    return make_record(
        company,
        link,
        kind="individual",
        name_elements=name_elements,
        date_of_birth=date_of_birth,
        **fields,
    )


def test_handovers_match_successor_within_30_days_and_break_ties_by_smallest_link(
    check,
):
    records = [
        spell("on day 30", None, "2020-01-01"),
        spell("on day 31", None, "2019-12-31"),
        spell("not itself", "2021-05-05", "2021-05-05"),
        spell("unreadable", None, "2020-02-30"),
        spell("b", "2020-01-31"),
        spell("B", "2020-1-31", kind=None),
        spell("elsewhere", "2020-01-01", company="2"),
    ]
    expected = [
        ("on day 30", "1", "2020-01-01", "B", None, "2020-01-31", 30),
        ("on day 31", "1", "2019-12-31", None, None, None, None),
        ("not itself", "1", "2021-05-05", None, None, None, None),
    ]
    check("control_handovers", records, expected)


def test_detects_one_day_gap_but_no_gap_for_adjacent_or_nested_intervals(check):
    records = [
        spell("long", "2020-01-01", "2020-06-01"),
        spell("nested", "2020-02-01", "2020-03-01"),
        spell("touching", "2020-06-01", "2020-07-01"),
        spell("no controller", "2020-06-15", kind="statement"),
        spell("no spell", "2020-06-15", ceased=True),
        spell("a day later", "2020-07-02"),
        spell("inside the open one", "2024-01-01", "2024-02-01"),
    ]
    check("control_gaps", records, [("1", "2020-07-01", "2020-07-02", 1)])


def test_year_end_counts_use_inclusive_start_and_exclusive_end_dates(check):
    records = [
        spell("a", "2023-12-31", "2024-12-31"),
        spell("b", "2025-12-31", company=None, kind=None),
    ]
    check(
        "controllers_at_year_ends",
        records,
        [("2023-12-31", "legal", 1, 1), ("2025-12-31", UNKNOWN, 1, 0)],
    )


def test_monthly_flows_skip_months_without_events_and_zero_length_intervals(check):
    records = [
        spell("a", "2020-01-31", "2020-04-01"),
        spell("b", "2020-01-01"),
        spell("c", "2020-02-02", "2020-02-02"),
    ]
    check(
        "monthly_control_flows",
        records,
        [("legal", "2020-01-01", 2, 0, 2), ("legal", "2020-04-01", 0, 1, 1)],
    )


def test_counts_distinct_companies_per_country_with_zero_baseline_for_new_countries(
    check,
):
    records = [
        person("1", day=PREVIOUS_DATE, country_of_residence="Ur"),
        person("1", country_of_residence=" UR "),
        make_record("1", kind="corporate", identification={"country_registered": "ur"}),
        person("2", country_of_residence="Oz"),
        person("3", country_of_residence="Oz", ceased=True),
        person("4", country_of_residence=" "),
    ]
    expected = [
        (str(PREVIOUS_DATE), "ur", 1, 0, 1, None),
        (str(SNAPSHOT_DATE), "ur", 1, 1, 1, 0),
        (str(SNAPSHOT_DATE), "oz", 1, 0, 1, 1),
    ]
    check("control_by_country", records, expected)


def test_nature_mix_ignores_duplicate_and_null_natures(check):
    records = [make_record("1", "a", natures_of_control=["x", "x", None])]
    records += [make_record("2", kind="legal", natures_of_control=["x"])]
    expected_counts = [
        (UNKNOWN, False, 1, 1),
        ("legal", False, 0, 1),
        ("all", True, 1, 2),
    ]
    check(
        "control_nature_mix",
        records,
        [(str(SNAPSHOT_DATE), "x", *row) for row in expected_counts],
    )


def test_company_summary_uses_latest_record_and_excludes_statements_from_controllers(
    check,
):
    records = [
        person("1", "a"),
        person("1", "a", notified_on="2019-9-9", ceased_on="2020-01-01"),
        spell("b", "2019-10-01", kind="corporate"),
        spell("c", "never", kind="statement"),
        spell("d", None, "unreadable", company="2"),
    ]
    expected = [
        ("1", 3, 2, 0, 1, "2019-09-09", "2020-01-01", "sole"),
        ("2", 1, 0, 0, 0, None, None, "none"),
    ]
    check("company_control_summary", records, expected)


def test_shares_totaling_exactly_100_percent_are_not_overallocated(check):
    bands = {
        "a": ["shares-25-to-50", "shares-75-to-100-as-trust"],
        "b": ["shares-25-to-50"],
        "c": ["votes-50-to-75"],
    }
    records = [
        make_record(company, company + link, natures_of_control=bands[link])
        for company in "12"
        for link in bands
    ]
    check(
        "overallocated_shares",
        [*records, make_record("2", "d", natures_of_control=bands["b"])],
        [("2", 125, 3, 1)],
    )


def test_parent_numbers_are_zero_padded_and_resolved_by_precedence(check):
    registrations = [
        ("00000001", "a", " 1"),
        ("2", "b", "0 1"),
        ("2", "c", "sc123456789"),
        ("2", "d", "  "),
    ]
    records = [
        make_record(
            *key, kind="corporate", identification={"registration_number": raw_number}
        )
        for *key, raw_number in registrations
    ]
    expected = [
        ("a", "00000001", None, "00000001", "self", 1),
        ("b", "2", None, "00000001", "registered", 1),
        ("c", "2", None, "SC123456789", "outside", None),
        ("d", "2", None, None, "no_number", None),
    ]
    check("resolve_corporate_controllers", records, expected)


def test_age_increments_in_birth_month_and_out_of_range_ages_are_excluded(check):
    notified_dates = [
        "2018-05-31",
        "2018-06-01",
        "2000-05-31",
        "2120-05-31",
        "2120-06-01",
    ]
    records = [
        *(person("1", day, notified_on=day) for day in notified_dates),
        person("1", "x", month=13, notified_on=notified_dates[0]),
    ]
    check(
        "controller_age_bands", records, [(2018, 10, 2, 1, 1.0), (2120, 110, 1, 0, 1.0)]
    )


def test_mass_registration_requires_five_companies_and_breaks_locality_ties_alphabetically(
    check,
):
    localities = ["Zed", "zed ", "Ayr", "AYR", None]
    at_threshold = [
        {"premises": " 1A", "postal_code": "zz 1", "locality": locality}
        for locality in localities
    ]
    below_threshold = [{"premises": "2", "postal_code": "ZZ1"}] * 4
    records = [
        person(str(n), address=address)
        for group in (at_threshold, at_threshold[:1], below_threshold)
        for n, address in enumerate(group)
    ]
    check("mass_registration_addresses", records, [("ZZ1", "1a", 5, 1, "ayr")])


def test_top_portfolios_break_ties_by_person_key_and_limit_to_100_rows(check):
    records = [person("1", surname=f"S{n:03d}") for n in range(101)]
    records += [person("2", surname=" s100"), person("3", year=None)]
    tied_rows = [(f"s{n:03d}|al|2000|6", n + 2, 1, 0, None) for n in range(99)]
    check(
        "top_person_portfolios",
        records,
        [("s100|al|2000|6", 1, 2, 0, None), *tied_rows],
    )


def make_verification_record(link, due_on=None, stated_on=None, **details):
    dates = {
        "appointment_verification_statement_due_on": due_on,
        "appointment_verification_statement_date": stated_on,
    }
    return make_record("1", link, verification_details=dates | details)


def test_statement_is_overdue_only_after_due_date(check):
    records = [
        make_verification_record("due today", "2026-01-06"),
        make_verification_record("on time", "2026-01-01", "2026-01-01"),
        make_verification_record("late", "2026-01-01", "2026-01-02"),
        make_verification_record("unreadable", "2026-01-05", "soon"),
    ]
    expected = [
        ("late", "1", None, "2026-01-01", "2026-01-02", "late", 1),
        ("unreadable", "1", None, "2026-01-05", None, "missing", 1),
    ]
    check("overdue_verifications", records, expected)


def test_median_lag_is_interpolated_and_includes_negative_lags(check):
    bodies_by_statement_date = {
        "2026-01-01": ["x", "x"],
        "2026-01-06": ["x", None],
        "unreadable": ["x", "y"],
    }
    records = [
        make_verification_record(
            day,
            stated_on=day,
            identity_verified_on="2026-01-03",
            anti_money_laundering_supervisory_bodies=bodies,
        )
        for day, bodies in bodies_by_statement_date.items()
    ]
    check("verification_by_body", records, [("x", 3, 1, 2, 0.5), ("y", 1, 1, 0, None)])


CHANGE_DETECTION_RECORDS = [
    make_record("1", "order", PREVIOUS_DATE, etag="e", natures_of_control=["x", "y"]),
    make_record("1", "order", etag="e", natures_of_control=["y", "x"]),
    make_record("1", "empty", PREVIOUS_DATE),
    make_record("2", "empty", natures_of_control=[], name=""),
    make_record("1", "same", PREVIOUS_DATE, address={}),
    make_record("1", "same", name="superseded"),
    make_record("1", "same"),
    make_record("1", "gone", PREVIOUS_DATE, etag="old"),
    make_record("1", "new", etag="new"),
]


def test_snapshot_changes_detect_array_reordering_and_ignore_empty_objects(check):
    expected_changes = [
        ("order", "changed", "1", "e", "e"),
        ("empty", "changed", "2", None, None),
        ("gone", "removed", "1", "old", None),
        ("new", "added", "1", None, "new"),
    ]
    check(
        "snapshot_changes",
        CHANGE_DETECTION_RECORDS,
        [(str(SNAPSHOT_DATE), *change) for change in expected_changes],
    )


def test_changed_fields_compare_natures_as_sets_and_distinguish_empty_string_from_null(
    check,
):
    expected = [
        (str(SNAPSHOT_DATE), "empty", "company_number", "1", "2"),
        (str(SNAPSHOT_DATE), "empty", "name", None, ""),
    ]
    check("changed_fields", CHANGE_DETECTION_RECORDS, expected)


def test_deduplication_counts_null_etag_as_conflict_and_keeps_all_null_link_records(
    check,
):
    records = [
        make_record("1", "a", etag="e"),
        make_record("1", "a", etag="e"),
        make_record("2", "a"),
        make_record("3"),
        make_record("3"),
    ]
    expected = [
        (3, "a", "2", None, 3, 2),
        (4, None, "3", None, 1, 1),
        (5, None, "3", None, 1, 1),
    ]
    check(
        "deduplicate_snapshots",
        records,
        [(record_id, str(SNAPSHOT_DATE), *rest) for record_id, *rest in expected],
    )


def test_plausibility_rules_accept_boundary_values(check):
    records = [
        person(
            "1", month=12, year=2026, notified_on="2026-01-06", ceased_on="2026-01-06"
        ),
        person(
            "1", month=0, year=1899, notified_on="2026-01-07", ceased_on="2026-01-06"
        ),
        person("1", year=1900, ceased=True, ceased_on="unreadable"),
        person("1", month=None, ceased=False, ceased_on="2020-01-01"),
    ]
    violations = [
        (2, rule)
        for rule in (
            "birth_month",
            "birth_year",
            "future_date",
            "ceased_before_notified",
        )
    ]
    violations += [(3, "ceased_without_date"), (4, "dated_but_not_ceased")]
    check(
        "implausible_records",
        records,
        [(*row, str(SNAPSHOT_DATE), "1") for row in violations],
    )


def test_summary_totals_use_last_summary_and_treat_float_count_as_regular_line(
    check, tmp_path
):
    earlier_summary, latest_summary, float_summary = (
        line(kind="summary", record_count=count) for count in (9, 2, 2.0)
    )
    write_table(
        tmp_path,
        "snapshot_lines",
        make_line_rows([earlier_summary, latest_summary, float_summary, "\xa0", "cut"])
        + make_line_rows([""], PREVIOUS_DATE, 9),
    )
    check(
        "check_summary_totals",
        [],
        [
            (1, str(SNAPSHOT_DATE), 2, 2, 1, "match"),
            (1, str(PREVIOUS_DATE), None, 0, 1, "no_summary"),
        ],
    )


def test_schema_drift_reports_type_change_as_removal_and_addition_and_ignores_nulls(
    check, tmp_path
):
    current_lines = ['{"a":"1","b":null}', '{"a":1,"a":2}', '{"A":[{"inner":1}]}']
    write_table(
        tmp_path,
        "snapshot_lines",
        make_line_rows(['{"a":1}', '{"a":1.5,"A":[]}'], PREVIOUS_DATE)
        + make_line_rows(current_lines, SNAPSHOT_DATE, 9),
    )
    expected = [
        (str(PREVIOUS_DATE), "a", "number", 2, None, "baseline"),
        (str(PREVIOUS_DATE), "A", "array", 1, None, "baseline"),
        (str(SNAPSHOT_DATE), "a", "number", 0, 2, "vanished"),
        (str(SNAPSHOT_DATE), "a", "string", 1, 0, "appeared"),
        (str(SNAPSHOT_DATE), "A", "array", 1, 1, "kept"),
    ]
    check("schema_drift_report", [], expected)


def test_raw_zone_audit_accepts_expected_empty_file_and_flags_stored_error_response(
    check, tmp_path
):
    keys = [
        f"raw/year=2026/month=01/day=06/{make_shard_filename(shard)}"
        for shard in range(4)
    ]
    responses = [
        answer(shard, [], content=b"x" * shard, http_status=404 if shard == 3 else 200)
        for shard in range(4)
    ]
    landed_files = [
        (keys[0], 0),
        (keys[0], 0),
        (keys[1], 0),
        (keys[3], 3),
        ("processed/part", 1),
    ]
    write_table(tmp_path, "shard_archives", responses)
    write_table(
        tmp_path,
        "landed_files",
        (
            {"feed_id": 1, "object_key": key, "size_bytes": size}
            for key, size in landed_files
        ),
    )
    findings = [
        ("ok", 0, 0),
        ("wrong_size", 1, 0),
        ("missing", 2, None),
        ("stray", None, 3),
    ]
    check(
        "raw_zone_audit",
        [],
        [(1, key, *finding) for key, finding in zip(keys, findings, strict=True)],
    )


def test_filing_delays_use_first_seen_date_and_are_clamped_at_zero(check):
    first_date = date(2025, 1, 1)
    second_date = date(2025, 2, 1)
    third_date = date(2025, 3, 1)
    records = [
        spell("known", "2020-01-01", day=first_date),
        spell("known", "2020-01-01", "soon", day=second_date),
        spell("known", "2020-01-01", "2025-1-31", company="2", day=third_date),
        spell("ended before", "2020-01-01", "2021-01-01", day=first_date),
        spell("future", "2024-01-01", day=second_date),
        spell("future", "2025-02-02", day=second_date),
        spell("unreadable at first", "2025", day=second_date),
        spell("unreadable at first", "2025-01-05", day=third_date),
    ]
    expected = [
        ("known", "end", "2", "2025-01-31", "2025-03-01", 1, 29),
        ("future", "start", "1", "2025-02-02", "2025-02-01", 0, 0),
    ]
    check("filing_delays", records, expected)
