"""Generate a small random register dominated by edge cases. All data, including the corrupt records, is synthetic.

Values are sampled from short lists, so key collisions, ownership cycles and adjacent dates occur far more often than
in real data.
"""

import json
import zipfile
from datetime import date, timedelta
from itertools import product
from pathlib import Path
from random import Random
from typing import Any

from tests.support.tables import (
    NOON,
    answer,
    make_shard_filename,
    write_table,
    make_zip_bytes,
)

RECORD_DATES = (
    date(2024, 11, 30),
    date(2025, 10, 6),
    date(2025, 11, 6),
    date(2025, 12, 31),
)
LINE_DATES = (date(2025, 12, 30), date(2025, 12, 31), date(2026, 1, 2))
ARCHIVE_DATES = (date(2026, 1, 5), date(2026, 1, 6))

_NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
_HOUSE_EMOJI = "\N{HOUSE BUILDING}"
_COMPANY_NUMBERS = (
    [f"{number:08d}" for number in range(1, 31)]
    + ["00000007"] * 12
    + ["QA000001", "qa000001", "", None]
)
_TEXTS = (
    *(
        "Northby",
        "northby ",
        "Southby",
        "",
        " ",
        "No data provided",
        "NULL",
        "#7",
        "Фарартх",
        "a,b",
        None,
    ),
    *(
        'say "hi"',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        f"{_NO_BREAK_SPACE}wide",
        _HOUSE_EMOJI,
        "\N{FULLWIDTH TILDE}",
    ),
)
_DATES = (
    *(
        "2016-04-06",
        "2016-4-6",
        "2019-12-31",
        "2020-01-01",
        "2020-01-30",
        "2020-01-31",
        "2020-02-29",
        "2021-06-01",
    ),
    *(
        "2021-06-15",
        "2023-03-03",
        "2025-12-31",
        "1970-01-01",
        "1582-10-10",
        "0001-01-01",
        "9999-12-31",
        None,
    ),
)
_BAD_DATES = (
    "2023-02-30",
    "2016",
    "2016-04-06T10:00:00",
    " 2016-04-06",
    "2016-04-06\n",
    "",
    "06/04/2016",
)
_SURNAMES = (
    "Marsh",
    "marsh ",
    "Marsch",
    "Mash",
    "March",
    "Mærsh",
    f"Marsh{_HOUSE_EMOJI}",
    "Oak|ley",
    "Oak",
    " ",
    None,
)
_FORENAMES = ("Al", "al", "Ali")
_MONTHS = (6,) * 12 + (0, 13, 200, None)
_YEARS = (1980,) * 9 + (2003, 0, 80, 40_000)
_POSTAL_CODES = ("ZZ1 1ZZ", "zz11zz", "ZZ2 2ZZ", " ", None)
_COMPANY_NAMES = (
    "Alder Holdings Limited",
    "Alder Holding Limited",
    " ALDER HOLDINGS LIMITED",
    "Elder Holdings Limited",
)
_NATURES_OF_CONTROL = (
    "shares-25-to-50",
    "shares-50-to-75-as-trust",
    "shares-75-to-100",
    "SHARES-75-to-100",
    "appoint",
    "",
    None,
)
_KINDS = (
    ["individual"] * 9
    + ["corporate"] * 4
    + ["legal", "protected", "statement", "Individual", "all", None]
)
_WRONG_TYPE_VALUES = (
    7,
    7.0,
    1e2,
    "7",
    True,
    [],
    ["a", 1],
    {},
    {"text": "x"},
    3_000_000_000,
    None,
)


def write_messy_register(data_dir: Path, seed: int) -> None:
    rng = Random(seed)
    entries = [_record(rng, f"/entry/{index}") for index in range(420)]
    records = _generate_control_records(rng, entries)
    responses = _generate_shard_responses(rng, entries)
    write_table(data_dir, "control_records", records)
    write_table(data_dir, "snapshot_lines", _generate_snapshot_lines(rng, entries))
    write_table(data_dir, "shard_archives", responses)
    write_table(data_dir, "ingest_requests", _generate_ingest_requests(rng))
    write_table(data_dir, "landed_files", _generate_listing(rng, responses))
    write_table(data_dir, "reviewed_pairs", _generate_reviewed_pairs(rng, len(records)))


def _record(rng: Random, link: str | None) -> dict[str, Any]:
    pick = rng.choice

    def random_date() -> str | None:
        return pick(_BAD_DATES) if rng.random() < 0.04 else pick(_DATES)

    def random_list(values: tuple) -> list | None:
        return None if rng.random() < 0.15 else rng.choices(values, k=rng.randrange(4))

    def maybe_null(value: Any) -> Any:
        return value if rng.random() < 0.93 else None

    def random_text_fields(field_names: str) -> dict[str, str | None]:
        return {name: pick(_TEXTS) for name in field_names.split()}

    reg_number = pick(_COMPANY_NUMBERS)
    data = {
        **random_text_fields("country_of_residence nationality statement"),
        "name": pick(
            (*_COMPANY_NAMES, *_COMPANY_NAMES, "abc", "abca", "aaa", "aaaa", *_TEXTS)
        ),
        "kind": pick(_KINDS),
        "etag": pick(("e1", "e2", "No data provided", None)),
        "ceased": pick((None, None, None, False, False, True)),
        "ceased_on": random_date() if rng.random() < 0.35 else None,
        "notified_on": random_date(),
        "natures_of_control": random_list(_NATURES_OF_CONTROL),
        "name_elements": maybe_null(
            random_text_fields("title middle_name")
            | {"forename": pick(_FORENAMES), "surname": pick(_SURNAMES)}
        ),
        "date_of_birth": maybe_null({"month": pick(_MONTHS), "year": pick(_YEARS)}),
        "address": maybe_null(
            random_text_fields("address_line_1 address_line_2 country locality region")
            | {
                "postal_code": pick(_POSTAL_CODES),
                "premises": pick(("1a", " 1A", "2", "")),
            }
        ),
        "identification": maybe_null(
            random_text_fields(
                "country_registered legal_authority legal_form place_registered"
            )
            | {
                "registration_number": reg_number
                and pick(
                    (
                        reg_number,
                        reg_number,
                        reg_number.lstrip("0"),
                        f" {reg_number} ",
                        "F00-100000",
                    )
                )
            }
        ),
        "verification_details": maybe_null(
            {
                "appointment_verification_statement_date": random_date(),
                "appointment_verification_statement_due_on": random_date(),
                "identity_verified_on": random_date(),
                "appointment_verification_start_on": random_date(),
                "appointment_verification_end_on": random_date(),
                "anti_money_laundering_supervisory_bodies": random_list(
                    ("body-a", "body-a", "Body-A", "b;c", "", None)
                ),
            }
        ),
        "links": maybe_null({"self": link}),
        "exemptions": random_list(
            ({"exempt_from": random_date(), "exempt_to": random_date()}, None)
        ),
    }
    return {
        "company_number": pick(_COMPANY_NUMBERS),
        "data": None if rng.random() < 0.01 else data,
    }


def _maybe_mutate_record(rng: Random, record: dict[str, Any]) -> dict[str, Any]:
    """Return the record, occasionally replacing one field with its value from another random record."""
    other = _record(rng, None)
    if not (record["data"] and other["data"]) or rng.random() < 0.6:
        return record
    field = rng.choice(
        [name for name in record["data"] if name != "links"]
        + ["etag"] * 6
        + ["company_number"]
    )
    if field == "company_number":
        return {**record, field: other[field]}
    return {**record, "data": {**record["data"], field: other["data"][field]}}


def _generate_control_records(
    rng: Random, entries: list[dict[str, Any]]
) -> list[dict[str, Any]]:
    rows = [
        {"snapshot_date": snapshot_date, **_maybe_mutate_record(rng, entry)}
        for snapshot_date in RECORD_DATES
        for entry in entries
        for _ in range(rng.choice((0, 1, 1, 1, 1, 2)))
    ]
    rng.shuffle(rows)
    return [{"record_id": record_id, **row} for record_id, row in enumerate(rows, 1)]


def _serialize_record(rng: Random, record: dict[str, Any]) -> str:
    json_options = (
        {"ensure_ascii": True, "sort_keys": True}
        if rng.random() < 0.1
        else {"separators": (",", ":")}
    )
    return json.dumps(record, **{"ensure_ascii": False, **json_options})


def _mistyped(rng: Random, record: dict[str, Any]) -> dict[str, Any]:
    record = parent = json.loads(json.dumps(record))
    key = rng.choice(("company_number", "data", "data", "data", "data", "data"))
    while isinstance(parent.get(key), dict) and rng.random() < 0.9:
        parent = parent[key]
        key = rng.choice([*parent, "Name", "extra.field"])
    parent[key] = rng.choice(_WRONG_TYPE_VALUES)
    return record


def _generate_line_text(rng: Random, record: dict[str, Any]) -> str:
    text = _serialize_record(rng, record)
    draw = rng.random()
    if draw < 0.7:
        return text
    if draw < 0.85:
        return _serialize_record(rng, _mistyped(rng, record))
    summary = json.dumps(
        {
            "data": {
                "kind": "summary",
                "record_count": rng.choice((150, 9, 7.0, "7", 2**63)),
            }
        }
    )
    corrupt_lines = (
        text[:-1],
        text + text,
        f"{text},{text}",
        f"{text}]",
        f"{text},0]",
        f"[{text}]",
        f"{text[:-1]},}}",
    )
    edge_cases = (
        "",
        " \t",
        _NO_BREAK_SPACE,
        f"{_NO_BREAK_SPACE}{text}\r",
        "null",
        "7",
        "{}",
        "<p>timed out</p>",
        summary,
    )
    return rng.choice(
        (
            *corrupt_lines,
            *edge_cases,
            f'{text[:-1]},"data":{{}}}}',
            f'{text[:-1]},"x":NaN}}',
        )
    )


def _generate_snapshot_lines(
    rng: Random, entries: list[dict[str, Any]]
) -> list[dict[str, Any]]:
    rows = [
        {
            "feed_id": rng.choice((1, 1, 1, 1, 1, 1, 2)),
            "snapshot_date": snapshot_date,
            "shard": rng.randrange(33),
            "received_at": NOON + timedelta(minutes=30 * rng.randrange(-9, 9)),
            "raw_line": _generate_line_text(rng, _maybe_mutate_record(rng, entry)),
        }
        for snapshot_date in LINE_DATES
        for entry in entries
        for _ in range(rng.choice((0, 1, 1, 2)))
    ]
    rows.append({**rows[0], "feed_id": 3, "raw_line": " "})
    rng.shuffle(rows)
    complete_snapshot = (
        '{"company_number":"4","data":{}}',
        "",
        "{",
        '{"data":{"kind":"summary","record_count":2}}',
    )
    for snapshot_date, lines in (
        (LINE_DATES[0], complete_snapshot),
        (LINE_DATES[2], complete_snapshot[1:]),
    ):
        rows += [
            {**rows[0], "feed_id": 4, "snapshot_date": snapshot_date, "raw_line": text}
            for text in lines
        ]
    return [
        {"line_id": line_no, "line_no": line_no, **row}
        for line_no, row in enumerate(rows, 1)
    ]


def _generate_archive_member(rng: Random, entries: list[dict[str, Any]]) -> str:
    edge_cases = (
        {
            "company_number": 12,
            "data": {"address": {"premises": 7, "care_of": "Agent"}, "ceased_on": 2020},
        },
        {
            "company_number": "1",
            "data": {"date_of_birth": {"month": "7", "year": 3_000_000_000}},
        },
        {
            "company_number": "1",
            "data": {"date_of_birth": {"month": 7.0, "year": " 1980"}, "score": 1},
        },
        {
            "company_number": "1",
            "data": {
                "score": 2.5,
                "flagged": True,
                "huge": 2**63,
                "nothing": None,
                "void": {},
            },
        },
        {"data": {"kind": "summary", "record_count": 9}},
        {},
    )
    records = rng.sample(entries, 6) + rng.sample(edge_cases, 2)
    return "".join(
        _serialize_record(rng, record) + rng.choice(("\n", "\n", "\r\n", " \n\n"))
        for record in records
    )


def _generate_shard_responses(
    rng: Random, entries: list[dict[str, Any]]
) -> list[dict[str, Any]]:
    rows = []
    for feed_id, snapshot_date, shard in product((1, 2), ARCHIVE_DATES, range(1, 13)):
        name = make_shard_filename(shard, snapshot_date, "txt")
        text = _generate_archive_member(rng, entries)
        valid_zip = make_zip_bytes({name: text})
        uncompressed_zip = make_zip_bytes(
            {name: text, "notes.txt": "intact"}, zipfile.ZIP_STORED
        )
        response_cases = [(200, valid_zip)] * 4 + [
            (200, make_zip_bytes({name: text.rstrip()})),
            (200, make_zip_bytes({name: ""})),
            (200, make_zip_bytes({name: text + "<p>timed out</p>\n"})),
            (200, make_zip_bytes({name: text + "[]\n"})),
            (
                200,
                make_zip_bytes(
                    {
                        name: text
                        + '{"company_number":"1","company_number":"2","data":{}}\r'
                    }
                ),
            ),
            (200, make_zip_bytes({name: text.encode() + b"\xff\n"})),
            (200, make_zip_bytes({name: text, "notes.txt": b"\xff"})),
            (
                200,
                make_zip_bytes(
                    {"notes.txt": _generate_archive_member(rng, entries), name: text}
                ),
            ),
            (200, make_zip_bytes({"export.txt": text})),
            (200, make_zip_bytes({})),
            (200, uncompressed_zip.replace(b"company_number", b"company_nUmber", 1)),
            (200, uncompressed_zip.replace(b"intact", b"broken")),
            (200, valid_zip[:-30]),
            (200, b""),
            (200, None),
            (404, b"<p>not found</p>"),
            (503, valid_zip),
            (None, valid_zip),
            (None, None),
        ]
        status, content = response_cases[len(rows) % len(response_cases)]
        served_at = NOON + timedelta(hours=rng.choice((-25, -24, 0, 6, 7)))
        metadata = {
            "archive_id": len(rows) + 1,
            "feed_id": feed_id,
            "served_at": served_at,
        }
        rows.append(
            answer(
                shard,
                [],
                snapshot_date,
                **metadata,
                http_status=status,
                content=content,
            )
        )
    return rows


def _generate_ingest_requests(rng: Random) -> list[dict[str, Any]]:
    shard_ranges = (
        (1, 4),
        (3, 9),
        (None, 6),
        (8, 14),
        (30, None),
        (9, 5),
        (-3, 2),
        (31, 2**31 - 1),
        (40, 50),
        (None, None),
    )
    rows = [
        {
            "request_id": request_id,
            "feed_id": rng.choice((1, 2)),
            "base_url": rng.choice(("https://a.example", "https://b.example/")),
            "snapshot_date": rng.choice((*ARCHIVE_DATES, None)),
            "first_shard": first_shard,
            "last_shard": last_shard,
            "requested_at": NOON + timedelta(hours=rng.choice((0, 0, 11, 12))),
        }
        for request_id, (first_shard, last_shard) in enumerate(shard_ranges * 2, 1)
    ]
    return rows + rows[:3]


def _generate_listing(
    rng: Random, responses: list[dict[str, Any]]
) -> list[dict[str, Any]]:
    rows = []
    for response in rng.sample(responses, len(responses) // 2) + [
        {**responses[-1], "file_name": make_shard_filename(13)}
    ]:
        key = f"raw/{response['snapshot_date']:year=%Y/month=%m/day=%d}/{response['file_name']}"
        key = rng.choice(
            (
                key,
                key,
                key,
                f"{key}.tmp",
                key.replace("=0", "="),
                key.replace("raw/", "processed/"),
            )
        )
        size = rng.choice((len(response["content"] or b""), 0))
        rows.append(
            {
                "feed_id": response["feed_id"],
                "object_key": key,
                "size_bytes": size,
                "modified_at": NOON,
            }
        )
    return rows + rows[:3]


def _generate_reviewed_pairs(rng: Random, record_count: int) -> list[dict[str, Any]]:
    rows = [
        {
            "pair_id": pair_id,
            "left_record_id": rng.randrange(1, record_count + 100),
            "right_record_id": rng.randrange(1, record_count + 100),
            "reviewed_on": date(2025, 12, rng.choice((20, 26, 27))),
            "same_person": rng.choice((True, False, None)),
        }
        for pair_id in range(1, 80)
    ]
    return rows + rows[:5]
