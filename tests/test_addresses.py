"""Tests for address standardization. All addresses are synthetic."""

from shardmill.plans.matching.addresses import (
    ADDRESS_PARTS,
    standardize,
    standardize_addresses,
)
from tests.support.tables import make_record, make_records_df, read_table_rows

RAW_ADDRESS = {
    "premises": "1-3",
    "address_line_1": "St Ann's Road",
    "locality": "Northby",
    "postal_code": "ZZ1 1ZZ",
}
STANDARDIZED_ADDRESS = "1-3 ST ANNS ROAD, NORTHBY, ZZ1 1ZZ"


def addresses_of(spark, raw_addresses):
    records_df = make_records_df(
        spark, [make_record("00000001", address=address) for address in raw_addresses]
    )
    return [
        row.address for row in standardize(records_df).orderBy("record_id").collect()
    ]


def test_spelling_variants_standardize_to_same_address(spark):
    variants = [
        {},
        {"address_line_1": " ST. ANNS  RD ", "premises": "1 - 3"},
        {"postal_code": "zz11zz", "premises": "# 1\N{EN DASH}3\N{NO-BREAK SPACE}"},
        {"postal_code": " "},
        {"locality": "N/A"},
        {"locality": "Nortby"},
        {"country": " tilidria"},
    ]
    assert set(
        addresses_of(spark, [RAW_ADDRESS | variant for variant in variants])
    ) == {f"{STANDARDIZED_ADDRESS}, TILIDRIA"}


def test_distinct_addresses_are_not_merged(spark):
    variants = [{}, {"premises": "13"}, {"address_line_2": "Floor 2"}]
    variants += [{"postal_code": "ZZ9 9ZZ"}, {"postal_code": None}]
    assert addresses_of(spark, [RAW_ADDRESS | variant for variant in variants]) == [
        STANDARDIZED_ADDRESS,
        "13 ST ANNS ROAD, NORTHBY, ZZ1 1ZZ",
        "1-3 ST ANNS ROAD, FLOOR 2, NORTHBY, ZZ1 1ZZ",
        "1-3 ST ANNS ROAD, NORTHBY, ZZ9 9ZZ",
        "1-3 ST ANNS ROAD, NORTHBY",
    ]


def test_normalizes_street_typos_directions_and_floors_without_false_merges(spark):
    variants_by_address = {
        "1 HIGH STREET": [
            ("1", "High Street", None),
            ("1", "Hihg Street", None),
            ("1", "High Stret", None),
        ]
        * 2
        + [("1", "High St", None)],
        "2 HIHG STREET": [("2", "Hihg Street", None)],
        "1 HILL STREET": [("1", "Hill Street", None)],
        "1 HIGH STREET NORTH": [
            ("1", "High St North", None),
            ("1", "High Street N", None),
        ],
        "3 BLOCK A MILL LANE": [("3", "Block A, Mill Ln", None)] * 2,
        "3 BLOCK B MILL LANE": [("3", "Block B, Mill Ln", None)],
        "4 MILL LANE, FLOOR 2": [
            ("4", "Mill Lane", floor)
            for floor in ("2nd Floor", "Floor 2", "Second Flr")
        ],
        "4 MILL LANE, FLOOR 3": [("4", "Mill Lane", "3rd floor")],
        "4 MILL LANE, FLAT 3": [
            ("4", "Mill Lane", unit) for unit in ("Apt. No. 3", "Flat3")
        ],
    }
    expected = [
        f"{address}, ZZ1 1ZZ"
        for address, variants in variants_by_address.items()
        for _ in variants
    ]
    raw_addresses = [
        dict(zip(ADDRESS_PARTS, parts, strict=False))
        for variants in variants_by_address.values()
        for parts in variants
    ]
    assert (
        addresses_of(
            spark, [address | {"postal_code": "ZZ1 1ZZ"} for address in raw_addresses]
        )
        == expected
    )


def test_placeholders_become_null_and_non_latin_addresses_are_preserved(spark):
    raw_addresses = [
        None,
        {},
        {"locality": "\\N", "country": "NULL"},
        {"locality": "Фарартх"},
    ]
    assert addresses_of(spark, raw_addresses) == [None, None, None, "ФАРАРТХ"]


def test_preserves_all_records_and_maps_raw_addresses_many_to_one(spark, data_dir):
    records = read_table_rows(data_dir, "control_records")
    raw_addresses = {
        row["record_id"]: (row["data"] or {}).get("address") or {} for row in records
    }
    rows = standardize_addresses(spark, data_dir).collect()
    assert sorted(row.record_id for row in rows) == sorted(raw_addresses)
    pairs = {
        (tuple(map(raw_addresses[row.record_id].get, ADDRESS_PARTS)), row.address_id)
        for row in rows
    }
    assert len(dict(pairs)) == len(pairs) > len({address_id for _, address_id in pairs})
