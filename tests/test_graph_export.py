"""Tests for exporting the node and edge tables. All records are synthetic."""

from datetime import date

import pytest

from shardmill.plans.ownership.export import (
    DanglingEdgeError,
    validate_edge_endpoints,
    export_graph,
)
from tests.support.tables import make_record, make_records_df

INDIVIDUAL_FIELDS = {
    "kind": "individual",
    "name_elements": {"surname": "Ash ", "forename": "AL"},
}
BIRTH_DATE_FIELDS = {"date_of_birth": {"month": 6, "year": 2000}}
PERSON_NODE_ID = "person:ash|al|2000|6"


def make_corporate_record(company_number, link, name):
    return make_record(
        company_number,
        link,
        kind="corporate",
        name=name,
        identification={"registration_number": "1"},
    )


def test_export_merges_entries_into_edges_between_named_nodes(spark, tmp_path):
    records = [
        make_record("00000001", "a", kind="statement"),
        make_record(
            "00000001",
            "a",
            name="b",
            notified_on="2020-2-3",
            natures_of_control=["v", None, "v"],
            **INDIVIDUAL_FIELDS,
            **BIRTH_DATE_FIELDS,
        ),
        make_record(
            "00000001",
            "b",
            name="b",
            notified_on="2019",
            ceased=True,
            natures_of_control=["V"],
            **INDIVIDUAL_FIELDS,
            **BIRTH_DATE_FIELDS,
        ),
        make_record(
            "2",
            "c",
            name="a",
            ceased_on="soon",
            **INDIVIDUAL_FIELDS,
            **BIRTH_DATE_FIELDS,
        ),
        make_record("2", "unborn", **INDIVIDUAL_FIELDS),
        make_corporate_record("00000001", "d", "one"),
        make_corporate_record("00000001", "e", "One"),
        make_corporate_record(None, "no company", "one"),
        make_record("3", "no controller", kind="exemption"),
        make_record("4", "earlier", date(2025, 1, 1), kind="legal"),
    ]
    nodes_df, edges_df = export_graph(make_records_df(spark, records), str(tmp_path))
    assert sorted(map(tuple, nodes_df.collect())) == [
        ("company:00000001", "One", "company"),
        ("company:2", None, "company"),
        ("entry:unborn", None, "entry"),
        (PERSON_NODE_ID, "b", "person"),
    ]
    assert sorted(map(tuple, edges_df.drop("source_type").collect())) == [
        ("company:00000001", "company:00000001", 2, True, None, []),
        ("entry:unborn", "company:2", 1, True, None, []),
        (PERSON_NODE_ID, "company:00000001", 2, True, date(2020, 2, 3), ["V", "v"]),
        (PERSON_NODE_ID, "company:2", 1, False, None, []),
    ]
    with pytest.raises(DanglingEdgeError, match="company:2"):
        validate_edge_endpoints(nodes_df.filter("node_id != 'company:2'"), edges_df)


def test_rerun_removes_stale_node_and_edge_types(spark, tmp_path):
    export_graph(
        make_records_df(
            spark, [make_record("1", "a", **INDIVIDUAL_FIELDS, **BIRTH_DATE_FIELDS)]
        ),
        str(tmp_path),
    )
    export_graph(
        make_records_df(spark, [make_record("2", "b", kind="legal")]), str(tmp_path)
    )
    assert sorted(
        row.node_id for row in spark.read.parquet(f"{tmp_path}/nodes").collect()
    ) == ["company:2", "entry:b"]
    assert [
        row.source_id for row in spark.read.parquet(f"{tmp_path}/edges").collect()
    ] == ["entry:b"]
