"""Tests for model quality on held-out data and for data leakage."""

from collections import Counter
from datetime import date

import pandas as pd
import pytest
from pyspark.sql.functions import col

from shardmill.plans.models.cessations import forecast_cessations, predict_cessations
from shardmill.plans.models.kinds import NAMED_KINDS, infer_missing_kinds, predict_kinds
from shardmill.plans.models.outliers import (
    company_signals,
    rank_by_anomaly_score,
    score_unusual_companies,
)
from shardmill.plans.models.person_matches import (
    TRAINING_CUTOFF,
    learn_person_matches,
    score_pairs,
)
from shardmill.plans.models.profiles import FEATURES, cluster_company_profiles
from shardmill.sources.tables import read_records, read_table
from tests.support.compare import assert_same_rows, rows_of, run_statement
from tests.support.messy_register import RECORD_DATES
from tests.support.tables import make_record, make_records_df, read_table_rows


@pytest.mark.parametrize(
    ("scale", "least_accuracy"), [("sf0.01", 0.90), ("sf0.1", 0.94)]
)
def test_person_matching_meets_min_accuracy_on_held_out_labels(
    spark, test_data, scale, least_accuracy
):
    labels = {
        row["pair_id"]: row["same_person"]
        for row in read_table_rows(test_data / scale, "reviewed_pairs")
    }
    predictions = learn_person_matches(spark, str(test_data / scale)).collect()
    is_correct = [
        row.predicted_same == labels[row.pair_id]
        for row in predictions
        if labels[row.pair_id] is not None
    ]
    assert sum(is_correct) / len(is_correct) >= least_accuracy


def test_scores_all_non_training_pairs_without_label_leakage(spark, messy_dir):
    pairs_df = read_table(spark, messy_dir, "reviewed_pairs")
    records_df = read_records(spark, messy_dir)
    predictions = rows_of(score_pairs(pairs_df, records_df))
    record_ids = {
        row["record_id"] for row in read_table_rows(messy_dir, "control_records")
    }
    expected = {
        row["pair_id"]
        for row in read_table_rows(messy_dir, "reviewed_pairs")
        if {row["left_record_id"], row["right_record_id"]} <= record_ids
        and (row["same_person"] is None or row["reviewed_on"] >= TRAINING_CUTOFF)
    }
    assert sorted(row["pair_id"] for row in predictions) == sorted(expected)
    assert all(0 <= row["match_probability"] <= 1 for row in predictions)
    flipped_labels_df = pairs_df.withColumn(
        "same_person", col("same_person") == (col("reviewed_on") < TRAINING_CUTOFF)
    )
    assert_same_rows(
        score_pairs(flipped_labels_df, records_df), predictions, tolerance=1e-6
    )


def test_match_probability_defaults_to_half_without_training_data(spark, messy_dir):
    predictions_df = score_pairs(
        read_table(spark, messy_dir, "reviewed_pairs"),
        read_records(spark, messy_dir),
        date.min,
    )
    assert {row.match_probability for row in predictions_df.collect()} == {0.5}


@pytest.mark.parametrize(("scale", "least_auc"), [("sf0.01", 0.55), ("sf0.1", 0.65)])
def test_cessation_forecast_meets_min_auc(spark, test_data, scale, least_auc):
    entries_pdf = pd.DataFrame(
        run_statement("snapshot_entries", str(test_data / scale))
    ).set_index("link")
    *_, previous_pdf, latest_pdf = (
        snapshot for _, snapshot in entries_pdf.groupby("snapshot_date")
    )
    forecast_pdf = (
        predict_cessations(spark, str(test_data / scale)).toPandas().set_index("link")
    )
    assert sorted(forecast_pdf.index) == sorted(previous_pdf[previous_pdf.active].index)

    labeled_pdf = forecast_pdf.join(latest_pdf.active, how="inner")
    num_ceased = (~labeled_pdf.active).sum()
    num_active = labeled_pdf.active.sum()
    rank_sum = labeled_pdf.cease_probability.rank()[~labeled_pdf.active].sum()
    assert (rank_sum - num_ceased * (num_ceased + 1) / 2) / (
        num_ceased * num_active
    ) >= least_auc


def test_cessation_forecast_ignores_later_snapshots(spark, messy_dir):
    records_df = read_records(spark, messy_dir)
    as_of = RECORD_DATES[-2]
    expected_df = forecast_cessations(
        records_df.where(col("snapshot_date") <= as_of), as_of
    )
    assert_same_rows(
        predict_cessations(spark, messy_dir), rows_of(expected_df), tolerance=1e-6
    )


def test_kind_classifier_meets_min_recall_per_class(spark, test_data):
    rows = infer_missing_kinds(spark, str(test_data / "sf0.1")).collect()
    label_counts = Counter(row.filed_kind for row in rows)
    correct_counts = Counter(
        row.filed_kind for row in rows if row.filed_kind == row.predicted_kind
    )
    assert label_counts[None] > 0
    assert all(correct_counts[kind] >= 0.9 * label_counts[kind] for kind in NAMED_KINDS)


def test_kind_classifier_excludes_held_out_records_from_training(spark):
    records = [
        make_record("00000002", name="Ms Al Marsh", kind="individual"),
        make_record(None, name="Alder Holdings Ltd", kind="corporate"),
        make_record("00000003", name=" ", kind=None),
        make_record("00000003", name="Mr Bo Marsh", kind=None),
        *[make_record("00000010", name="Birch Holdings Ltd", kind="legal")] * 3,
    ]
    predictions = sorted(
        map(tuple, predict_kinds(make_records_df(spark, records)).collect())
    )
    assert predictions == [
        (4, None, "individual"),
        *((record_id, "legal", "corporate") for record_id in (5, 6, 7)),
    ]


def test_clusters_explain_most_of_the_variance(spark, data_dir):
    companies_df = cluster_company_profiles(spark, data_dir)
    assert_same_rows(
        companies_df.drop("cluster"), run_statement("company_profiles", data_dir)
    )
    companies_pdf = companies_df.toPandas()
    features = companies_pdf[list(FEATURES)]
    within_cluster_sse = (
        ((features - features.groupby(companies_pdf.cluster).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse
        <= 0.35 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    assert set(companies_pdf.cluster) <= set(range(8))
    assert companies_pdf.groupby(list(FEATURES)).cluster.nunique().max() == 1


def test_synthetic_shell_company_ranks_first_with_anomaly_reasons(spark):
    majority_shares = {"natures_of_control": ["shares-75-to-100"]}
    short_tenure = {"notified_on": "2025-10-01", "ceased_on": "2025-10-20"}
    normal_records = [
        make_record(f"{i:08d}", f"/{i}", kind="individual", **majority_shares)
        for i in range(40)
    ]
    shell_records = [
        make_record("SHELL001", f"/firm/{i}", kind="corporate", **majority_shares)
        for i in range(2)
    ]
    shell_records += [
        make_record("SHELL001", f"/gone/{i}", kind="individual", **short_tenure)
        for i in range(3)
    ]
    ranked_df = rank_by_anomaly_score(
        company_signals(make_records_df(spark, normal_records + shell_records))
    )
    top_row, *other_rows = ranked_df.orderBy("review_rank").collect()
    assert (
        top_row.company_number,
        top_row.review_rank,
        top_row.excess_shares,
        top_row.short_spells,
    ) == ("SHELL001", 1, 50, 3)
    assert (
        top_row.reasons
        == "active_controllers,excess_shares,opaque_controllers,recent_cessations,short_spells"
    )
    assert {(row.review_rank, row.score, row.reasons) for row in other_rows} == {
        (2, 0.0, "")
    }


def test_ranks_all_companies_by_anomaly_score(spark, data_dir):
    ranked_pdf = score_unusual_companies(spark, data_dir).toPandas()
    companies = run_statement("company_profiles", data_dir)
    assert sorted(ranked_pdf.company_number) == sorted(
        row["company_number"] for row in companies
    )
    assert (
        ranked_pdf.review_rank == ranked_pdf.score.rank(method="min", ascending=False)
    ).all()
