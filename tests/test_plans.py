"""Check physical plan properties that queries rely on to scale."""

import pytest

from tallyflow.plans.inbox.inference import csv_type_inference
from tallyflow.plans.population.inputs import distinct_names
from tallyflow.plans.population.people import synthetic_population, weighted_population
from tallyflow.plans.population.replay import replayable_country_report
from tallyflow.plans.records.samples import country_quota_sample, record_sample
from tallyflow.plans.records.views import placed_records, read_records, records_preview
from tallyflow.plans.reports.breakdowns import top_names_per_country
from tallyflow.plans.reports.country import asof_report_backfill
from tallyflow.plans.reports.pivots import attach_medicine_counts, medicine_pivot
from tallyflow.plans.reports.tallies import count_by_country
from tallyflow.plans.store.history import store_restore
from tallyflow.streaming.reports import stream_country_counts
from tests.support import count_plan_nodes, capture_plan


@pytest.mark.parametrize(
    "query",
    [
        synthetic_population,
        weighted_population,
        replayable_country_report,
        asof_report_backfill,
        store_restore,
        csv_type_inference,
    ],
)
def test_fan_out_queries_use_only_equi_joins_and_no_python_udfs(
    spark, small_dir, capsys, query
):
    plan = capture_plan(query(spark, small_dir), capsys)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoop", "EvalPython", "InPandas")
        if node in plan
    ]


def test_country_report_uses_single_pruned_scan_without_join(spark, small_dir, capsys):
    plan = capture_plan(count_by_country(read_records(spark, small_dir)), capsys)
    assert count_plan_nodes(plan, "Scan") == 1 and "Join" not in plan
    assert (
        "ReadSchema: struct<continent:string,country:string,status:string,med_count:string>"
        in plan
    )


def test_first_stage_uses_hash_aggregate_without_sort(spark, small_dir, capsys):
    for df in (
        distinct_names(spark, small_dir),
        stream_country_counts(read_records(spark, small_dir)),
    ):
        first_stage = (
            capture_plan(df, capsys).split("\n\n")[0].rpartition("Exchange")[2]
        )
        assert "HashAggregate" in first_stage and "Sort" not in first_stage


def test_pivot_shuffles_once(spark, small_dir, capsys):
    assert (
        count_plan_nodes(
            capture_plan(medicine_pivot(spark, small_dir), capsys), "Exchange"
        )
        == 1
    )


def test_attaching_counts_does_not_shuffle_records(spark, small_dir, capsys):
    assert (
        count_plan_nodes(
            capture_plan(attach_medicine_counts(spark, small_dir), capsys), "Exchange"
        )
        == 0
    )


def test_sample_shuffles_only_duplicate_records(spark, small_dir, capsys):
    plan_tree = capture_plan(record_sample(spark, small_dir), capsys).split("\n\n")[0]
    unique_branch, duplicate_branch = plan_tree.split("\n   +- ")
    assert "- Exchange" not in unique_branch and duplicate_branch.rindex(
        "- Exchange"
    ) < duplicate_branch.index("BroadcastHashJoin")


def test_not_null_filter_is_pushed_down_to_scan(spark, small_dir, capsys):
    assert "PushedFilters: [IsNotNull(continent)]" in capture_plan(
        placed_records(spark, small_dir), capsys
    )


def test_preview_prefilters_by_id_and_avoids_global_sort(spark, small_dir, capsys):
    plan = capture_plan(records_preview(spark, small_dir), capsys)
    assert count_plan_nodes(plan, "TakeOrderedAndProject") == 2
    assert count_plan_nodes(plan, "Exchange") == count_plan_nodes(plan, "Sort") == 0
    assert (
        "ReadSchema: struct<record_id:bigint>" in plan
        and "LessThanOrEqual(record_id" in plan
    )


@pytest.mark.parametrize("query", [top_names_per_country, country_quota_sample])
def test_partial_window_group_limit_runs_before_shuffle(
    spark, small_dir, capsys, query
):
    plan = capture_plan(query(spark, small_dir), capsys)
    assert count_plan_nodes(plan, "WindowGroupLimit") == 2 and "Partial" in plan
