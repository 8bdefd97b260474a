"""Tests for column pruning, predicate pushdown and shuffle counts on large tables."""

import re

import pytest

from gridhouse.galaxy.dimensions import STATES, build_asset_history
from gridhouse.galaxy.facts import MONITORING
from gridhouse.galaxy.readers import LiveGalaxy
from gridhouse.reports import monitoring
from gridhouse.reports.queries import frequency_compliance
from gridhouse.sources.assets import ALL_KINDS, PLANT, SUBSTATION
from gridhouse.sources.landing import Landing
from gridhouse.specifications import load_specification
from gridhouse.vault.mappings import MEASUREMENT
from gridhouse.vault.readers import LiveVault
from tests.messy_grid import EXTRACTS
from tests.support import (
    DuckDbReference,
    day,
    get_physical_plan,
    settings,
    shuffle_keys,
)


def find_table_scan(spark, df, table_name):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        return next(
            line
            for line in get_physical_plan(df).splitlines()
            if f"{table_name}.parquet" in line
        )


@pytest.mark.parametrize("kinds", [[PLANT], ALL_KINDS], ids=["one kind", "all kinds"])
def test_asset_history_shuffles_once_excluding_lookups(spark, messy_dir, kinds):
    history_df = build_asset_history(LiveVault(Landing(spark, messy_dir)), kinds)
    assert [key for key in shuffle_keys(history_df) if key != "id"] == ["hash_key"]


def test_minute_grain_fact_shuffles_once(spark, messy_dir):
    assert len(shuffle_keys(LiveGalaxy.over(spark, messy_dir).fact(MONITORING))) == 1


def test_fact_matches_specification_when_skewed_keys_are_isolated(
    spark_at_scale, sample_dir
):
    fact_df = LiveGalaxy.over(spark_at_scale, sample_dir).fact(
        MONITORING, with_states=True
    )
    assert "LeftAnti" in get_physical_plan(fact_df)
    reference_sql = load_specification(MONITORING.name)
    DuckDbReference(sample_dir).assert_states(
        reference_sql, MONITORING.readable_form(fact_df)
    )


def test_report_prunes_unused_measure_columns(spark, messy_dir):
    scan = find_table_scan(spark, frequency_compliance(spark, messy_dir), "measurement")
    columns = re.findall(r"(\w+):", scan.partition("ReadSchema: struct")[2])
    assert columns == [
        "asset_type",
        "asset_id",
        MONITORING.moment,
        "frequency_hz",
        "extracted_at",
    ]


def test_extract_filter_is_pushed_down_to_scan(spark, messy_dir):
    df = MEASUREMENT.deliveries(Landing(spark, messy_dir).until(EXTRACTS[0]))
    pushed_filters = find_table_scan(spark, df, "measurement").partition(
        "PushedFilters"
    )[2]
    assert (
        "LessThanOrEqual(extracted_at" in pushed_filters
        and "In(asset_type" in pushed_filters
    )


@pytest.mark.parametrize(("session", "scans"), [("spark", 1), ("spark_at_scale", 2)])
def test_readings_are_filtered_by_area_before_any_shuffle(
    request, messy_dir, session, scans
):
    galaxy = LiveGalaxy.over(request.getfixturevalue(session), messy_dir)
    plan_lines = get_physical_plan(
        monitoring.area_restricted_monitoring(galaxy, [first_control_area(galaxy)])
    ).splitlines()
    reading_indices = [
        i for i, line in enumerate(plan_lines) if "reading_timestamp#" in line
    ]
    scan_indices = [i for i in reading_indices if "FileScan" in plan_lines[i]]
    assert len(scan_indices) == scans
    for i in scan_indices:
        downstream_ops = (
            line
            for line in reversed(plan_lines[:i])
            if "Join" in line or "Exchange" in line
        )
        assert "LeftSemi" in next(downstream_ops)


def first_control_area(galaxy):
    return galaxy.entries(STATES).selectExpr("min(control_area)").first()[0]


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_assets_are_filtered_before_history_is_built(request, messy_dir, session):
    galaxy = LiveGalaxy.over(request.getfixturevalue(session), messy_dir)
    plan = get_physical_plan(galaxy.current_versions(PLANT, ["P1", "P2"]))
    post_shuffle_plan, _, pre_shuffle_plan = plan.partition(
        "Exchange hashpartitioning(hash_key"
    )
    assert " IN (" in pre_shuffle_plan and " IN (" not in post_shuffle_plan
