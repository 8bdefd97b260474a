"""Reports on a refreshed, persisted galaxy schema match their specifications."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest
from gridhouse.galaxy.facts import GENERATION
from gridhouse.reports.estimates import QUANTILE_MEASURES
from gridhouse.reports.monitoring import area_restricted_monitoring
from tests.support import DuckDbReference, day, parametrize_folders, collect_rows

PARAMETERS = {
    "assets_as_of_date": [day(7)],
    "area_restricted_monitoring": [["Coast", "Delta"]],
}


@parametrize_folders("approx_telemetry_quantiles", "messy_dir", "training_dir")
def test_approx_quantiles_are_within_rank_error_tolerance(folder, answer):
    groups = defaultdict(list)
    for measure in QUANTILE_MEASURES:
        columns = f"reading_timestamp::DATE, {measure}::DOUBLE"
        for reading_date, value in DuckDbReference(folder).select(
            columns, "current_measurements"
        ):
            if value is not None:
                groups[reading_date, measure].append(value)

    estimates = collect_rows(answer)
    assert [row[:2] for row in estimates] == sorted(groups)
    for reading_date, measure, count, *quantiles in estimates:
        values = sorted(groups[reading_date, measure])
        tolerance = 0.001 * count + 1
        assert count == len(values)
        for probability, estimate in zip((0.01, 0.5, 0.99), quantiles):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


@parametrize_folders("approx_reporting_coverage", "messy_dir", "training_dir")
def test_approx_coverage_is_within_five_percent(folder, answer):
    exact = {
        row[:3]: row[3:]
        for row in DuckDbReference(folder).select("*", "exact_reporting_coverage")
    }
    estimated = {row[:3]: row[3:] for row in collect_rows(answer)}
    assert estimated.keys() == exact.keys()
    for period, metrics in exact.items():
        assert estimated[period] == pytest.approx(metrics, rel=0.05, abs=2)
