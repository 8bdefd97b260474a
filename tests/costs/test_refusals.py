"""Only records with out-of-order dates are checked for backdated changes."""

from gridhouse.operators.history import find_backdated_deliveries
from tests.support import collect_rows, collect_stage_metrics


def test_prefilter_finds_same_rejected_rows_with_smaller_shuffle(spark):
    def make_extract_df(extracted_at, start_offset_expr):
        return spark.range(5000).selectExpr(
            "sha2(string(id), 256) AS key",
            f"{extracted_at} AS extracted_at",
            f"date_add(DATE '2026-01-01', {start_offset_expr}) AS start_date",
            f"sha2(concat(id, '/{extracted_at}'), 256) AS hash_diff",
        )

    stored_df = make_extract_df(1, "if(id = 0, NULL, 10)").selectExpr(
        "*", "date(NULL) AS end_date"
    )
    deliveries_df = make_extract_df(
        2, "CASE id WHEN 1 THEN 5 WHEN 2 THEN NULL ELSE 20 END"
    ).union(make_extract_df(3, "if(id = 3, 15, 20)"))

    def collect_rejects_with_shuffle_bytes(prefilter):
        rejected_df = find_backdated_deliveries(
            stored_df, deliveries_df, "key", screen=prefilter
        )
        rows = []
        shuffle_bytes = collect_stage_metrics(
            spark, lambda: rows.extend(collect_rows(rejected_df)), "shuffleWriteBytes"
        )
        return rows, sum(shuffle_bytes)

    (expected, baseline_bytes), (actual, prefiltered_bytes) = (
        collect_rejects_with_shuffle_bytes(False),
        collect_rejects_with_shuffle_bytes(True),
    )
    assert actual == expected and len(actual) == 5
    assert prefiltered_bytes < baseline_bytes / 3
