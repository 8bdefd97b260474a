"""Tests for load step definitions, execution order and audit logging."""

import time
from dataclasses import replace

import pytest

from gridhouse.plans.audit import AuditTable
from gridhouse.plans.steps import PlanError, PreparedStep, Step, StepFailed, run_steps
from gridhouse.sources.landing import Landing
from gridhouse.vault.loader import load_vault
from gridhouse.vault.mappings import ALL_MAPPINGS, OCCURRENCE_TYPE, STATE
from tests.support import noon, collect_rows


def step(name, order, build_df, needs=()):
    def prepare(warehouse):
        return PreparedStep(
            [warehouse.stage(name, build_df(warehouse))], rows_processed=order
        )

    return Step(name, order, "source", [name], prepare, needs)


def numbers(warehouse):
    return warehouse.spark.range(2)


def test_mappings_define_34_tables_in_13_steps():
    assert [mapping.order for mapping in ALL_MAPPINGS] == list(range(10, 140, 10))
    prefixes = [
        table.partition("_")[0] for mapping in ALL_MAPPINGS for table in mapping.tables
    ]
    assert [prefixes.count(prefix) for prefix in ("hub", "link", "sat")] == [8, 9, 17]


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"name": STATE.name}, "more than once: name state"),
        ({"order": STATE.order}, "more than once: order 10"),
        ({"targets": STATE.targets}, "more than once: hub_state"),
        ({"targets": []}, "needs a name, an order, a source and targets"),
        ({"source": None}, "needs a name, an order, a source and targets"),
        ({"name": "../elsewhere"}, "not a plain lower-case name"),
        ({"business_key": None}, "no business key"),
        ({"waits": True}, "no lookup to wait for"),
    ],
)
def test_invalid_mappings_are_rejected_before_any_write(
    spark, tmp_path, warehouse, change, message
):
    mappings = [STATE, replace(OCCURRENCE_TYPE, **change)]
    with pytest.raises(PlanError, match=message):
        load_vault(Landing(spark, str(tmp_path)), warehouse, mappings)
    assert list(tmp_path.iterdir()) == []


def test_step_can_read_upstream_tables(warehouse):
    def double_ids(snapshot):
        return snapshot.read("plain").selectExpr("2 * id AS id")

    downstream_step = step("doubled", 20, double_ids, needs=["plain"])
    run_steps(warehouse, "test", [downstream_step, step("plain", 10, numbers)], noon(1))
    assert collect_rows(warehouse.read("doubled")) == [(0,), (2,)]
    columns = (
        "step_order",
        "status",
        "rows_processed",
        "extracted_at",
        "started_at < ended_at",
    )
    assert collect_rows(AuditTable(warehouse).read(), *columns) == [
        (10, "SUCCESS", 10, noon(1), True),
        (20, "SUCCESS", 20, noon(1), True),
    ]


def test_steps_after_failure_are_not_published(warehouse):
    def fail(_):
        raise RuntimeError("x" * 9000)

    steps = [
        step("early", 10, numbers),
        step("broken", 20, fail),
        step("late", 30, numbers),
    ]
    with pytest.raises(StepFailed, match="broken"):
        run_steps(warehouse, "test", steps, None)
    assert warehouse.tables == ["early"]
    assert collect_rows(
        AuditTable(warehouse).read(), "step", "status", "length(error_message)"
    ) == [
        ("broken", "FAILED", 4000),
        ("early", "SUCCESS", None),
    ]


def test_audit_table_starts_empty(warehouse):
    assert AuditTable(warehouse).latest_runs().isEmpty()


def test_failure_cancels_jobs_of_later_steps(warehouse):
    def fail(_):
        time.sleep(1)
        raise RuntimeError

    def build_slow_df(snapshot):
        sleep_expr = "java_method('java.lang.Thread', 'sleep', id + 100) AS nap"
        return snapshot.spark.range(0, 3000, 1, 1).selectExpr(sleep_expr)

    start_time = time.monotonic()
    with pytest.raises(StepFailed, match="broken"):
        run_steps(
            warehouse,
            "test",
            [step("broken", 10, fail), step("slow", 20, build_slow_df)],
            None,
        )
    assert time.monotonic() - start_time < 60
