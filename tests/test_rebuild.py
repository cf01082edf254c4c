"""Stored stages are reused while their input rows stay, and rebuilt when rows arrive."""

import tempfile
from panelcast.plans.workload import Workload
from panelcast.sources import TableStore


def new_store() -> TableStore:
    return TableStore(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_report_is_written_before_a_stop(spark, data_root):
    from panelcast.operators.quality import QualityError
    from panelcast.plans.panel import build_panel

    wl = Workload(spark, f"{data_root}/sf0.001", new_store())
    report = build_panel(wl, stop_checks=()) and wl.store.read(spark, "panel_quality")
    failed = {r.instrument_id: r.checks for r in wl.store.read(spark, "panel_failures").collect()}
    errors = report.where("severity = 'error' AND NOT passed").collect()
    assert {(i, c) for i, checks in failed.items() for c in checks} == {(r.instrument_id, r.check) for r in errors} != set()

    stopped = Workload(spark, f"{data_root}/sf0.001", new_store())
    try:
        build_panel(stopped, stop_checks=None)
        raise AssertionError("the failed checks did not stop the job")
    except QualityError:
        assert stopped.store.exists(spark, "panel_quality") and not stopped.store.exists(spark, "panel")
