"""Batch plans stay on the JVM: no Python evaluation, no cartesian products,
and the log scan reads only the needed columns with its file filter pushed."""

import pytest

from faultscope.plans import collection, events_table, fleet, history, logs, report, store

JOBS = [logs.fault_events, logs.incident_downtime, logs.resume_candidates, logs.log_parse_quality,
        fleet.cause_cooccurrence, fleet.outage_episodes, fleet.fault_recurrence_24h,
        history.downtime_estimates, history.estimate_holdout, store.incident_estimates,
        store.incident_upsert, collection.log_type_selection, events_table.events_downtime_estimates,
        report.fleet_downtime_report]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian(spark, small, job):
    text = plan_text(job(spark, small))
    for op in FORBIDDEN:
        assert op not in text


def test_log_scan_is_pruned_and_filtered(spark, small):
    text = plan_text(logs.fault_events(spark, small))
    assert "PushedFilters: [Or(StringEndsWith(file_name,.log),StringContains(file_name,treatment))" in text
    assert "ReadSchema: struct<asset_id:string,file_name:string,line_no:bigint,fetched_at:timestamp_ntz,line:string>" in text


def test_history_scan_reads_only_needed_columns(spark, small):
    text = plan_text(history.history_series_summary(spark, small))
    assert "ReadSchema: struct<asset_id:string,file_name:string,date_text:string,downtime_text:string>" in text
