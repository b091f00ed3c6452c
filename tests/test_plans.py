"""Every batch job plans to JVM operators only: no Python UDF or pandas evaluation node."""

import pytest

from contactflow.plans import history, insights, landing, leads, quality, stages
from tests.oracle import data_dir

JOBS = [
    leads.normalized_contacts,
    leads.flattened_customers,
    leads.merged_leads,
    leads.lead_overlap_counts,
    leads.normalized_email_merge,
    leads.missed_case_matches,
    landing.api_response_quarantine,
    landing.dedup_landed_pages,
    stages.contact_attribute_resolution,
    stages.address_lookup_join,
    quality.contact_column_profile,
    quality.slot_usage_profile,
    quality.contact_record_quarantine,
    quality.customers_without_main_office,
    history.latest_contact_versions,
    history.contact_history_intervals,
    history.consent_changes,
    history.do_not_call_list,
    history.suppressed_customers,
    insights.email_domain_counts,
    insights.shared_mailboxes,
    insights.phone_digit_matches,
    insights.name_postal_candidates,
    insights.approx_company_size_quantiles,
]

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_job_runs_without_python_operators(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in PYTHON_NODES if n in plan]


def test_command_line_lists_every_job():
    from contactflow.__main__ import available_jobs

    jobs = available_jobs()
    assert {"merged_leads", "normalized_contacts", "consolidate_leads_run", "stream_contact_landing"} <= set(jobs)
    assert len(jobs) >= 60
