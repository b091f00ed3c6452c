import pytest

from contactflow.plans import quality, stages
from tests.oracle import assert_same_rows, data_dir

CASES = [
    (stages.contact_field_projection, stages.CONTACT_FIELD_PROJECTION_SQL),
    (stages.phone_consent_filter, stages.PHONE_CONSENT_FILTER_SQL),
    (stages.main_office_bridge_rows, stages.MAIN_OFFICE_BRIDGE_ROWS_SQL),
    (stages.customer_bridge_join, stages.CUSTOMER_BRIDGE_JOIN_SQL),
    (stages.address_lookup_join, stages.ADDRESS_LOOKUP_JOIN_SQL),
    (stages.contact_attribute_resolution, stages.CONTACT_ATTRIBUTE_RESOLUTION_SQL),
    (quality.contact_column_profile, quality.CONTACT_COLUMN_PROFILE_SQL),
    (quality.slot_usage_profile, quality.SLOT_USAGE_PROFILE_SQL),
    (quality.createdon_format_check, quality.CREATEDON_FORMAT_CHECK_SQL),
    (quality.contact_record_quarantine, quality.CONTACT_RECORD_QUARANTINE_SQL),
    (quality.unreachable_contacts, quality.UNREACHABLE_CONTACTS_SQL),
    (quality.duplicate_landed_rows, quality.DUPLICATE_LANDED_ROWS_SQL),
    (quality.address_type_variants, quality.ADDRESS_TYPE_VARIANTS_SQL),
    (quality.orphan_bridge_rows, quality.ORPHAN_BRIDGE_ROWS_SQL),
    (quality.customers_without_main_office, quality.CUSTOMERS_WITHOUT_MAIN_OFFICE_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, dataset, job, sql):
    d = data_dir(dataset)
    assert_same_rows(job(spark, d), sql, d)
