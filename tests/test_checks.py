import pytest

from tessera.plans import checks, cleaning
from tests.compare import assert_same

CASES = [
    (checks.check_required_columns, checks.CHECK_REQUIRED_COLUMNS_SQL),
    (checks.check_orphan_references, checks.CHECK_ORPHAN_REFERENCES_SQL),
    (checks.check_modality_domain, checks.CHECK_MODALITY_DOMAIN_SQL),
    (checks.check_value_bounds, checks.CHECK_VALUE_BOUNDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, duck, sf001, job, sql):
    assert_same(job(spark, sf001), duck, sql)


def test_wide_sql_variants_differ_from_stored_ones():
    assert checks._MEMBERS_WIDE_SQL != cleaning.CLEAN_MEMBERS_SQL
    assert checks._BRANCHES_WIDE_SQL != cleaning.CLEAN_BRANCHES_SQL
