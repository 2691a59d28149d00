import pytest

from tessera.plans import cleaning
from tests.compare import assert_same

CASES = [
    (cleaning.clean_members, cleaning.CLEAN_MEMBERS_SQL),
    (cleaning.clean_branches, cleaning.CLEAN_BRANCHES_SQL),
    (cleaning.clean_transactions, cleaning.CLEAN_TRANSACTIONS_SQL),
    (cleaning.income_bands, cleaning.INCOME_BANDS_SQL),
    (cleaning.parse_locale_amounts, cleaning.PARSE_LOCALE_AMOUNTS_SQL),
    (cleaning.parse_day_first_timestamps, cleaning.PARSE_DAY_FIRST_TIMESTAMPS_SQL),
    (cleaning.parse_day_first_dates, cleaning.PARSE_DAY_FIRST_DATES_SQL),
    (cleaning.normalize_modality, cleaning.NORMALIZE_MODALITY_SQL),
    (cleaning.pad_cooperative_codes, cleaning.PAD_COOPERATIVE_CODES_SQL),
    (cleaning.invalid_modality_count, cleaning.INVALID_MODALITY_COUNT_SQL),
    (cleaning.member_duplicate_report, cleaning.MEMBER_DUPLICATE_REPORT_SQL),
    (cleaning.branch_name_conflicts, cleaning.BRANCH_NAME_CONFLICTS_SQL),
    (cleaning.check_duplicate_keys, cleaning.CHECK_DUPLICATE_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, duck, sf001, job, sql):
    assert_same(job(spark, sf001), duck, sql)
