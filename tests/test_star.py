import pytest
from pyspark.sql import functions as F

from tessera.plans import reports, star
from tessera.sources.warehouse import Warehouse
from tests.compare import assert_same

CASES = [
    (star.fact_transactions, star.FACT_TRANSACTIONS_SQL),
    (star.fact_exclusions_by_reason, star.FACT_EXCLUSIONS_BY_REASON_SQL),
    (star.dim_calendar_staged_years, star.DIM_CALENDAR_STAGED_YEARS_SQL),
    (star.dim_branch, star.DIM_BRANCH_SQL),
    (star.dim_card, star.DIM_CARD_SQL),
    (star.dim_city, star.DIM_CITY_SQL),
    (star.dim_member, star.DIM_MEMBER_SQL),
    (star.member_dim_changes, star.MEMBER_DIM_CHANGES_SQL),
    (reports.volume_by_cooperative_month, reports.VOLUME_BY_COOPERATIVE_MONTH_SQL),
    (reports.average_ticket_by_band, reports.AVERAGE_TICKET_BY_BAND_SQL),
    (reports.volume_by_city_month, reports.VOLUME_BY_CITY_MONTH_SQL),
    (reports.volume_by_branch_month, reports.VOLUME_BY_BRANCH_MONTH_SQL),
    (reports.daily_volume_by_modality, reports.DAILY_VOLUME_BY_MODALITY_SQL),
    (reports.card_reissues, reports.CARD_REISSUES_SQL),
    (reports.distinct_members_by_cooperative_month, reports.DISTINCT_MEMBERS_BY_COOPERATIVE_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, duck, sf001, job, sql):
    assert_same(job(spark, sf001), duck, sql)


def test_star_reload_keeps_keys_and_counts(spark, sf0001):
    wh = Warehouse.fresh(spark, "test-star")
    first = sorted(star.star_load(spark, sf0001, warehouse=wh).collect())
    keys = sorted(wh.read("dim_associado").select("num_cpf_cnpj", "sk_associado").collect())
    second = sorted(star.star_load(spark, sf0001, warehouse=wh).collect())
    assert first == second
    assert keys == sorted(wh.read("dim_associado").select("num_cpf_cnpj", "sk_associado").collect())
    sks = wh.read("dim_associado").select("sk_associado")
    assert sks.count() == sks.distinct().count()


def test_only_loaded_months_of_the_fact_are_read(spark, sf0001):
    wh = Warehouse.fresh(spark, "test-months")
    star.star_load(spark, sf0001, warehouse=wh)
    new = spark.sql("SELECT TIMESTAMP_NTZ '2025-03-09 10:00:00' AS dat_transacao")
    rows = star.same_months(wh.read("fct_transacoes"), new)
    assert {str(r.mes) for r in rows.select("mes").distinct().collect()} == {"2025-03-01"}
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "2025-03-01" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_exact_rounded_mean_avoids_double_rounding(spark):
    # 10,000 amounts of 0.01 and 10,001 of 0.00: the exact mean is just under 0.005.
    df = spark.createDataFrame([(100.00 / 1, 20001)], "v double, n long").select(
        F.lit("100.00").cast("decimal(25,2)").alias("v"), F.col("n"))
    got = df.select(reports.exact_rounded_mean(F.col("v"), F.col("n"))).first()[0]
    assert str(got) == "0.00"
    neg = spark.range(1).select(reports.exact_rounded_mean(F.lit("-0.05").cast("decimal(25,2)"), F.lit(2)))
    assert str(neg.first()[0]) == "-0.03"
