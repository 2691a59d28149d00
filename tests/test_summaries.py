import pytest
from pyspark.sql import functions as F

from tessera.plans import cleaning, reports, star
from tessera.sources.feeds import Feeds


def test_approx_distinct_within_error(spark, sf001):
    exact = reports.distinct_members_by_cooperative_month(spark, sf001)
    approx = reports.approx_distinct_members_by_cooperative_month(spark, sf001)
    e = {(r[0], r[1]): (r[2], r[3]) for r in exact.collect()}
    a = {(r[0], r[1]): (r[2], r[3]) for r in approx.collect()}
    assert e.keys() == a.keys()
    for i in (0, 1):
        errors = [abs(a[k][i] - e[k][i]) / max(e[k][i], 1) for k in e]
        assert max(errors) <= 0.15
        assert sum(err <= 0.05 for err in errors) >= 0.95 * len(errors)


def test_approx_distinct_of_small_and_large_groups(spark):
    sizes = {"0001": 1, "0002": 10, "0003": 1500, "0004": 100_000}
    staged = spark.range(100_000).select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.lit(n).alias("n")) for k, n in sizes.items()])).alias("g"),
        "id",
    ).select(F.col("g.k").alias("cod_cooperativa"), F.lit("2025-01-01").cast("date").alias("mes"),
             (F.col("id") % F.col("g.n")).cast("string").alias("num_cpf_cnpj"), F.col("id").alias("num_plastico"))
    for row in reports.build_distinct_members(staged, approximate=True).collect():
        expected = sizes[row["cod_cooperativa"]]
        assert abs(row["qtd_associados"] - expected) <= (0 if expected <= 10 else 0.03 * expected)


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    got = reports.approx_ticket_quantiles_by_band(spark, sf001).collect()
    feeds = Feeds(spark, sf001)
    members = cleaning.build_clean_members(feeds.member_feed)
    bands = star.member_source(members, cleaning.build_income_bands(members))
    amounts = reports.fact_rows(feeds).where(F.col("vlr_transacao").isNotNull()).join(
        bands.select("num_cpf_cnpj", "cod_faixa_renda"), "num_cpf_cnpj")
    groups = {}
    for r in amounts.select("cod_faixa_renda", "nom_modalidade", "vlr_transacao").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r["cod_faixa_renda"], r["nom_modalidade"])])
        n = len(values)
        assert r["qtd_valores"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks, "quantile is not a value of the group"
            target = q * n
            assert min(abs(i - target) for i in range(ranks[0], ranks[-1] + 2)) <= 0.01 * n + 1
