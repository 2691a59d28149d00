"""Reports on the transaction fact and the staged transactions.

Each report aggregates the fact rows first, at the finest grain it needs, and
only then joins dimension attributes, so joins see small aggregates instead
of transaction rows and a dominant member or branch never skews them. The
calendar attributes are functions of the date and need no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import calendar_columns, month_start
from tessera.plans import cleaning, staging, star
from tessera.session import configure
from tessera.sources.feeds import Feeds

TOTAL = "decimal(25,2)"


def exact_rounded_mean(total: Column, count: Column) -> Column:
    """Mean of decimal(…,2) amounts, rounded half away from zero to 2 places.

    Works in whole cents with integer division, so no intermediate rounding
    can move the result; NULL when there is no amount.
    """
    cents = (total * 100).cast("decimal(38,0)")
    q = F.call_function("div", F.abs(cents) * 2 + count, count * 2)
    return F.when(count > 0, (F.signum(cents).cast("bigint") * q / 100).cast("decimal(15,2)"))


def fact_rows(feeds: Feeds) -> DataFrame:
    """Fact rows (natural keys) of the 2025 calendar, computed from the feeds."""
    first, last = star.CALENDAR_2025
    return star.fact_natural(staging.staged_rows(feeds), first, last)


def _branch_names(feeds: Feeds) -> DataFrame:
    return cleaning.build_clean_branches(feeds.coop_branch_feed).select(
        "cod_cooperativa", "cod_agencia", "des_nome_cooperativa", "des_nome_agencia")


def _member_bands(feeds: Feeds) -> DataFrame:
    members = cleaning.build_clean_members(feeds.member_feed)
    return star.member_source(members, cleaning.build_income_bands(members)).select(
        "num_cpf_cnpj", "cod_faixa_renda", "des_faixa_renda")


# -- builders -------------------------------------------------------------------

def build_volume_by_cooperative_month(fact: DataFrame, branches: DataFrame) -> DataFrame:
    per_branch = fact.groupBy(
        "cod_cooperativa", "cod_agencia", F.year("dat_completa").alias("y"), F.month("dat_completa").alias("m"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("vlr_transacao").alias("v"))
    names = branches.select("cod_cooperativa", "cod_agencia", "des_nome_cooperativa")
    months = calendar_columns(F.make_date("y", "m", F.lit(1)))
    rolled = per_branch.join(names, ["cod_cooperativa", "cod_agencia"]).groupBy(
        "cod_cooperativa", "des_nome_cooperativa", "y", "m").agg(
        F.sum("n").alias("qtd_transacoes"), F.sum("v").cast(TOTAL).alias("volume_total"))
    return rolled.orderBy("cod_cooperativa", "y", "m").select(
        "cod_cooperativa", "des_nome_cooperativa", F.col("y").cast("smallint").alias("num_ano"),
        months["des_mes"].alias("des_mes"), "qtd_transacoes", "volume_total")


def build_average_ticket_by_band(fact: DataFrame, member_bands: DataFrame) -> DataFrame:
    per_member = fact.groupBy("num_cpf_cnpj", "nom_modalidade").agg(
        F.count(F.lit(1)).alias("n"), F.count("vlr_transacao").alias("k"), F.sum("vlr_transacao").alias("v"))
    rolled = per_member.join(member_bands, "num_cpf_cnpj").groupBy(
        "cod_faixa_renda", "des_faixa_renda", "nom_modalidade").agg(
        F.sum("n").alias("qtd_transacoes"), F.sum("k").alias("k"), F.sum("v").alias("v"))
    return rolled.orderBy(F.asc_nulls_last("cod_faixa_renda"), "nom_modalidade").select(
        "des_faixa_renda", "nom_modalidade", "qtd_transacoes",
        exact_rounded_mean(F.col("v"), F.col("k")).alias("ticket_medio"),
        F.col("v").cast(TOTAL).alias("volume_total"))


def build_volume_by_city_month(fact: DataFrame) -> DataFrame:
    return fact.groupBy("nom_cidade_estabelecimento", month_start("dat_completa").alias("mes")).agg(
        F.count(F.lit(1)).alias("qtd_transacoes"),
        F.sum("vlr_transacao").cast(TOTAL).alias("volume_total"),
        F.count_distinct("num_cpf_cnpj").alias("qtd_associados"))


def build_volume_by_branch_month(fact: DataFrame, branches: DataFrame) -> DataFrame:
    per_branch = fact.groupBy("cod_cooperativa", "cod_agencia", month_start("dat_completa").alias("mes")).agg(
        F.count(F.lit(1)).alias("qtd_transacoes"),
        F.sum("vlr_transacao").cast(TOTAL).alias("volume_total"),
        F.count_distinct("num_plastico").alias("qtd_cartoes"))
    names = branches.select("cod_cooperativa", "cod_agencia", "des_nome_agencia")
    return per_branch.join(names, ["cod_cooperativa", "cod_agencia"], "left").select(
        "cod_cooperativa", "cod_agencia", "mes", "des_nome_agencia", "qtd_transacoes", "volume_total",
        "qtd_cartoes")


def build_daily_volume_by_modality(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    daily = fact.groupBy("dat_completa", "nom_modalidade").agg(
        F.count(F.lit(1)).alias("n"), F.sum("vlr_transacao").cast(TOTAL).alias("volume_total"))
    modalities = F.array(*[F.lit(m) for _, m in star.MODALITY_ROWS])
    grid = calendar.select(
        "dat_completa", "num_dia_semana", "flg_fim_semana", F.explode(modalities).alias("nom_modalidade"))
    return grid.join(daily, ["dat_completa", "nom_modalidade"], "left").select(
        "dat_completa", "nom_modalidade", "num_dia_semana", "flg_fim_semana",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("qtd_transacoes"), "volume_total")


def build_card_reissues(staged: DataFrame) -> DataFrame:
    per_account = staged.groupBy("num_plastico", "cod_conta").agg(
        F.min("dat_transacao").alias("primeiro_uso"), F.max("dat_transacao").alias("ultimo_uso"),
        F.count(F.lit(1)).alias("qtd_transacoes"))
    multi = per_account.groupBy("num_plastico").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1)
    current = star.card_accounts(staged).select("num_plastico", F.col("cod_conta").alias("_atual"))
    return (
        per_account.join(multi.select("num_plastico"), "num_plastico")
        .join(current, "num_plastico")
        .select("num_plastico", "cod_conta", "primeiro_uso", "ultimo_uso", "qtd_transacoes",
                (F.col("cod_conta") == F.col("_atual")).alias("atual"))
    )


def build_distinct_members(staged: DataFrame, approximate: bool = False, sketch_bits: int = 14) -> DataFrame:
    """Distinct members and cards per cooperative and month.

    The approximate form keeps one sketch of 2^``sketch_bits`` cells per group:
    exact for small groups, within about 1% for large ones.
    """
    def distinct(column: str) -> Column:
        if approximate:
            return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, sketch_bits)), F.lit(0)).cast("bigint")
        return F.count_distinct(column)

    return staged.groupBy("cod_cooperativa", "mes").agg(
        distinct("num_cpf_cnpj").alias("qtd_associados"), distinct("num_plastico").alias("qtd_cartoes"))


def build_ticket_quantiles(fact: DataFrame, member_bands: DataFrame, accuracy: int = 10000) -> DataFrame:
    amounts = fact.where(F.col("vlr_transacao").isNotNull()).join(member_bands.select("num_cpf_cnpj", "cod_faixa_renda"), ["num_cpf_cnpj"])
    q = F.percentile_approx("vlr_transacao", [0.5, 0.9], accuracy)
    return amounts.groupBy("cod_faixa_renda", "nom_modalidade").agg(
        F.count(F.lit(1)).alias("qtd_valores"), q.alias("_q")).select(
        "cod_faixa_renda", "nom_modalidade", "qtd_valores",
        F.col("_q")[0].cast("decimal(15,2)").alias("p50"), F.col("_q")[1].cast("decimal(15,2)").alias("p90"))


# -- jobs -------------------------------------------------------------------------

def volume_by_cooperative_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total per cooperative and calendar month, from the fact."""
    configure(spark)
    feeds = Feeds(spark, data_dir)
    return build_volume_by_cooperative_month(fact_rows(feeds), _branch_names(feeds))


def average_ticket_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, exact rounded average ticket and total per income band and modality."""
    configure(spark)
    feeds = Feeds(spark, data_dir)
    return build_average_ticket_by_band(fact_rows(feeds), _member_bands(feeds))


def volume_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and distinct members per merchant city and month, from the fact."""
    configure(spark)
    return build_volume_by_city_month(fact_rows(Feeds(spark, data_dir)))


def volume_by_branch_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and distinct cards per branch and month, from the fact."""
    configure(spark)
    feeds = Feeds(spark, data_dir)
    return build_volume_by_branch_month(fact_rows(feeds), _branch_names(feeds))


def daily_volume_by_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count and total per modality over every day of the 2025 calendar."""
    configure(spark)
    first, last = star.CALENDAR_2025
    calendar = star.calendar_for_range(spark, first, last)
    return build_daily_volume_by_modality(fact_rows(Feeds(spark, data_dir)), calendar)


def card_reissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards used on more than one account, with each account's first and last use."""
    configure(spark)
    return build_card_reissues(staging.staged_rows(Feeds(spark, data_dir)))


def distinct_members_by_cooperative_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct members and cards per cooperative and month."""
    configure(spark)
    return build_distinct_members(staging.staged_rows(Feeds(spark, data_dir)))


def approx_distinct_members_by_cooperative_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct members and cards per cooperative and month, estimated with HyperLogLog++."""
    configure(spark)
    return build_distinct_members(staging.staged_rows(Feeds(spark, data_dir)), approximate=True)


def approx_ticket_quantiles_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile amount per band and modality."""
    configure(spark)
    feeds = Feeds(spark, data_dir)
    return build_ticket_quantiles(fact_rows(feeds), _member_bands(feeds))


# -- the same results restated in DuckDB SQL, for tests ---------------------------

_FACT = star.FACT_TRANSACTIONS_SQL
_STAGED = staging.STAGED_FULL_SQL

VOLUME_BY_COOPERATIVE_MONTH_SQL = f"""
SELECT f.cod_cooperativa, b.des_nome_cooperativa, CAST(year(f.dat_completa) AS SMALLINT) AS num_ano,
       strftime(any_value(f.dat_completa), '%B') AS des_mes, count(*) AS qtd_transacoes,
       CAST(sum(f.vlr_transacao) AS DECIMAL(25,2)) AS volume_total
FROM ({_FACT}) f JOIN ({cleaning.CLEAN_BRANCHES_SQL}) b
  ON b.cod_cooperativa = f.cod_cooperativa AND b.cod_agencia = f.cod_agencia
GROUP BY f.cod_cooperativa, b.des_nome_cooperativa, year(f.dat_completa), month(f.dat_completa)
ORDER BY f.cod_cooperativa, year(f.dat_completa), month(f.dat_completa)
"""

AVERAGE_TICKET_BY_BAND_SQL = f"""
WITH mb AS (SELECT m.num_cpf_cnpj, m.cod_faixa_renda, b.des_faixa_renda
            FROM ({cleaning.CLEAN_MEMBERS_SQL}) m LEFT JOIN ({cleaning.INCOME_BANDS_SQL}) b USING (cod_faixa_renda)),
g AS (SELECT mb.cod_faixa_renda, mb.des_faixa_renda, f.nom_modalidade, count(*) AS qtd_transacoes,
             count(f.vlr_transacao) AS k, CAST(sum(f.vlr_transacao) * 100 AS HUGEINT) AS cents,
             sum(f.vlr_transacao) AS v
      FROM ({_FACT}) f JOIN mb USING (num_cpf_cnpj)
      GROUP BY mb.cod_faixa_renda, mb.des_faixa_renda, f.nom_modalidade)
SELECT des_faixa_renda, nom_modalidade, qtd_transacoes,
       CASE WHEN k > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + k) // (2 * k)) / 100 AS DECIMAL(15,2)) END,
       CAST(v AS DECIMAL(25,2))
FROM g ORDER BY cod_faixa_renda NULLS LAST, nom_modalidade
"""

VOLUME_BY_CITY_MONTH_SQL = f"""
SELECT nom_cidade_estabelecimento, CAST(date_trunc('month', dat_completa) AS DATE) AS mes, count(*),
       CAST(sum(vlr_transacao) AS DECIMAL(25,2)), count(DISTINCT num_cpf_cnpj)
FROM ({_FACT}) GROUP BY 1, 2
"""

VOLUME_BY_BRANCH_MONTH_SQL = f"""
SELECT f.cod_cooperativa, f.cod_agencia, CAST(date_trunc('month', f.dat_completa) AS DATE) AS mes,
       any_value(b.des_nome_agencia), count(*), CAST(sum(f.vlr_transacao) AS DECIMAL(25,2)),
       count(DISTINCT f.num_plastico)
FROM ({_FACT}) f LEFT JOIN ({cleaning.CLEAN_BRANCHES_SQL}) b
  ON b.cod_cooperativa = f.cod_cooperativa AND b.cod_agencia = f.cod_agencia
GROUP BY 1, 2, 3
"""

DAILY_VOLUME_BY_MODALITY_SQL = f"""
WITH d AS (SELECT CAST(g AS DATE) AS d FROM generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(g)),
m(nom_modalidade) AS (VALUES ('CREDITO'), ('DEBITO')),
f AS (SELECT dat_completa, nom_modalidade, count(*) AS n, CAST(sum(vlr_transacao) AS DECIMAL(25,2)) AS v
      FROM ({_FACT}) GROUP BY 1, 2)
SELECT d.d, m.nom_modalidade, CAST(isodow(d.d) AS SMALLINT), isodow(d.d) >= 6, COALESCE(f.n, 0), f.v
FROM d CROSS JOIN m LEFT JOIN f ON f.dat_completa = d.d AND f.nom_modalidade = m.nom_modalidade
"""

CARD_REISSUES_SQL = f"""
WITH s AS ({_STAGED}),
a AS (SELECT num_plastico, cod_conta, min(dat_transacao) AS primeiro, max(dat_transacao) AS ultimo, count(*) AS n
      FROM s GROUP BY 1, 2),
c AS (SELECT num_plastico, arg_max(cod_conta, (dat_transacao, num_linha)) AS atual FROM s GROUP BY 1)
SELECT a.num_plastico, a.cod_conta, a.primeiro, a.ultimo, a.n, a.cod_conta = c.atual
FROM a JOIN c USING (num_plastico)
WHERE a.num_plastico IN (SELECT num_plastico FROM a GROUP BY 1 HAVING count(*) > 1)
"""

DISTINCT_MEMBERS_BY_COOPERATIVE_MONTH_SQL = f"""
SELECT cod_cooperativa, CAST(date_trunc('month', dat_transacao) AS DATE) AS mes,
       count(DISTINCT num_cpf_cnpj), count(DISTINCT num_plastico)
FROM ({_STAGED}) GROUP BY 1, 2
"""
