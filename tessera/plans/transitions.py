"""How members move between frequent, active and inactive from quarter to quarter."""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.cleaning import CLEAN_MEMBERS_SQL, build_clean_branches, build_clean_members
from tessera.plans.staging import STAGE_TRANSACTIONS_SQL, plan_staging
from tessera.plans.star import in_calendar
from tessera.session import configure
from tessera.sources.feeds import Feeds

FREQUENT, ACTIVE, INACTIVE = "frequente", "ativo", "inativo"


def build_transitions(staged: DataFrame, members: int, year: int = 2025) -> DataFrame:
    """Members and their spending by status in each quarter of ``year`` and in the quarter before.

    Frequent members have a transaction in each month of the quarter, active
    ones in some, inactive ones in none. ``members`` is the number of all
    members; those without transactions in both quarters are what the others
    leave of it, so they are never joined. All nine pairs appear for each quarter.
    """
    day, money = F.col("dat_transacao").cast("date"), "decimal(25,2)"
    quarters = (
        staged.where(in_calendar(F.col("dat_transacao"), dt.date(year - 1, 10, 1), dt.date(year, 12, 31)))
        .groupBy("num_cpf_cnpj", F.trunc(day, "quarter").alias("q"))
        .agg(F.bit_or(F.expr("shiftleft(1, month(dat_transacao) % 3)")).alias("months"),
             F.sum("vlr_transacao").cast(money).alias("v"))
        .withColumn("s", F.when(F.col("months") == 0b111, FREQUENT).otherwise(ACTIVE))
    )
    # Each quarter counts as the current one and as the one before the next.
    roles = quarters.select("num_cpf_cnpj", "s", "v", F.explode(F.array(
        F.struct("q", F.lit(True).alias("now")), F.struct(F.add_months("q", 3).alias("q"), F.lit(False).alias("now")))).alias("role"))
    now = F.col("role.now")
    moved = (
        roles.where(F.year("role.q") == year).groupBy("num_cpf_cnpj", F.col("role.q").alias("trimestre"))
        .agg(F.max(F.when(~now, F.col("s"))).alias("status_anterior"), F.max(F.when(now, F.col("s"))).alias("status_atual"),
             F.max(F.when(~now, F.col("v"))).alias("vlr_anterior"), F.max(F.when(now, F.col("v"))).alias("vlr_atual"))
        .fillna(INACTIVE, ["status_anterior", "status_atual"])
        .groupBy("trimestre", "status_anterior", "status_atual")
        .agg(F.count("*").alias("n"), F.sum("vlr_anterior").alias("vlr_anterior"), F.sum("vlr_atual").alias("vlr_atual"))
    )
    states = (FREQUENT, ACTIVE, INACTIVE)
    pairs = staged.sparkSession.createDataFrame(
        [(dt.date(year, month, 1), *pair) for month in (1, 4, 7, 10) for pair in product(states, states)],
        "trimestre date, status_anterior string, status_atual string")
    seen = F.coalesce(F.sum("n").over(Window.partitionBy("trimestre")), F.lit(0))
    never = (F.col("status_anterior") == INACTIVE) & (F.col("status_atual") == INACTIVE)
    return pairs.join(moved, pairs.columns, "left").select(
        *pairs.columns, F.when(never, F.lit(members) - seen).otherwise(F.coalesce("n", F.lit(0))).cast("bigint").alias("qtd_associados"),
        *[F.coalesce(v, F.lit(0)).cast(money).alias(v) for v in ("vlr_anterior", "vlr_atual")])


def activity_transitions_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members by status in each quarter of 2025 and in the one before, with what they spent."""
    configure(spark)
    feeds = Feeds(spark, data_dir)
    members = build_clean_members(feeds.member_feed).select("num_cpf_cnpj").checkpoint(eager=True)
    plan = plan_staging(feeds.card_txn_feed, members, build_clean_branches(feeds.coop_branch_feed))
    return build_transitions(plan.staged, members.count())


# The same result restated in DuckDB SQL, for tests.
ACTIVITY_TRANSITIONS_SQL = f"""
WITH q AS (SELECT num_cpf_cnpj, CAST(date_trunc('quarter', dat_transacao) AS DATE) AS t,
                  CASE WHEN count(DISTINCT month(dat_transacao)) = 3 THEN 'frequente' ELSE 'ativo' END AS s,
                  sum(vlr_transacao) AS v
           FROM ({STAGE_TRANSACTIONS_SQL}) GROUP BY 1, 2),
t AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-10-01', INTERVAL 3 MONTH)) AS DATE) AS t),
m AS (SELECT t.t, COALESCE(a.s, 'inativo') AS sa, COALESCE(b.s, 'inativo') AS sb, a.v AS va, b.v AS vb
      FROM ({CLEAN_MEMBERS_SQL}) c CROSS JOIN t
      LEFT JOIN q a ON a.num_cpf_cnpj = c.num_cpf_cnpj AND a.t = t.t - INTERVAL 3 MONTH
      LEFT JOIN q b ON b.num_cpf_cnpj = c.num_cpf_cnpj AND b.t = t.t),
s AS (SELECT unnest(['frequente', 'ativo', 'inativo']) AS s)
SELECT t.t AS trimestre, x.s AS status_anterior, y.s AS status_atual, count(m.t) AS qtd_associados,
       CAST(COALESCE(sum(va), 0) AS DECIMAL(25,2)) AS vlr_anterior, CAST(COALESCE(sum(vb), 0) AS DECIMAL(25,2)) AS vlr_atual
FROM t CROSS JOIN s x CROSS JOIN s y LEFT JOIN m ON m.t = t.t AND m.sa = x.s AND m.sb = y.s
GROUP BY 1, 2, 3
"""
