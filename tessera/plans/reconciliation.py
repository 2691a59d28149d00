"""Where every delivered transaction row went, batch by batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import star
from tessera.plans.cleaning import build_clean_branches, build_clean_members
from tessera.plans.staging import (
    COUNTED_FILES_SQL,
    REJECTED_BATCHES_SQL,
    STAGE_TRANSACTIONS_SQL,
    StagingPlan,
    counted_files,
    file_receipts,
    plan_staging,
)
from tessera.session import configure
from tessera.sources.feeds import Feeds


def reconcile_batches(receipts: DataFrame, plan: StagingPlan, log: DataFrame,
                      calendar: tuple[dt.date, dt.date] = star.CALENDAR_2025) -> DataFrame:
    """Account for the rows of each batch: resent, discarded, rejected, staged, and in the fact.

    ``receipts`` holds the row count of each delivered file. Logged batches
    without delivered rows have zeros. All inputs but the cleaned rows have one
    row per file or batch, and those are read once, for two counts per batch.
    """
    counted = F.col("nom_arquivo") == F.col("_contado")
    delivered = (
        receipts.join(counted_files(receipts).withColumnRenamed("nom_arquivo", "_contado"), "id_lote")
        .groupBy("id_lote").agg(F.sum("qtd_linhas").alias("qtd_recebidas"),
                                F.sum(F.when(counted, F.col("qtd_linhas")).otherwise(0)).alias("_contadas"))
    )
    in_fact = F.col("nom_modalidade").isNotNull() & star.in_calendar(F.col("dat_transacao"), *calendar)
    kept = plan.kept.groupBy("id_lote").agg(F.count("*").alias("_mantidas"), F.count_if(in_fact).alias("_fato"))
    batches = (
        delivered.join(kept, "id_lote", "left")
        .join(plan.rejected.select("id_lote", F.lit(True).alias("_rejeitado")), "id_lote", "left")
        .join(log.select("id_lote", F.col("qtd_linhas").alias("qtd_log")), "id_lote", "full")
        .fillna(0, ["qtd_recebidas", "_contadas", "_mantidas", "_fato"]).fillna(False, ["_rejeitado"])
    )
    staged = F.when(F.col("_rejeitado"), 0).otherwise(F.col("_mantidas"))
    fact = F.when(F.col("_rejeitado"), 0).otherwise(F.col("_fato"))
    return batches.select(
        "id_lote", "qtd_recebidas", (F.col("qtd_recebidas") - F.col("_contadas")).alias("qtd_reenviadas"),
        (F.col("_contadas") - F.col("_mantidas")).alias("qtd_descartadas"),
        (F.col("_mantidas") - staged).alias("qtd_rejeitadas"), staged.alias("qtd_staging"), fact.alias("qtd_fato"),
        (staged - fact).alias("qtd_fora_fato"), "qtd_log", (F.col("qtd_log") == F.col("_contadas")).alias("flg_log_confere"))


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch's rows from the delivery to the fact, compared with the load log."""
    configure(spark)
    feeds = Feeds(spark, data_dir)
    plan = plan_staging(
        feeds.card_txn_feed, build_clean_members(feeds.member_feed), build_clean_branches(feeds.coop_branch_feed))
    return reconcile_batches(file_receipts(feeds.card_txn_feed), plan, feeds.batch_log)


# The same result restated in DuckDB SQL, for tests.
BATCH_RECONCILIATION_SQL = f"""
WITH c AS ({COUNTED_FILES_SQL}),
star_rows AS (SELECT num_linha FROM ({star.FACT_TRANSACTIONS_SQL})),
d AS (SELECT id_lote, count(*) AS n, count(*) FILTER (WHERE f.nom_arquivo = c.nom_arquivo) AS contadas,
             count(*) FILTER (WHERE f.nom_arquivo = c.nom_arquivo AND num_linha NOT IN (SELECT num_linha FROM star_rows)) AS fora
      FROM card_txn_feed f JOIN c USING (id_lote) GROUP BY id_lote),
s AS (SELECT id_lote, count(*) AS n FROM ({STAGE_TRANSACTIONS_SQL}) GROUP BY id_lote),
r AS (SELECT id_lote, qtd_linhas AS n FROM ({REJECTED_BATCHES_SQL}))
SELECT id_lote, COALESCE(d.n, 0) AS qtd_recebidas, COALESCE(d.n - d.contadas, 0) AS qtd_reenviadas,
       COALESCE(d.contadas, 0) - COALESCE(s.n, 0) - COALESCE(r.n, 0) AS qtd_descartadas,
       COALESCE(r.n, 0) AS qtd_rejeitadas, COALESCE(s.n, 0) AS qtd_staging,
       COALESCE(d.contadas - d.fora, 0) AS qtd_fato,
       COALESCE(s.n, 0) - COALESCE(d.contadas - d.fora, 0) AS qtd_fora_fato,
       l.qtd_linhas AS qtd_log, l.qtd_linhas = COALESCE(d.contadas, 0) AS flg_log_confere
FROM d FULL JOIN batch_log l USING (id_lote) LEFT JOIN s USING (id_lote) LEFT JOIN r USING (id_lote)
"""
