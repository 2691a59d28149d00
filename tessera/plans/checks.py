"""Constraint checks of the cleaned feeds, as violation listings.

These stand in for the NOT NULL, key, foreign key, domain and size
constraints of the staging tables. Each listing is one narrow pass over the
rows, or an anti join against the distinct references, which are few even
when one member dominates the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import amount_out_of_bounds
from tessera.functions.text import MODALITIES
from tessera.operators import check_bounds, check_domain, check_not_null
from tessera.plans import cleaning, staging
from tessera.plans import sqltext as q
from tessera.session import configure
from tessera.sources.feeds import Feeds
from tessera.tables import INT16, INT32

MEMBER_REQUIRED = ["num_cpf_cnpj", "des_nome_associado"]
BRANCH_REQUIRED = ["cod_cooperativa", "des_nome_cooperativa", "cod_agencia", "des_nome_agencia"]
TRANSACTION_REQUIRED = ["num_cpf_cnpj", "cod_cooperativa", "cod_agencia", "cod_conta", "num_plastico", "dat_transacao"]

# Maximum lengths in characters of the stored text columns, per feed.
MEMBER_LENGTHS = {"num_cpf_cnpj": 64, "des_nome_associado": 100, "des_faixa_renda": 50}
BRANCH_LENGTHS = {"cod_cooperativa": 4, "des_nome_cooperativa": 100, "des_nome_agencia": 100}
TRANSACTION_LENGTHS = {"num_cpf_cnpj": 64, "cod_cooperativa": 4, "nom_cidade_estabelecimento": 100}


def kept_transactions(feeds: Feeds) -> DataFrame:
    """Cleaned rows of each batch's counted file that have every staging key."""
    counted = cleaning.build_clean_transactions(staging.counted_rows(feeds.card_txn_feed))
    return counted.where(staging.keys_present())


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows lacking a value the staging tables require, per table and column."""
    configure(spark)
    feeds = Feeds(spark, data_dir)
    return (
        check_not_null(cleaning.build_clean_members(feeds.member_feed), "members", MEMBER_REQUIRED, "num_linha")
        .unionByName(check_not_null(
            cleaning.build_clean_branches(feeds.coop_branch_feed), "branches", BRANCH_REQUIRED, "num_linha"))
        .unionByName(check_not_null(kept_transactions(feeds), "transactions", TRANSACTION_REQUIRED, "num_linha"))
    )


def check_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted transaction rows whose member or branch is not in the cleaned registers.

    Unknown references are found among the distinct references first; only
    then are the rows holding them listed.
    """
    configure(spark)
    feeds = Feeds(spark, data_dir)
    counted = cleaning.build_clean_transactions(staging.counted_rows(feeds.card_txn_feed))
    rows = counted.where(
        F.col("num_cpf_cnpj").isNotNull() & F.col("cod_cooperativa").isNotNull() & F.col("cod_agencia").isNotNull())
    members = cleaning.build_clean_members(feeds.member_feed).select("num_cpf_cnpj")
    branches = cleaning.build_clean_branches(feeds.coop_branch_feed).select(
        "cod_cooperativa", F.col("cod_agencia").cast("bigint").alias("cod_agencia"))
    unknown_members = rows.select("num_cpf_cnpj").distinct().join(members, "num_cpf_cnpj", "left_anti")
    unknown_branches = rows.select("cod_cooperativa", "cod_agencia").distinct().join(
        branches, ["cod_cooperativa", "cod_agencia"], "left_anti")
    return (
        rows.join(unknown_members, "num_cpf_cnpj", "left_semi")
        .select("num_linha", F.lit("associado").alias("referencia"), "id_lote")
        .unionByName(
            rows.join(unknown_branches, ["cod_cooperativa", "cod_agencia"], "left_semi")
            .select("num_linha", F.lit("agencia").alias("referencia"), "id_lote"))
    )


def check_modality_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned modalities outside CREDITO and DEBITO (NULL passes)."""
    configure(spark)
    cleaned = cleaning.build_clean_transactions(Feeds(spark, data_dir).card_txn_feed)
    return check_domain(cleaned, "nom_modalidade", MODALITIES).select("num_linha", "nom_modalidade")


def check_value_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that do not fit their staging column: lengths, integer ranges, precision."""
    configure(spark)
    feeds = Feeds(spark, data_dir)
    members = cleaning.build_clean_members(feeds.member_feed, code_type="bigint")
    branches = cleaning.build_clean_branches(feeds.coop_branch_feed, code_type="bigint")
    raw = feeds.card_txn_feed
    tx = cleaning.build_clean_transactions(raw, extra=[
        amount_out_of_bounds("vlr_transacao").alias("_vlr_fora"), F.col("vlr_transacao").alias("_vlr_bruto")])
    return (
        check_bounds(members, "members", "num_linha", MEMBER_LENGTHS, {"cod_faixa_renda": INT16})
        .unionByName(check_bounds(branches, "branches", "num_linha", BRANCH_LENGTHS, {"cod_agencia": INT16}))
        .unionByName(check_bounds(
            tx, "transactions", "num_linha", TRANSACTION_LENGTHS, {"cod_agencia": INT16, "cod_conta": INT32},
            flags={"vlr_transacao": (F.col("_vlr_fora"), F.col("_vlr_bruto"))}))
    )


# -- the same results restated in DuckDB SQL, for tests ---------------------------

def _not_null_sql(source: str, table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS tabela, '{c}' AS coluna, num_linha FROM ({source}) WHERE {c} IS NULL" for c in columns)


_KEPT_TX_SQL = f"""
SELECT * FROM ({cleaning.CLEAN_TRANSACTIONS_SQL})
WHERE (id_lote, nom_arquivo) IN (SELECT (id_lote, nom_arquivo) FROM ({staging.COUNTED_FILES_SQL}))
  AND num_cpf_cnpj IS NOT NULL AND cod_cooperativa IS NOT NULL AND cod_agencia IS NOT NULL
  AND dat_transacao IS NOT NULL
"""

CHECK_REQUIRED_COLUMNS_SQL = " UNION ALL ".join([
    _not_null_sql(cleaning.CLEAN_MEMBERS_SQL, "members", MEMBER_REQUIRED),
    _not_null_sql(cleaning.CLEAN_BRANCHES_SQL, "branches", BRANCH_REQUIRED),
    _not_null_sql(_KEPT_TX_SQL, "transactions", TRANSACTION_REQUIRED),
])

CHECK_ORPHAN_REFERENCES_SQL = f"""
WITH r AS (SELECT * FROM ({cleaning.CLEAN_TRANSACTIONS_SQL})
           WHERE (id_lote, nom_arquivo) IN (SELECT (id_lote, nom_arquivo) FROM ({staging.COUNTED_FILES_SQL}))
             AND num_cpf_cnpj IS NOT NULL AND cod_cooperativa IS NOT NULL AND cod_agencia IS NOT NULL)
SELECT num_linha, 'associado', id_lote FROM r
WHERE num_cpf_cnpj NOT IN (SELECT num_cpf_cnpj FROM ({cleaning.CLEAN_MEMBERS_SQL}))
UNION ALL
SELECT num_linha, 'agencia', id_lote FROM r
WHERE (cod_cooperativa, cod_agencia) NOT IN
      (SELECT (cod_cooperativa, CAST(cod_agencia AS BIGINT)) FROM ({cleaning.CLEAN_BRANCHES_SQL}))
"""

CHECK_MODALITY_DOMAIN_SQL = f"""
SELECT num_linha, nom_modalidade FROM ({cleaning.CLEAN_TRANSACTIONS_SQL})
WHERE nom_modalidade NOT IN ('CREDITO', 'DEBITO')
"""


def _bounds_sql(source: str, table: str, lengths: dict[str, int], ranges: dict[str, tuple[int, int]]) -> list[str]:
    parts = [
        f"SELECT '{table}', '{c}', num_linha, CAST({c} AS VARCHAR) FROM ({source}) WHERE length({c}) > {n}"
        for c, n in lengths.items()
    ]
    parts += [
        f"SELECT '{table}', '{c}', num_linha, CAST({c} AS VARCHAR) FROM ({source}) "
        f"WHERE {c} NOT BETWEEN {lo} AND {hi}"
        for c, (lo, hi) in ranges.items()
    ]
    return parts


_MEMBERS_WIDE_SQL = cleaning.CLEAN_MEMBERS_SQL.replace(
    "TRY_CAST(" + q.integer("cod_faixa_renda") + " AS SMALLINT)", q.integer("cod_faixa_renda"))
_BRANCHES_WIDE_SQL = cleaning.CLEAN_BRANCHES_SQL.replace(
    "TRY_CAST(cod_agencia AS SMALLINT)", "cod_agencia")

CHECK_VALUE_BOUNDS_SQL = " UNION ALL ".join(
    _bounds_sql(_MEMBERS_WIDE_SQL, "members", MEMBER_LENGTHS, {"cod_faixa_renda": INT16})
    + _bounds_sql(_BRANCHES_WIDE_SQL, "branches", BRANCH_LENGTHS, {"cod_agencia": INT16})
    + _bounds_sql(cleaning.CLEAN_TRANSACTIONS_SQL, "transactions", TRANSACTION_LENGTHS,
                  {"cod_agencia": INT16, "cod_conta": INT32})
    + [f"SELECT 'transactions', 'vlr_transacao', num_linha, vlr_transacao FROM card_txn_feed "
       f"WHERE {q.amount_overflow('vlr_transacao')}"]
)
