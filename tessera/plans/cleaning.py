"""Cleaning of the three feeds: members, branches and card transactions.

Every column is cleaned with a JVM-side expression in one projection, so the
cleaning of a feed is a single narrow stage. Deduplication is one aggregation
per feed (see ``tessera.operators.dedup``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import (
    map_modality,
    normalize_text,
    parse_day_first_date,
    parse_day_first_timestamp,
    parse_integer,
    parse_locale_amount,
    strip_text,
    zero_pad_code,
)
from tessera.operators import keep_first, keep_latest, null_profile
from tessera.plans import sqltext as q
from tessera.sources.feeds import Feeds

MEMBER_COLUMNS = [
    "num_cpf_cnpj", "des_nome_associado", "dat_associacao", "cod_faixa_renda",
    "des_faixa_renda", "num_linha",
]
BRANCH_COLUMNS = ["cod_cooperativa", "cod_agencia", "des_nome_cooperativa", "des_nome_agencia", "num_linha"]
TRANSACTION_COLUMNS = [
    "num_linha", "id_lote", "nom_arquivo", "dat_recebimento", "num_cpf_cnpj", "cod_cooperativa",
    "cod_agencia", "cod_conta", "num_plastico", "dat_transacao", "vlr_transacao",
    "nom_modalidade", "nom_cidade_estabelecimento",
]


# -- builders ---------------------------------------------------------------

def clean_member_rows(member_feed: DataFrame, code_type: str = "smallint") -> DataFrame:
    """Every member row cleaned; rows without a tax id are dropped.

    ``code_type`` is the type of the band code; a wider type keeps codes that
    do not fit the stored column, for the bound checks.
    """
    return member_feed.select(
        strip_text("num_cpf_cnpj").alias("num_cpf_cnpj"),
        normalize_text("des_nome_associado").alias("des_nome_associado"),
        parse_day_first_date("dat_associacao").alias("dat_associacao"),
        parse_integer("cod_faixa_renda").try_cast(code_type).alias("cod_faixa_renda"),
        normalize_text("des_faixa_renda").alias("des_faixa_renda"),
        F.col("num_linha"),
    ).where(F.col("num_cpf_cnpj").isNotNull())


def build_clean_members(member_feed: DataFrame, code_type: str = "smallint") -> DataFrame:
    """One row per member: the row with the latest join date (NULL loses,
    ties to the first line)."""
    rows = clean_member_rows(member_feed, code_type)
    return keep_latest(rows, ["num_cpf_cnpj"], "dat_associacao", "num_linha").select(*MEMBER_COLUMNS)


def clean_branch_rows(branch_feed: DataFrame, code_type: str = "bigint") -> DataFrame:
    """Every branch row cleaned; rows without cooperative or branch are dropped.

    A branch code that ``code_type`` cannot hold counts as missing.
    """
    return branch_feed.select(
        zero_pad_code("cod_cooperativa").alias("cod_cooperativa"),
        parse_integer("cod_agencia").try_cast(code_type).alias("cod_agencia"),
        normalize_text("des_nome_cooperativa").alias("des_nome_cooperativa"),
        normalize_text("des_nome_agencia").alias("des_nome_agencia"),
        F.col("num_linha"),
    ).where(F.col("cod_cooperativa").isNotNull() & F.col("cod_agencia").isNotNull())


def build_clean_branches(branch_feed: DataFrame, code_type: str = "smallint") -> DataFrame:
    """One row per (cooperative, branch): the first in file order."""
    rows = clean_branch_rows(branch_feed, code_type)
    return keep_first(rows, ["cod_cooperativa", "cod_agencia"], "num_linha").select(*BRANCH_COLUMNS)


def build_clean_transactions(card_txn_feed: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Every transaction row with each column parsed; nothing dropped.

    Values are stripped once, in a projection of their own, since the parsers
    read them several times. ``extra`` adds expressions over the raw columns.
    """
    values = TRANSACTION_COLUMNS[4:]
    texts = card_txn_feed.select(*TRANSACTION_COLUMNS[:4], *[strip_text(c).alias(c) for c in values], *extra)
    return texts.select(
        *TRANSACTION_COLUMNS[:4], "num_cpf_cnpj",
        zero_pad_code("cod_cooperativa", stripped=True).alias("cod_cooperativa"),
        parse_integer("cod_agencia", stripped=True).alias("cod_agencia"),
        parse_integer("cod_conta", stripped=True).alias("cod_conta"),
        parse_integer("num_plastico", stripped=True).alias("num_plastico"),
        parse_day_first_timestamp("dat_transacao", stripped=True).alias("dat_transacao"),
        parse_locale_amount("vlr_transacao", stripped=True).alias("vlr_transacao"),
        map_modality("nom_modalidade", stripped=True).alias("nom_modalidade"),
        normalize_text("nom_cidade_estabelecimento", stripped=True).alias("nom_cidade_estabelecimento"),
        *texts.columns[len(TRANSACTION_COLUMNS):],
    )


def build_income_bands(clean_members: DataFrame) -> DataFrame:
    """Band lookup from the kept member rows: greatest label per code."""
    return (
        clean_members.where(F.col("cod_faixa_renda").isNotNull() & F.col("des_faixa_renda").isNotNull())
        .groupBy("cod_faixa_renda")
        .agg(F.max("des_faixa_renda").alias("des_faixa_renda"))
        .orderBy("cod_faixa_renda")
    )


def member_duplicates(member_feed: DataFrame) -> DataFrame:
    """Rows of members that occur more than once, marking the row that is kept."""
    rows = clean_member_rows(member_feed)
    per_key = rows.groupBy("num_cpf_cnpj").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.struct(
            F.col("dat_associacao").isNotNull().alias("dated"), F.col("dat_associacao").alias("d"),
            (-F.col("num_linha")).alias("neg_linha"),
        )).alias("_best"),
    ).where(F.col("_n") > 1)
    return rows.join(per_key, ["num_cpf_cnpj"]).select(
        "num_cpf_cnpj", "num_linha", "dat_associacao", "des_nome_associado",
        (F.col("num_linha") == -F.col("_best.neg_linha")).alias("mantida"),
    )


def duplicate_counts(member_feed: DataFrame, branch_feed: DataFrame) -> DataFrame:
    """Rows removed by deduplication, per feed (members, branches)."""
    members = clean_member_rows(member_feed).agg(
        (F.count(F.lit(1)) - F.count_distinct("num_cpf_cnpj")).alias("n"))
    branches = clean_branch_rows(branch_feed).agg(
        (F.count(F.lit(1)) - F.count_distinct("cod_cooperativa", "cod_agencia")).alias("n"))
    return members.select(F.lit("members").alias("feed"), "n").unionByName(
        branches.select(F.lit("branches").alias("feed"), "n"))


# -- jobs ------------------------------------------------------------------

def clean_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member register, cleaned, one row per tax id."""
    return build_clean_members(Feeds(spark, data_dir).member_feed)


def clean_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The branch register, cleaned, one row per cooperative and branch."""
    return build_clean_branches(Feeds(spark, data_dir).coop_branch_feed)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The card transaction feed with every column parsed and normalized."""
    return build_clean_transactions(Feeds(spark, data_dir).card_txn_feed)


def income_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income band lookup derived from the deduplicated members."""
    return build_income_bands(clean_members(spark, data_dir))


def parse_locale_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw amount text with its parsed value and row count."""
    raw = Feeds(spark, data_dir).card_txn_feed.where(F.col("vlr_transacao").isNotNull())
    counts = raw.groupBy(F.col("vlr_transacao").alias("vlr_bruto")).agg(F.count(F.lit(1)).alias("qtd_linhas"))
    return counts.select("vlr_bruto", parse_locale_amount("vlr_bruto").alias("valor"), "qtd_linhas")


def parse_day_first_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's raw time text and its parsed timestamp."""
    raw = Feeds(spark, data_dir).card_txn_feed
    return raw.select(
        "num_linha", F.col("dat_transacao").alias("dat_transacao_bruta"),
        parse_day_first_timestamp("dat_transacao").alias("dat_transacao"),
    )


def parse_day_first_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member row's raw join date text and its parsed date."""
    raw = Feeds(spark, data_dir).member_feed
    return raw.select(
        "num_linha", F.col("dat_associacao").alias("dat_associacao_bruta"),
        parse_day_first_date("dat_associacao").alias("dat_associacao"),
    )


def normalize_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw modality spelling (NULL included) and its mapping."""
    raw = Feeds(spark, data_dir).card_txn_feed
    counts = raw.groupBy(F.col("nom_modalidade").alias("nom_modalidade_bruta")).agg(
        F.count(F.lit(1)).alias("qtd_linhas"))
    return counts.select(
        "nom_modalidade_bruta", map_modality("nom_modalidade_bruta").alias("nom_modalidade"), "qtd_linhas")


def pad_cooperative_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw cooperative code of both feeds and its padded form."""
    feeds = Feeds(spark, data_dir)
    codes = feeds.coop_branch_feed.select("cod_cooperativa").unionAll(
        feeds.card_txn_feed.select("cod_cooperativa"))
    counts = (
        codes.where(F.col("cod_cooperativa").isNotNull())
        .groupBy(F.col("cod_cooperativa").alias("cod_cooperativa_bruto"))
        .agg(F.count(F.lit(1)).alias("qtd_linhas"))
    )
    return counts.select(
        "cod_cooperativa_bruto", zero_pad_code("cod_cooperativa_bruto").alias("cod_cooperativa"),
        "qtd_linhas")


def invalid_modality_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left without a modality, by raw spelling (NULL its own group)."""
    raw = Feeds(spark, data_dir).card_txn_feed
    return (
        raw.where(map_modality("nom_modalidade").isNull())
        .groupBy(F.col("nom_modalidade").alias("nom_modalidade_bruta"))
        .agg(F.count(F.lit(1)).alias("qtd_transacoes"))
    )


def null_profile_of_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts per column of the three cleaned feeds, non-zero only."""
    feeds = Feeds(spark, data_dir)
    return (
        null_profile(build_clean_members(feeds.member_feed), "members")
        .unionByName(null_profile(build_clean_branches(feeds.coop_branch_feed), "branches"))
        .unionByName(null_profile(build_clean_transactions(feeds.card_txn_feed), "transactions"))
    )


def member_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which member rows deduplication keeps and which it discards."""
    return member_duplicates(Feeds(spark, data_dir).member_feed)


def _render_branch_key() -> F.Column:
    return F.concat_ws("|", F.col("cod_cooperativa"), F.col("cod_agencia").cast("string"))


def branch_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch keys and cooperative codes spelled with more than one name."""
    rows = clean_branch_rows(Feeds(spark, data_dir).coop_branch_feed)

    def conflicts(kind: str, key: F.Column, name: str) -> DataFrame:
        names = (
            rows.where(F.col(name).isNotNull())
            .groupBy(key.alias("chave"), F.col(name).alias("nome"))
            .agg(F.count(F.lit(1)).alias("qtd_linhas"))
        )
        many = names.groupBy("chave").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1)
        return names.join(many.select("chave"), "chave").select(
            F.lit(kind).alias("tipo"), "chave", "nome", "qtd_linhas")

    return conflicts("agencia", _render_branch_key(), "des_nome_agencia").unionByName(
        conflicts("cooperativa", F.col("cod_cooperativa"), "des_nome_cooperativa"))


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by two or more cleaned rows of the member and branch feeds."""
    feeds = Feeds(spark, data_dir)
    members = (
        clean_member_rows(feeds.member_feed).groupBy(F.col("num_cpf_cnpj").alias("chave"))
        .agg(F.count(F.lit(1)).alias("qtd_linhas")).select(F.lit("members").alias("tabela"), "*")
    )
    branches = (
        clean_branch_rows(feeds.coop_branch_feed).groupBy(_render_branch_key().alias("chave"))
        .agg(F.count(F.lit(1)).alias("qtd_linhas")).select(F.lit("branches").alias("tabela"), "*")
    )
    return members.unionByName(branches).where(F.col("qtd_linhas") > 1)


# -- the same results restated in DuckDB SQL, for tests ---------------------------

CLEAN_MEMBER_ROWS_SQL = f"""
SELECT * FROM (
  SELECT {q.strip('num_cpf_cnpj')} AS num_cpf_cnpj,
         {q.upper_strip('des_nome_associado')} AS des_nome_associado,
         {q.day_first_date('dat_associacao')} AS dat_associacao,
         TRY_CAST({q.integer('cod_faixa_renda')} AS SMALLINT) AS cod_faixa_renda,
         {q.upper_strip('des_faixa_renda')} AS des_faixa_renda,
         num_linha
  FROM member_feed) WHERE num_cpf_cnpj IS NOT NULL
"""

CLEAN_MEMBERS_SQL = f"""
SELECT num_cpf_cnpj, des_nome_associado, dat_associacao, cod_faixa_renda, des_faixa_renda, num_linha
FROM (SELECT *, row_number() OVER (PARTITION BY num_cpf_cnpj
        ORDER BY dat_associacao DESC NULLS LAST, num_linha) AS rn
      FROM ({CLEAN_MEMBER_ROWS_SQL})) WHERE rn = 1
"""

CLEAN_BRANCH_ROWS_SQL = f"""
SELECT * FROM (
  SELECT {q.pad_code('cod_cooperativa')} AS cod_cooperativa,
         {q.integer('cod_agencia')} AS cod_agencia,
         {q.upper_strip('des_nome_cooperativa')} AS des_nome_cooperativa,
         {q.upper_strip('des_nome_agencia')} AS des_nome_agencia,
         num_linha
  FROM coop_branch_feed) WHERE cod_cooperativa IS NOT NULL AND cod_agencia IS NOT NULL
"""

CLEAN_BRANCHES_SQL = f"""
SELECT cod_cooperativa, TRY_CAST(cod_agencia AS SMALLINT) AS cod_agencia, des_nome_cooperativa,
       des_nome_agencia, num_linha
FROM (SELECT *, row_number() OVER (PARTITION BY cod_cooperativa, cod_agencia ORDER BY num_linha) AS rn
      FROM ({CLEAN_BRANCH_ROWS_SQL}) WHERE TRY_CAST(cod_agencia AS SMALLINT) IS NOT NULL) WHERE rn = 1
"""

CLEAN_TRANSACTIONS_SQL = f"""
SELECT num_linha, id_lote, nom_arquivo, dat_recebimento,
       {q.strip('num_cpf_cnpj')} AS num_cpf_cnpj,
       {q.pad_code('cod_cooperativa')} AS cod_cooperativa,
       {q.integer('cod_agencia')} AS cod_agencia,
       {q.integer('cod_conta')} AS cod_conta,
       {q.integer('num_plastico')} AS num_plastico,
       {q.day_first_timestamp('dat_transacao')} AS dat_transacao,
       {q.amount('vlr_transacao')} AS vlr_transacao,
       {q.modality('nom_modalidade')} AS nom_modalidade,
       {q.upper_strip('nom_cidade_estabelecimento')} AS nom_cidade_estabelecimento
FROM card_txn_feed
"""

INCOME_BANDS_SQL = f"""
SELECT cod_faixa_renda, max(des_faixa_renda) AS des_faixa_renda
FROM ({CLEAN_MEMBERS_SQL})
WHERE cod_faixa_renda IS NOT NULL AND des_faixa_renda IS NOT NULL
GROUP BY cod_faixa_renda ORDER BY cod_faixa_renda
"""

PARSE_LOCALE_AMOUNTS_SQL = f"""
SELECT vlr_transacao AS vlr_bruto, {q.amount('vlr_transacao')} AS valor, count(*) AS qtd_linhas
FROM card_txn_feed WHERE vlr_transacao IS NOT NULL GROUP BY vlr_transacao
"""

PARSE_DAY_FIRST_TIMESTAMPS_SQL = f"""
SELECT num_linha, dat_transacao AS dat_transacao_bruta,
       {q.day_first_timestamp('dat_transacao')} AS dat_transacao
FROM card_txn_feed
"""

PARSE_DAY_FIRST_DATES_SQL = f"""
SELECT num_linha, dat_associacao AS dat_associacao_bruta,
       {q.day_first_date('dat_associacao')} AS dat_associacao
FROM member_feed
"""

NORMALIZE_MODALITY_SQL = f"""
SELECT nom_modalidade AS nom_modalidade_bruta, {q.modality('nom_modalidade')} AS nom_modalidade,
       count(*) AS qtd_linhas
FROM card_txn_feed GROUP BY nom_modalidade
"""

PAD_COOPERATIVE_CODES_SQL = f"""
SELECT cod_cooperativa AS cod_cooperativa_bruto, {q.pad_code('cod_cooperativa')} AS cod_cooperativa,
       count(*) AS qtd_linhas
FROM (SELECT cod_cooperativa FROM coop_branch_feed UNION ALL SELECT cod_cooperativa FROM card_txn_feed)
WHERE cod_cooperativa IS NOT NULL GROUP BY cod_cooperativa
"""

INVALID_MODALITY_COUNT_SQL = f"""
SELECT nom_modalidade AS nom_modalidade_bruta, count(*) AS qtd_transacoes
FROM card_txn_feed WHERE {q.modality('nom_modalidade')} IS NULL GROUP BY nom_modalidade
"""

MEMBER_DUPLICATE_REPORT_SQL = f"""
WITH r AS ({CLEAN_MEMBER_ROWS_SQL}),
ranked AS (SELECT *, count(*) OVER (PARTITION BY num_cpf_cnpj) AS n,
                  row_number() OVER (PARTITION BY num_cpf_cnpj
                      ORDER BY dat_associacao DESC NULLS LAST, num_linha) AS rn FROM r)
SELECT num_cpf_cnpj, num_linha, dat_associacao, des_nome_associado, rn = 1 AS mantida
FROM ranked WHERE n > 1
"""

BRANCH_NAME_CONFLICTS_SQL = f"""
WITH r AS ({CLEAN_BRANCH_ROWS_SQL}),
a AS (SELECT cod_cooperativa || '|' || CAST(cod_agencia AS VARCHAR) AS chave, des_nome_agencia AS nome,
             count(*) AS qtd_linhas FROM r WHERE des_nome_agencia IS NOT NULL GROUP BY 1, 2),
c AS (SELECT cod_cooperativa AS chave, des_nome_cooperativa AS nome, count(*) AS qtd_linhas
      FROM r WHERE des_nome_cooperativa IS NOT NULL GROUP BY 1, 2)
SELECT 'agencia' AS tipo, chave, nome, qtd_linhas FROM a
WHERE chave IN (SELECT chave FROM a GROUP BY chave HAVING count(*) > 1)
UNION ALL
SELECT 'cooperativa', chave, nome, qtd_linhas FROM c
WHERE chave IN (SELECT chave FROM c GROUP BY chave HAVING count(*) > 1)
"""

CHECK_DUPLICATE_KEYS_SQL = f"""
SELECT 'members' AS tabela, num_cpf_cnpj AS chave, count(*) AS qtd_linhas
FROM ({CLEAN_MEMBER_ROWS_SQL}) GROUP BY num_cpf_cnpj HAVING count(*) > 1
UNION ALL
SELECT 'branches', cod_cooperativa || '|' || CAST(cod_agencia AS VARCHAR), count(*)
FROM ({CLEAN_BRANCH_ROWS_SQL}) GROUP BY cod_cooperativa, cod_agencia HAVING count(*) > 1
"""


def _null_profile_sql(source: str, table: str, columns: list[str]) -> str:
    counts = ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS n_{c}" for c in columns)
    pairs = " UNION ALL ".join(f"SELECT '{table}' AS tabela, '{c}' AS coluna, n_{c} AS qtd_nulos, rows AS qtd_linhas FROM s"
                               for c in columns)
    return f"SELECT * FROM (WITH s AS (SELECT count(*) AS rows, {counts} FROM ({source})) {pairs}) WHERE qtd_nulos > 0"


NULL_PROFILE_SQL = " UNION ALL ".join([
    _null_profile_sql(CLEAN_MEMBERS_SQL, "members", MEMBER_COLUMNS),
    _null_profile_sql(CLEAN_BRANCHES_SQL, "branches", BRANCH_COLUMNS),
    _null_profile_sql(CLEAN_TRANSACTIONS_SQL, "transactions", TRANSACTION_COLUMNS),
])
