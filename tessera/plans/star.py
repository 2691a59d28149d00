"""Star schema: calendar, member, branch, card, modality and city dimensions,
and the transaction fact.

Dimensions keep type 1 history: a reload overwrites attributes in place and
keeps each key's surrogate and first load stamp. New keys are numbered after
the current maximum in natural-key order (``assign_surrogate_keys``), so keys
are unique and stable across reloads. The fact reuses the staged transaction
id as its key and only appends transactions it does not hold yet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import calendar_columns, date_literal, month_start, timestamp_literal
from tessera.operators import assign_surrogate_keys, insert_if_absent, latest_value_per_key, upsert
from tessera.plans import cleaning, staging
from tessera.session import configure, written
from tessera.sources.feeds import Feeds
from tessera.sources.warehouse import Warehouse
from tessera.tables import (
    DIM_AGENCIA,
    DIM_ASSOCIADO,
    DIM_CARTAO,
    DIM_LOCALIDADE,
    DIM_MODALIDADE,
    DIM_TEMPO,
    FCT_TRANSACOES,
)

RUN_TS = dt.datetime(2026, 1, 15, 0, 0, 0)
CALENDAR_2025 = (dt.date(2025, 1, 1), dt.date(2025, 12, 31))

# The two modality rows seeded into the modality dimension, with their keys.
MODALITY_ROWS = [(1, "CREDITO"), (2, "DEBITO")]

FACT_COLUMNS = [
    "num_linha", "dat_completa", "num_cpf_cnpj", "cod_cooperativa", "cod_agencia", "num_plastico",
    "nom_modalidade", "nom_cidade_estabelecimento", "dat_hora_transacao", "vlr_transacao",
]


# -- calendar -------------------------------------------------------------------

def calendar_from_bounds(bounds: DataFrame, language: str = "en") -> DataFrame:
    """One calendar row per day between the ``first`` and ``last`` dates of a one-row frame."""
    days = bounds.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("d"))
    cols = calendar_columns("d", language)
    return days.select(*[c.alias(n) for n, c in cols.items()])


def calendar_for_range(spark: SparkSession, first: dt.date, last: dt.date, language: str = "en") -> DataFrame:
    bounds = spark.range(1).select(date_literal(first).alias("first"), date_literal(last).alias("last"))
    return calendar_from_bounds(bounds, language)


def calendar_for_staged_years(staged: DataFrame, language: str = "en") -> DataFrame:
    """Every day of every calendar year present in the staged transactions."""
    years = staged.agg(F.min(F.year("dat_transacao")).alias("lo"), F.max(F.year("dat_transacao")).alias("hi"))
    bounds = years.where(F.col("lo").isNotNull()).select(
        F.make_date("lo", F.lit(1), F.lit(1)).alias("first"), F.make_date("hi", F.lit(12), F.lit(31)).alias("last"))
    return calendar_from_bounds(bounds, language)


def in_calendar(ts: Column, first: dt.date, last: dt.date) -> Column:
    """Whether a timestamp falls on a day of a contiguous calendar."""
    return (ts >= timestamp_literal(first)) & (ts < timestamp_literal(last + dt.timedelta(days=1)))


# -- dimensions -----------------------------------------------------------------

def _max_key(df: DataFrame, key: str) -> int:
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def upsert_dimension(
    target: DataFrame, source: DataFrame, natural_key: list[str], sk: str,
    update_cols: list[str], run_ts: dt.datetime | None,
) -> DataFrame:
    """Type 1 upsert that numbers new keys after the current maximum surrogate."""
    # Known and new keys are taken from one stored merge.
    merged = written(upsert(target, source, natural_key, update_cols), "merged-dimension")
    existing = merged.where(F.col(sk).isNotNull())
    fresh = merged.where(F.col(sk).isNull()).drop(sk)
    if run_ts is not None:
        fresh = fresh.withColumn("dat_carga", timestamp_literal(run_ts))
    numbered = assign_surrogate_keys(fresh, natural_key, sk, _max_key(target, sk) + 1)
    sk_type = target.schema[sk].dataType
    return existing.unionByName(numbered.withColumn(sk, F.col(sk).cast(sk_type)).select(*target.columns))


def member_source(members: DataFrame, bands: DataFrame) -> DataFrame:
    """Cleaned members with the band label looked up by code."""
    return members.drop("des_faixa_renda", "num_linha").join(bands, "cod_faixa_renda", "left")


def build_dim_member(target: DataFrame, members: DataFrame, bands: DataFrame, run_ts: dt.datetime) -> DataFrame:
    source = member_source(members, bands)
    update = ["des_nome_associado", "dat_associacao", "cod_faixa_renda", "des_faixa_renda"]
    return upsert_dimension(target, source, ["num_cpf_cnpj"], "sk_associado", update, run_ts)


def build_dim_branch(target: DataFrame, branches: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return upsert_dimension(
        target, branches.drop("num_linha"), ["cod_cooperativa", "cod_agencia"], "sk_agencia",
        ["des_nome_cooperativa", "des_nome_agencia"], run_ts)


def card_accounts(staged: DataFrame) -> DataFrame:
    """Each card with the account of its latest transaction (ties to the last line)."""
    return latest_value_per_key(staged, "num_plastico", "cod_conta", "dat_transacao", "num_linha")


def build_dim_card(target: DataFrame, staged: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return upsert_dimension(target, card_accounts(staged), ["num_plastico"], "sk_cartao", ["cod_conta"], run_ts)


def build_dim_city(target: DataFrame, staged: DataFrame) -> DataFrame:
    cities = staged.where(F.col("nom_cidade_estabelecimento").isNotNull()).select(
        "nom_cidade_estabelecimento").distinct()
    fresh = insert_if_absent(target, cities, ["nom_cidade_estabelecimento"])
    numbered = assign_surrogate_keys(fresh, ["nom_cidade_estabelecimento"], "sk_localidade", _max_key(target, "sk_localidade") + 1)
    return target.unionByName(numbered.select(F.col("sk_localidade").cast("int"), "nom_cidade_estabelecimento"))


def build_dim_modality(spark: SparkSession, target: DataFrame) -> DataFrame:
    seed = spark.createDataFrame(MODALITY_ROWS, "sk_modalidade int, nom_modalidade string")
    return target.unionByName(insert_if_absent(target, seed, ["nom_modalidade"]))


def fact_candidates(staged: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Staged rows that belong in the fact: a modality and a day of the calendar."""
    return staged.where(F.col("nom_modalidade").isNotNull() & in_calendar(F.col("dat_transacao"), first, last))


def fact_natural(staged: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Fact rows with natural keys instead of surrogates."""
    return fact_candidates(staged, first, last).select(
        "num_linha", F.col("dat_transacao").cast("date").alias("dat_completa"), "num_cpf_cnpj",
        "cod_cooperativa", "cod_agencia", "num_plastico", "nom_modalidade", "nom_cidade_estabelecimento",
        F.col("dat_transacao").alias("dat_hora_transacao"), "vlr_transacao")


def build_fact(staged: DataFrame, dims: dict[str, DataFrame], first: dt.date, last: dt.date,
               run_ts: dt.datetime, present: DataFrame) -> DataFrame:
    """Fact rows that ``present`` lacks, with the six surrogate keys, looked up from the stored dimensions.

    The calendar key is the day's yyyymmdd number, so the calendar join only
    checks membership; the modality dimension has two rows. Branches and cities
    come before members and cards, so rows are narrow once they have to move, and
    rows that the fact holds already (``present`` has their month and key) are left
    out before that.
    """
    rows = fact_candidates(staged, first, last).withColumns({
        "dat_completa": F.col("dat_transacao").cast("date"), "mes": month_start("dat_transacao"),
        "sk_transacao": F.col("id_transacao")})
    calendar = dims["dim_tempo"].select("dat_completa", "sk_tempo")
    rows = rows.withColumn("_membro", staging.member_digest(F.col("num_cpf_cnpj")))
    members = dims["dim_associado"].select(staging.member_digest(F.col("num_cpf_cnpj")), "sk_associado")
    branches = dims["dim_agencia"].select("cod_cooperativa", "cod_agencia", "sk_agencia")
    cards = dims["dim_cartao"].select("num_plastico", "sk_cartao")
    modalities = dims["dim_modalidade"].select("nom_modalidade", "sk_modalidade")
    cities = dims["dim_localidade"].select("nom_cidade_estabelecimento", "sk_localidade")
    joined = rows.join(F.broadcast(calendar), "dat_completa").join(F.broadcast(modalities), "nom_modalidade")
    joined = joined.join(branches, ["cod_cooperativa", "cod_agencia"])
    joined = joined.join(cities, ["nom_cidade_estabelecimento"], "left")
    joined = insert_if_absent(present, joined, ["mes", "sk_transacao"])
    joined = joined.join(members, ["_membro"])
    joined = joined.join(cards, ["num_plastico"])
    return joined.select(
        "sk_transacao", "sk_tempo", "sk_associado", "sk_agencia", "sk_cartao",
        "sk_modalidade", "sk_localidade", F.col("dat_transacao").alias("dat_hora_transacao"), "vlr_transacao",
        timestamp_literal(run_ts).alias("dat_carga"), "mes")


# -- warehouse loads --------------------------------------------------------------

def _target(warehouse: Warehouse, spec) -> DataFrame:
    warehouse.create(spec)
    return warehouse.read(spec.name)


def load_star(warehouse: Warehouse, feeds: Feeds, staged: DataFrame, run_ts: dt.datetime = RUN_TS,
              calendar: tuple[dt.date, dt.date] = CALENDAR_2025,
              new_rows: DataFrame | None = None) -> dict[str, DataFrame]:
    """Load the dimensions, then the fact; returns the stored tables.

    ``new_rows`` are the staged rows that the star has not seen, by default all.
    Cards read every staged row, since a late row need not be a card's latest.
    """
    new_rows = staged if new_rows is None else new_rows
    spark = warehouse.spark
    members = written(cleaning.build_clean_members(feeds.member_feed), "members")
    bands = cleaning.build_income_bands(members)
    branches = cleaning.build_clean_branches(feeds.coop_branch_feed)
    first, last = calendar

    if not warehouse.exists("dim_associado"):
        warehouse.write("dim_associado", feeds.member_dim_prior)
    stored = {}
    calendar_rows = calendar_for_range(spark, first, last)
    stored["dim_tempo"] = warehouse.write(
        "dim_tempo", _target(warehouse, DIM_TEMPO).unionByName(
            insert_if_absent(_target(warehouse, DIM_TEMPO), calendar_rows, ["dat_completa"])))
    stored["dim_associado"] = warehouse.write(
        "dim_associado", build_dim_member(_target(warehouse, DIM_ASSOCIADO), members, bands, run_ts))
    stored["dim_agencia"] = warehouse.write(
        "dim_agencia", build_dim_branch(_target(warehouse, DIM_AGENCIA), branches, run_ts))
    stored["dim_cartao"] = warehouse.write(
        "dim_cartao", build_dim_card(_target(warehouse, DIM_CARTAO), staged, run_ts))
    stored["dim_modalidade"] = warehouse.write(
        "dim_modalidade", build_dim_modality(spark, _target(warehouse, DIM_MODALIDADE)))
    stored["dim_localidade"] = warehouse.write(
        "dim_localidade", build_dim_city(_target(warehouse, DIM_LOCALIDADE), new_rows))

    stored["fct_transacoes"] = load_fact(warehouse, new_rows, stored, run_ts, calendar)
    return stored


def same_months(fact: DataFrame, staged: DataFrame) -> DataFrame:
    """The fact's rows in months that ``staged`` has; other months' files are not read."""
    months = staged.select(month_start("dat_transacao").alias("mes")).distinct().collect()
    return fact.where(F.col("mes").isin([row.mes for row in months]))


def load_fact(warehouse: Warehouse, staged: DataFrame, dims: dict[str, DataFrame], run_ts: dt.datetime = RUN_TS,
              calendar: tuple[dt.date, dt.date] = CALENDAR_2025) -> DataFrame:
    """Add the staged transactions that the stored fact does not hold yet.

    Only keys are compared, and only in the months of the staged rows.
    """
    present = same_months(_target(warehouse, FCT_TRANSACOES), staged).select("mes", "sk_transacao")
    return warehouse.append("fct_transacoes", build_fact(staged, dims, *calendar, run_ts, present))


def _fresh(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    return warehouse or Warehouse.fresh(spark, "star")


# -- jobs ------------------------------------------------------------------------

def dim_calendar_staged_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar covering every year of the staged transactions."""
    configure(spark)
    return calendar_for_staged_years(staging.staged_rows(Feeds(spark, data_dir)))


def dim_member(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS,
               warehouse: Warehouse | None = None) -> DataFrame:
    """Member dimension: the prior dimension upserted with the cleaned members."""
    configure(spark)
    feeds = Feeds(spark, data_dir)
    warehouse = _fresh(spark, warehouse)
    if not warehouse.exists("dim_associado"):
        warehouse.write("dim_associado", feeds.member_dim_prior)
    members = cleaning.build_clean_members(feeds.member_feed)
    dim = build_dim_member(warehouse.read("dim_associado"), members, cleaning.build_income_bands(members), run_ts)
    return warehouse.write("dim_associado", dim)


def dim_branch(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS,
               warehouse: Warehouse | None = None) -> DataFrame:
    """Branch dimension from the cleaned branches; names overwritten on a key match."""
    configure(spark)
    feeds = Feeds(spark, data_dir)
    warehouse = _fresh(spark, warehouse)
    branches = cleaning.build_clean_branches(feeds.coop_branch_feed)
    return warehouse.write("dim_agencia", build_dim_branch(_target(warehouse, DIM_AGENCIA), branches, run_ts))


def dim_card(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS,
             warehouse: Warehouse | None = None) -> DataFrame:
    """Card dimension: each staged card with the account of its latest transaction."""
    configure(spark)
    warehouse = _fresh(spark, warehouse)
    staged = staging.staged_rows(Feeds(spark, data_dir))
    return warehouse.write("dim_cartao", build_dim_card(_target(warehouse, DIM_CARTAO), staged, run_ts))


def dim_city(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """City dimension: distinct non-NULL merchant cities of the staged rows."""
    configure(spark)
    warehouse = _fresh(spark, warehouse)
    staged = staging.staged_rows(Feeds(spark, data_dir))
    return warehouse.write("dim_localidade", build_dim_city(_target(warehouse, DIM_LOCALIDADE), staged))


def fact_transactions(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS,
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Load the star and return the stored fact with natural keys for reading.

    The natural keys are read back through the stored dimensions, which
    checks that every surrogate resolves.
    """
    configure(spark)
    feeds = Feeds(spark, data_dir)
    warehouse = _fresh(spark, warehouse)
    stored = load_star(warehouse, feeds, written(staging.staged_rows(feeds), "staged"), run_ts)
    return natural_fact_from_star(stored)


def fact_rerun_counts(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Rows offered to, added to and held by the fact in two loads of the same staged transactions."""
    configure(spark)
    feeds = Feeds(spark, data_dir)
    warehouse = _fresh(spark, None)
    staged = written(staging.staged_rows(feeds), "staged")
    offered = staged.count()
    stored = load_star(warehouse, feeds, staged, run_ts)
    first = stored["fct_transacoes"].count()
    second = load_fact(warehouse, staged, stored, run_ts).count()
    return spark.createDataFrame(
        [(1, offered, first, first), (2, offered, second - first, second)],
        "carga int, qtd_lidas bigint, qtd_inseridas bigint, qtd_linhas bigint")


def natural_fact_from_star(stored: dict[str, DataFrame]) -> DataFrame:
    """The stored fact with each surrogate replaced by its natural key."""
    fact = stored["fct_transacoes"]
    joined = fact.join(F.broadcast(stored["dim_tempo"].select("sk_tempo", "dat_completa")), "sk_tempo")
    joined = joined.join(F.broadcast(stored["dim_modalidade"]), "sk_modalidade")
    joined = joined.join(stored["dim_cartao"].select("sk_cartao", "num_plastico"), ["sk_cartao"])
    joined = joined.join(stored["dim_associado"].select("sk_associado", "num_cpf_cnpj"), ["sk_associado"])
    joined = joined.join(stored["dim_agencia"].select("sk_agencia", "cod_cooperativa", "cod_agencia"), ["sk_agencia"])
    joined = joined.join(stored["dim_localidade"], ["sk_localidade"], "left")
    return (
        joined.select(F.col("sk_transacao").alias("num_linha"), "dat_completa", "num_cpf_cnpj", "cod_cooperativa",
                "cod_agencia", "num_plastico", "nom_modalidade", "nom_cidade_estabelecimento",
                "dat_hora_transacao", "vlr_transacao")
    )


def star_load(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS,
              warehouse: Warehouse | None = None) -> DataFrame:
    """Build the whole star and return the row count of each stored table."""
    configure(spark)
    feeds = Feeds(spark, data_dir)
    warehouse = _fresh(spark, warehouse)
    stored = load_star(warehouse, feeds, written(staging.staged_rows(feeds), "staged"), run_ts)
    counts = [(name, df.count()) for name, df in stored.items()]
    return spark.createDataFrame(counts, "tabela string, qtd_linhas bigint")


def fact_exclusions_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows kept in the fact and excluded from it, by reason."""
    configure(spark)
    first, last = CALENDAR_2025
    staged = staging.staged_rows(Feeds(spark, data_dir))
    reason = (
        F.when(F.col("nom_modalidade").isNull(), "sem_modalidade")
        .when(~in_calendar(F.col("dat_transacao"), first, last), "fora_calendario")
        .otherwise("incluida")
    )
    counts = staged.groupBy(reason.alias("motivo")).agg(
        F.count(F.lit(1)).alias("qtd_transacoes"), F.sum("vlr_transacao").alias("vlr_total"))
    reasons = spark.createDataFrame([("incluida",), ("sem_modalidade",), ("fora_calendario",)], "motivo string")
    return reasons.join(counts, "motivo", "left").select(
        "motivo", F.coalesce("qtd_transacoes", F.lit(0)).cast("bigint").alias("qtd_transacoes"),
        F.col("vlr_total").cast("decimal(25,2)").alias("vlr_total"))


def member_dim_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored member attributes the next upsert overwrites, with old and new values."""
    configure(spark)
    feeds = Feeds(spark, data_dir)
    members = cleaning.build_clean_members(feeds.member_feed)
    source = member_source(members, cleaning.build_income_bands(members))
    attrs = ["des_nome_associado", "dat_associacao", "cod_faixa_renda", "des_faixa_renda"]
    old = feeds.member_dim_prior.select("num_cpf_cnpj", *[F.col(a).alias(f"o_{a}") for a in attrs])
    new = source.select("num_cpf_cnpj", *[F.col(a).alias(f"n_{a}") for a in attrs])

    def text(c: Column) -> Column:
        return c.cast("string")

    changes = F.array(*[
        F.when(~F.col(f"o_{a}").eqNullSafe(F.col(f"n_{a}")), F.struct(
            F.lit(a).alias("atributo"), text(F.col(f"o_{a}")).alias("valor_anterior"),
            text(F.col(f"n_{a}")).alias("valor_novo")))
        for a in attrs
    ])
    return (
        old.join(new, "num_cpf_cnpj")
        .select("num_cpf_cnpj", F.explode(changes).alias("c"))
        .where(F.col("c").isNotNull())
        .select("num_cpf_cnpj", "c.atributo", "c.valor_anterior", "c.valor_novo")
    )


# -- the same results restated in DuckDB SQL, for tests ---------------------------

_STAGED = staging.STAGED_FULL_SQL

FACT_TRANSACTIONS_SQL = f"""
SELECT num_linha, CAST(dat_transacao AS DATE) AS dat_completa, num_cpf_cnpj, cod_cooperativa, cod_agencia,
       num_plastico, nom_modalidade, nom_cidade_estabelecimento, dat_transacao AS dat_hora_transacao,
       vlr_transacao
FROM ({_STAGED})
WHERE nom_modalidade IS NOT NULL AND CAST(dat_transacao AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
"""

FACT_EXCLUSIONS_BY_REASON_SQL = f"""
WITH s AS (SELECT CASE WHEN nom_modalidade IS NULL THEN 'sem_modalidade'
                       WHEN CAST(dat_transacao AS DATE) NOT BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
                       THEN 'fora_calendario' ELSE 'incluida' END AS motivo, vlr_transacao
           FROM ({_STAGED})),
r(motivo) AS (VALUES ('incluida'), ('sem_modalidade'), ('fora_calendario'))
SELECT r.motivo, count(s.motivo) AS qtd_transacoes, CAST(sum(s.vlr_transacao) AS DECIMAL(25,2)) AS vlr_total
FROM r LEFT JOIN s USING (motivo) GROUP BY r.motivo
"""

DIM_CALENDAR_STAGED_YEARS_SQL = f"""
WITH b AS (SELECT min(year(dat_transacao)) AS lo, max(year(dat_transacao)) AS hi FROM ({_STAGED})),
d AS (SELECT CAST(g AS DATE) AS d FROM b, generate_series(make_date(lo, 1, 1), make_date(hi, 12, 31),
      INTERVAL 1 DAY) t(g))
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER), d, CAST(year(d) AS SMALLINT),
       CAST(CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AS SMALLINT), CAST(quarter(d) AS SMALLINT),
       CAST(month(d) AS SMALLINT), strftime(d, '%B'), CAST(weekofyear(d) AS SMALLINT),
       CAST(day(d) AS SMALLINT), CAST(isodow(d) AS SMALLINT), strftime(d, '%A'), isodow(d) >= 6
FROM d
"""

DIM_BRANCH_SQL = f"""
SELECT row_number() OVER (ORDER BY cod_cooperativa, cod_agencia) AS sk_agencia, cod_cooperativa,
       des_nome_cooperativa, cod_agencia, des_nome_agencia, TIMESTAMP '2026-01-15 00:00:00' AS dat_carga
FROM ({cleaning.CLEAN_BRANCHES_SQL})
"""

DIM_CARD_SQL = f"""
SELECT row_number() OVER (ORDER BY num_plastico) AS sk_cartao, num_plastico,
       arg_max(cod_conta, (dat_transacao, num_linha)) AS cod_conta, TIMESTAMP '2026-01-15 00:00:00' AS dat_carga
FROM ({_STAGED}) GROUP BY num_plastico
"""

DIM_CITY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY nom_cidade_estabelecimento) AS INTEGER) AS sk_localidade,
       nom_cidade_estabelecimento
FROM (SELECT DISTINCT nom_cidade_estabelecimento FROM ({_STAGED}) WHERE nom_cidade_estabelecimento IS NOT NULL)
"""

_MEMBER_SOURCE_SQL = f"""
SELECT m.num_cpf_cnpj, m.des_nome_associado, m.dat_associacao, m.cod_faixa_renda, b.des_faixa_renda
FROM ({cleaning.CLEAN_MEMBERS_SQL}) m LEFT JOIN ({cleaning.INCOME_BANDS_SQL}) b USING (cod_faixa_renda)
"""

DIM_MEMBER_SQL = f"""
WITH s AS ({_MEMBER_SOURCE_SQL}),
mx AS (SELECT COALESCE(max(sk_associado), 0) AS mx FROM member_dim_prior)
SELECT t.sk_associado, t.num_cpf_cnpj,
       CASE WHEN s.num_cpf_cnpj IS NOT NULL THEN s.des_nome_associado ELSE t.des_nome_associado END,
       CASE WHEN s.num_cpf_cnpj IS NOT NULL THEN s.dat_associacao ELSE t.dat_associacao END,
       CASE WHEN s.num_cpf_cnpj IS NOT NULL THEN s.cod_faixa_renda ELSE t.cod_faixa_renda END,
       CASE WHEN s.num_cpf_cnpj IS NOT NULL THEN s.des_faixa_renda ELSE t.des_faixa_renda END,
       t.dat_carga
FROM member_dim_prior t LEFT JOIN s USING (num_cpf_cnpj)
UNION ALL
SELECT (SELECT mx FROM mx) + row_number() OVER (ORDER BY s.num_cpf_cnpj), s.num_cpf_cnpj, s.des_nome_associado,
       s.dat_associacao, s.cod_faixa_renda, s.des_faixa_renda, TIMESTAMP '2026-01-15 00:00:00'
FROM s WHERE s.num_cpf_cnpj NOT IN (SELECT num_cpf_cnpj FROM member_dim_prior)
"""

MEMBER_DIM_CHANGES_SQL = f"""
WITH s AS ({_MEMBER_SOURCE_SQL}),
j AS (SELECT t.num_cpf_cnpj,
             t.des_nome_associado AS o1, s.des_nome_associado AS n1,
             CAST(t.dat_associacao AS VARCHAR) AS o2, CAST(s.dat_associacao AS VARCHAR) AS n2,
             CAST(t.cod_faixa_renda AS VARCHAR) AS o3, CAST(s.cod_faixa_renda AS VARCHAR) AS n3,
             t.des_faixa_renda AS o4, s.des_faixa_renda AS n4
      FROM member_dim_prior t JOIN s USING (num_cpf_cnpj))
SELECT num_cpf_cnpj, 'des_nome_associado', o1, n1 FROM j WHERE o1 IS DISTINCT FROM n1
UNION ALL SELECT num_cpf_cnpj, 'dat_associacao', o2, n2 FROM j WHERE o2 IS DISTINCT FROM n2
UNION ALL SELECT num_cpf_cnpj, 'cod_faixa_renda', o3, n3 FROM j WHERE o3 IS DISTINCT FROM n3
UNION ALL SELECT num_cpf_cnpj, 'des_faixa_renda', o4, n4 FROM j WHERE o4 IS DISTINCT FROM n4
"""

STAR_LOAD_SQL = f"""
SELECT 'dim_tempo' AS tabela, CAST(365 AS BIGINT) AS qtd_linhas
UNION ALL SELECT 'dim_associado', count(*) FROM ({DIM_MEMBER_SQL})
UNION ALL SELECT 'dim_agencia', count(*) FROM ({DIM_BRANCH_SQL})
UNION ALL SELECT 'dim_cartao', count(*) FROM ({DIM_CARD_SQL})
UNION ALL SELECT 'dim_modalidade', 2
UNION ALL SELECT 'dim_localidade', count(*) FROM ({DIM_CITY_SQL})
UNION ALL SELECT 'fct_transacoes', count(*) FROM ({FACT_TRANSACTIONS_SQL})
"""
