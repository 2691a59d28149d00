"""Definitions of the warehouse tables: columns, keys and constraints.

Parquet does not enforce keys, NOT NULL or lengths, so each table carries its
constraints as data; the quality operators check them before a write.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT16 = (-32768, 32767)
INT32 = (-2147483648, 2147483647)


@dataclass(frozen=True)
class TableSpec:
    name: str
    ddl: str
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType([StructField(n, _type(t), True) for n, t in _columns(self.ddl)])

    @property
    def columns(self) -> list[str]:
        return [n for n, _ in _columns(self.ddl)]


_SIMPLE_TYPES = {
    "SMALLINT": ShortType(), "INT": IntegerType(), "BIGINT": LongType(), "STRING": StringType(),
    "DATE": DateType(), "TIMESTAMP_NTZ": TimestampNTZType(), "BOOLEAN": BooleanType(),
}


def _columns(ddl: str) -> list[tuple[str, str]]:
    parts = re.split(r",\s*(?![^()]*\))", ddl)
    return [tuple(p.strip().split(None, 1)) for p in parts]


def _type(name: str) -> DataType:
    m = re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", name)
    return DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE_TYPES[name]


DIM_FAIXA_RENDA = TableSpec(
    "dim_faixa_renda",
    "cod_faixa_renda SMALLINT, des_faixa_renda STRING",
    key=("cod_faixa_renda",),
    required=("cod_faixa_renda", "des_faixa_renda"),
    max_length={"des_faixa_renda": 50},
)

STG_AGENCIAS = TableSpec(
    "stg_agencias",
    "cod_cooperativa STRING, des_nome_cooperativa STRING, cod_agencia SMALLINT, "
    "des_nome_agencia STRING",
    key=("cod_cooperativa", "cod_agencia"),
    required=("cod_cooperativa", "des_nome_cooperativa", "cod_agencia", "des_nome_agencia"),
    max_length={"cod_cooperativa": 4, "des_nome_cooperativa": 100, "des_nome_agencia": 100},
)

STG_ASSOCIADOS = TableSpec(
    "stg_associados",
    "num_cpf_cnpj STRING, des_nome_associado STRING, dat_associacao DATE, "
    "cod_faixa_renda SMALLINT",
    key=("num_cpf_cnpj",),
    required=("num_cpf_cnpj", "des_nome_associado"),
    max_length={"num_cpf_cnpj": 64, "des_nome_associado": 100},
)

STG_TRANSACOES = TableSpec(
    "stg_transacoes",
    "num_linha BIGINT, id_transacao BIGINT, id_lote STRING, num_cpf_cnpj STRING, "
    "cod_cooperativa STRING, cod_agencia SMALLINT, cod_conta INT, num_plastico BIGINT, "
    "dat_transacao TIMESTAMP_NTZ, vlr_transacao DECIMAL(15,2), nom_modalidade STRING, "
    "nom_cidade_estabelecimento STRING, dat_recebimento TIMESTAMP_NTZ, mes DATE",
    key=("id_transacao",),
    required=(
        "id_transacao", "num_cpf_cnpj", "cod_cooperativa", "cod_agencia", "cod_conta",
        "num_plastico", "dat_transacao",
    ),
    max_length={
        "num_cpf_cnpj": 64, "cod_cooperativa": 4, "nom_modalidade": 10,
        "nom_cidade_estabelecimento": 100,
    },
    partition_by=("mes",),
)

FLAT_ASSOCIADOS = TableSpec(
    "flat_associados",
    "num_cpf_cnpj STRING, des_nome_associado STRING, dat_associacao DATE, "
    "cod_faixa_renda SMALLINT, des_faixa_renda STRING, cod_cooperativa_principal STRING, "
    "cod_agencia_principal SMALLINT, des_agencia_principal STRING, "
    "flg_associado_frequente BOOLEAN, flg_ativo_credito BOOLEAN, flg_ativo_debito BOOLEAN, "
    "qtd_transacoes_3m INT, vlr_total_3m DECIMAL(15,2), vlr_credito_3m DECIMAL(15,2), "
    "vlr_debito_3m DECIMAL(15,2), dat_ultima_transacao TIMESTAMP_NTZ, "
    "dat_geracao_flat TIMESTAMP_NTZ",
    key=("num_cpf_cnpj",),
    required=("num_cpf_cnpj",),
)

DIM_TEMPO = TableSpec(
    "dim_tempo",
    "sk_tempo INT, dat_completa DATE, num_ano SMALLINT, num_semestre SMALLINT, "
    "num_trimestre SMALLINT, num_mes SMALLINT, des_mes STRING, num_semana_ano SMALLINT, "
    "num_dia_mes SMALLINT, num_dia_semana SMALLINT, des_dia_semana STRING, "
    "flg_fim_semana BOOLEAN",
    key=("dat_completa",),
)

DIM_ASSOCIADO = TableSpec(
    "dim_associado",
    "sk_associado BIGINT, num_cpf_cnpj STRING, des_nome_associado STRING, "
    "dat_associacao DATE, cod_faixa_renda SMALLINT, des_faixa_renda STRING, "
    "dat_carga TIMESTAMP_NTZ",
    key=("num_cpf_cnpj",),
)

DIM_AGENCIA = TableSpec(
    "dim_agencia",
    "sk_agencia BIGINT, cod_cooperativa STRING, des_nome_cooperativa STRING, "
    "cod_agencia SMALLINT, des_nome_agencia STRING, dat_carga TIMESTAMP_NTZ",
    key=("cod_cooperativa", "cod_agencia"),
)

DIM_CARTAO = TableSpec(
    "dim_cartao",
    "sk_cartao BIGINT, num_plastico BIGINT, cod_conta INT, dat_carga TIMESTAMP_NTZ",
    key=("num_plastico",),
)

DIM_MODALIDADE = TableSpec(
    "dim_modalidade",
    "sk_modalidade INT, nom_modalidade STRING",
    key=("nom_modalidade",),
)

DIM_LOCALIDADE = TableSpec(
    "dim_localidade",
    "sk_localidade INT, nom_cidade_estabelecimento STRING",
    key=("nom_cidade_estabelecimento",),
)

FCT_TRANSACOES = TableSpec(
    "fct_transacoes",
    "sk_transacao BIGINT, sk_tempo INT, sk_associado BIGINT, sk_agencia BIGINT, "
    "sk_cartao BIGINT, sk_modalidade INT, sk_localidade INT, "
    "dat_hora_transacao TIMESTAMP_NTZ, vlr_transacao DECIMAL(15,2), "
    "dat_carga TIMESTAMP_NTZ, mes DATE",
    key=("sk_transacao",),
    partition_by=("mes",),
)

# Load log of the transaction staging: one row per batch and attempt state.
CONTROLE_LOTES = TableSpec(
    "controle_lotes",
    "id_lote STRING, nom_arquivo STRING, dat_carga TIMESTAMP_NTZ, qtd_linhas BIGINT, "
    "des_status STRING",
    key=("id_lote",),
)

# Staged batches whose rows the star has taken in, recorded after the fact was loaded.
LOTES_ESTRELA = TableSpec("lotes_estrela", "id_lote STRING", key=("id_lote",))

# Row audit written by the staging load.
AUDITORIA_CARGA = TableSpec(
    "auditoria_carga",
    "feed STRING, qtd_lidas BIGINT, qtd_duplicadas BIGINT, qtd_descartadas BIGINT, "
    "qtd_gravadas BIGINT",
    key=("feed",),
)

WAREHOUSE_TABLES = (
    DIM_FAIXA_RENDA, STG_AGENCIAS, STG_ASSOCIADOS, STG_TRANSACOES, FLAT_ASSOCIADOS,
    DIM_TEMPO, DIM_ASSOCIADO, DIM_AGENCIA, DIM_CARTAO, DIM_MODALIDADE, DIM_LOCALIDADE,
    FCT_TRANSACOES,
)

TABLES = {t.name: t for t in WAREHOUSE_TABLES + (CONTROLE_LOTES, LOTES_ESTRELA, AUDITORIA_CARGA)}
