"""A small worked example from raw feed text to the activity table and reports.

All rows are made up for the test: invented tax ids (m1..m4), names, cards
and cities, including deliberately dirty values (padding, lower case, a
duplicate member, an impossible date, a bad amount, an unmapped modality).
"""

import datetime as dt
import decimal

import pytest

from tessera.plans import reports, star

D = decimal.Decimal

MEMBERS = [
    (1, "m1", "ana antiga", "01/02/2019", "3", "alta"),
    (2, " m1 ", " Ana Lima ", "15/06/2021", "1", "baixa"),
    (3, "m2", "Jo?o Reis", "5/3/2020", "2", "média"),
    (4, "m3", "Bia Melo", "31/02/2020", "x", ""),
    (5, "m4", "Caio Luz", "10/10/2022", "1", "baixa"),
]
BRANCHES = [
    (1, "101", "coop sul", "1", "centro"),
    (2, "101", "coop sul", "1", "centro novo"),
    (3, "101", "coop sul", "2", "porto"),
    (4, "7", "coop norte", "1", "praça"),
]
TRANSACTIONS = [
    ("m1", "101", "1", "10", "9001", "01/10/2025 00:00:00", "1.234,56", "Crédito", "recife"),
    ("m1", "101", "1", "10", "9001", "15/11/2025 12:00:00", "10,00", "DEBITO", " Recife"),
    ("m1", "101", "2", "11", "9001", "31/12/2025 23:59:59", "5,50", "0", "natal"),
    ("m1", "101", "2", "12", "9001", "01/01/2026 00:00:00", "99,00", "CREDITO", "natal"),
    ("m2", "101", "2", "20", "9002", "10/10/2025 08:00:00", "20,00", "Débito", ""),
    ("m2", "7", "1", "20", "9002", "11/10/2025 08:00:00", "abc", "DEBITO", "belém"),
    ("m3", "7", "1", "30", "9003", "30/09/2025 23:59:59", "-7,25", "CREDITO", "belém"),
    ("m3", "7", "1", "30", "9003", "31/11/2025 10:00:00", "1,00", "CREDITO", "belém"),
]


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    spark.createDataFrame(MEMBERS, "num_linha long, num_cpf_cnpj string, des_nome_associado string, "
                          "dat_associacao string, cod_faixa_renda string, des_faixa_renda string") \
        .write.parquet(str(folder / "member_feed.parquet"))
    spark.createDataFrame(BRANCHES, "num_linha long, cod_cooperativa string, des_nome_cooperativa string, "
                          "cod_agencia string, des_nome_agencia string") \
        .write.parquet(str(folder / "coop_branch_feed.parquet"))
    received = dt.datetime(2026, 1, 2, 3, 0, 0)
    rows = [(i + 1, "transacoes_20260102.csv", "LT1", received) + t for i, t in enumerate(TRANSACTIONS)]
    spark.createDataFrame(rows, "num_linha long, nom_arquivo string, id_lote string, dat_recebimento timestamp_ntz, "
                          "num_cpf_cnpj string, cod_cooperativa string, cod_agencia string, cod_conta string, "
                          "num_plastico string, dat_transacao string, vlr_transacao string, nom_modalidade string, "
                          "nom_cidade_estabelecimento string") \
        .write.parquet(str(folder / "card_txn_feed.parquet"))
    spark.createDataFrame([], "sk_associado long, num_cpf_cnpj string, des_nome_associado string, "
                          "dat_associacao date, cod_faixa_renda short, des_faixa_renda string, "
                          "dat_carga timestamp_ntz").write.parquet(str(folder / "member_dim_prior.parquet"))
    return str(folder)


def test_volume_by_cooperative_month(spark, golden_dir):
    got = [tuple(r) for r in reports.volume_by_cooperative_month(spark, golden_dir).collect()]
    assert got == [
        ("0007", "COOP NORTE", 2025, "September", 1, D("-7.25")),
        ("0007", "COOP NORTE", 2025, "October", 1, None),
        ("0101", "COOP SUL", 2025, "October", 2, D("1254.56")),
        ("0101", "COOP SUL", 2025, "November", 1, D("10.00")),
    ]


def test_average_ticket_by_band(spark, golden_dir):
    got = [tuple(r) for r in reports.average_ticket_by_band(spark, golden_dir).collect()]
    assert got == [
        ("BAIXA", "CREDITO", 1, D("1234.56"), D("1234.56")),
        ("BAIXA", "DEBITO", 1, D("10.00"), D("10.00")),
        ("MÉDIA", "DEBITO", 2, D("20.00"), D("20.00")),
        (None, "CREDITO", 1, D("-7.25"), D("-7.25")),
    ]


def test_star(spark, golden_dir):
    counts = {r["tabela"]: r["qtd_linhas"] for r in star.star_load(spark, golden_dir).collect()}
    assert counts["dim_tempo"] == 365 and counts["fct_transacoes"] == 5
    assert counts["dim_localidade"] == 3 and counts["dim_cartao"] == 3
    cards = {r["num_plastico"]: r["cod_conta"] for r in star.dim_card(spark, golden_dir).collect()}
    assert cards == {9001: 12, 9002: 20, 9003: 30}
    cities = sorted(r[1] for r in star.dim_city(spark, golden_dir).collect())
    assert cities == ["BELÉM", "NATAL", "RECIFE"]
    fact = star.fact_transactions(spark, golden_dir)
    assert fact.where("nom_cidade_estabelecimento IS NULL").count() == 1
    years = star.dim_calendar_staged_years(spark, golden_dir)
    assert years.count() == 730
