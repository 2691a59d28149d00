"""Loads on small made-up feeds with results worked out by hand."""

import datetime as dt

import pytest
from tessera.plans import cleaning, files

BRANCHES = "num_linha long, cod_cooperativa string, des_nome_cooperativa string, cod_agencia string, des_nome_agencia string"
MEMBERS = ("num_linha long, num_cpf_cnpj string, des_nome_associado string, dat_associacao string, "
           "cod_faixa_renda string, des_faixa_renda string")


def test_branch_codes_beyond_16_bits_are_dropped(spark):
    feed = spark.createDataFrame(
        [(1, "7", "Coop", "40000", "a"), (2, "7", "Coop", "50000", "b"), (3, "7", "Coop", "4.0", "c")], BRANCHES)
    got = cleaning.build_clean_branches(feed).select("cod_cooperativa", "cod_agencia", "des_nome_agencia").collect()
    assert [tuple(r) for r in got] == [("0007", 4, "C")]


def test_members_from_latin_1_file_lines(spark):
    contents = {
        "a.csv": "num_cpf_cnpj;des_nome_associado;dat_associacao\nm1;João;01/02/2020\nm2;Bia;NA\n",
        "b.csv": "dat_associacao|num_cpf_cnpj|des_nome_associado\n05/02/2020|m1|João Luís\n|m2|Beatriz\n",
    }
    lines = [(name, n, line.encode("latin-1"))
             for name, text in contents.items() for n, line in enumerate(text.split("\n"), 1)]
    df = spark.createDataFrame(lines, "nom_arquivo string, num_linha long, conteudo binary")
    got = sorted(tuple(r) for r in files.build_members_from_lines(df).collect())
    assert got == [
        ("m1", "JOÃO LUÍS", dt.date(2020, 2, 5), None, None, "b.csv", 2),
        ("m2", "BIA", None, None, None, "a.csv", 3),
    ]
