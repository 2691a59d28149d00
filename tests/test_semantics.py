"""Rules of the merges and loads, checked on small made-up rows."""

import datetime as dt


from tessera.plans import  star
from tessera.tables import DIM_ASSOCIADO


def _activity_row(key, name, branch, qtd):
    return (key, name, None, 1, "BAIXA", "0101" if branch else None, branch, "CENTRO" if branch else None,
            False, True, False, qtd, None, None, None, None, dt.datetime(2025, 12, 1))


def test_new_member_gets_next_free_key_and_old_rows_keep_keys_and_stamps(spark):
    stamp = dt.datetime(2025, 6, 2, 4, 0)
    target = spark.createDataFrame(
        [(40, "m5", "OLD", None, 1, "BAIXA", stamp), (7, "m9", "NINE", None, None, None, stamp)], DIM_ASSOCIADO.schema)
    members = spark.createDataFrame(
        [("m0", "ZERO", None, 2, None, 1), ("m5", "RENAMED", None, 1, None, 2)],
        "num_cpf_cnpj string, des_nome_associado string, dat_associacao date, cod_faixa_renda smallint, "
        "des_faixa_renda string, num_linha long")
    bands = spark.createDataFrame([(1, "BAIXA"), (2, "MEDIA")], "cod_faixa_renda smallint, des_faixa_renda string")
    run = dt.datetime(2026, 1, 15)
    dim = {r["num_cpf_cnpj"]: r for r in star.build_dim_member(target, members, bands, run).collect()}
    assert (dim["m5"]["sk_associado"], dim["m5"]["des_nome_associado"], dim["m5"]["dat_carga"]) == (40, "RENAMED", stamp)
    assert dim["m9"]["sk_associado"] == 7 and dim["m9"]["des_nome_associado"] == "NINE"
    assert (dim["m0"]["sk_associado"], dim["m0"]["des_faixa_renda"], dim["m0"]["dat_carga"]) == (41, "MEDIA", run)
    again = {r["num_cpf_cnpj"]: r["sk_associado"] for r in star.build_dim_member(
        spark.createDataFrame(list(dim.values()), DIM_ASSOCIADO.schema), members, bands, run).collect()}
    assert again == {k: v["sk_associado"] for k, v in dim.items()}
