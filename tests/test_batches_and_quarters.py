import datetime as dt

from tessera.plans import reconciliation, transitions
from tests.compare import assert_same


def test_every_delivered_row_is_accounted_for(spark, duck, sf001):
    found = reconciliation.batch_reconciliation(spark, sf001)
    assert_same(found, duck, reconciliation.BATCH_RECONCILIATION_SQL)
    for r in found.collect():
        assert r.qtd_recebidas == r.qtd_reenviadas + r.qtd_descartadas + r.qtd_rejeitadas + r.qtd_staging


def test_transitions_match_duckdb_sql(spark, duck, sf001):
    assert_same(transitions.activity_transitions_by_quarter(spark, sf001), duck, transitions.ACTIVITY_TRANSITIONS_SQL)


def test_transitions_of_a_worked_example(spark):
    # Made-up purchases: a is frequent, then active, then inactive; b buys once, without an amount.
    days = [("a", 1, 5), ("a", 2, 5), ("a", 3, 31), ("a", 6, 30), ("b", 12, 31)]
    staged = spark.createDataFrame(
        [(m, dt.datetime(2025, month, day, 23, 59), None if m == "b" else 2) for m, month, day in days],
        "num_cpf_cnpj string, dat_transacao timestamp_ntz, vlr_transacao int")
    rows = transitions.build_transitions(staged, members=3).collect()
    found = {(r.trimestre.month, r.status_anterior, r.status_atual): (r.qtd_associados, int(r.vlr_anterior), int(r.vlr_atual))
             for r in rows if r.qtd_associados}
    assert len(rows) == 36 and found == {
        (1, "inativo", "frequente"): (1, 0, 6), (1, "inativo", "inativo"): (2, 0, 0),
        (4, "frequente", "ativo"): (1, 6, 2), (4, "inativo", "inativo"): (2, 0, 0),
        (7, "ativo", "inativo"): (1, 2, 0), (7, "inativo", "inativo"): (2, 0, 0),
        (10, "inativo", "ativo"): (1, 0, 0), (10, "inativo", "inativo"): (2, 0, 0)}
