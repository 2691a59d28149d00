import csv
import datetime as dt
import io
import os

import pytest

from tessera.plans import files
from tessera.sources.delimited import (
    infer_field_types,
    list_files,
    read_delimited_lines,
    read_lines,
    split_data_lines,
)
from tessera.sources.warehouse import Warehouse
from tests.compare import assert_same, rows_of_spark

NULLS = {"", "NA", "NaN", "null", "NULL", "N/A"}


def brute_force(rows):
    """Parse the physical lines with Python's csv module, file by file."""
    by_file = {}
    for name, num, content in rows:
        by_file.setdefault(name, {})[num] = bytes(content).decode("latin-1")
    out = []
    for name, lines in by_file.items():
        header = lines.get(1)
        if header is None:
            continue
        counts = {s: header.count(s) for s in (";", ",", "\t", "|")}
        best = max(counts.values())
        sep = next(s for s in (";", ",", "\t", "|") if counts[s] == best) if best else None
        cols = next(csv.reader([header], delimiter=sep)) if sep else [header]
        parsed = []
        for num in sorted(lines):
            if num == 1 or lines[num] == "":
                continue
            fields = next(csv.reader(io.StringIO(lines[num]), delimiter=sep)) if sep else [lines[num]]
            parsed.append((num, fields))
        if any(len(f) > len(cols) for _, f in parsed):
            continue
        kind = "members" if "des_nome_associado" in cols else "branches" if "des_nome_agencia" in cols else "transactions"
        for num, fields in parsed:
            for i, c in enumerate(cols):
                v = fields[i] if i < len(fields) else None
                out.append((name, num, kind, c, None if v is None or v in NULLS else v))
    return sorted(out, key=lambda r: tuple((0, "") if v is None else (1, v) for v in r))


def test_read_delimited_files_matches_brute_force(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "feed_file_lines.parquet"))
    expected = brute_force([(r[0], r[1], r[2]) for r in lines.collect()])
    got = rows_of_spark(files.read_delimited_files(spark, sf001))
    assert len(got) == len(expected)
    assert got == expected


def test_rejected_files_are_listed_with_their_first_surplus_line(spark):
    # Made-up lines: file b has two lines with a field too many, one of them an empty field.
    lines = _lines(spark, {"a.csv": "x;y\n1;2\n3", "b.csv": "x,y\n1,2\n1,2,\n1,2,3"})
    _, rejected = split_data_lines(lines)
    assert [(r.nom_arquivo, r.qtd_linhas, r.primeira_linha) for r in rejected.collect()] == [("b.csv", 2, 3)]


def test_detect_delimiter_matches_duckdb_sql(spark, duck, sf001):
    assert_same(files.detect_delimiter(spark, sf001), duck, files.DETECT_DELIMITER_SQL)


def _lines(spark, text_by_file):
    rows = []
    for name, text in text_by_file.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((name, i, bytearray(line.encode("latin-1"))))
    return spark.createDataFrame(rows, "nom_arquivo string, num_linha long, conteudo binary")


def test_quotes_short_rows_tokens_and_surplus_fields(spark):
    # Made-up files for the test: quoted separators, a short row, missing-value
    # tokens, an empty last line, and a file with a surplus field.
    lines = _lines(spark, {
        "a.csv": 'des_nome_agencia;cod_agencia\n"x;y";1\n"say ""hi""";NA\nonly\n',
        "b.csv": "num_cpf_cnpj|des_nome_associado\n1|Ana\n2|Bia|extra\n",
    })
    got = sorted(read_delimited_lines(lines).select("num_linha", "nom_coluna", "valor").collect())
    assert [tuple(r) for r in got] == [
        (2, "cod_agencia", "1"), (2, "des_nome_agencia", "x;y"),
        (3, "cod_agencia", None), (3, "des_nome_agencia", 'say "hi"'),
        (4, "cod_agencia", None), (4, "des_nome_agencia", "only"),
    ]


def test_missing_named_file_is_an_error(spark):
    lines = _lines(spark, {"a.csv": "x;y\n1;2"})
    try:
        read_delimited_lines(lines, files=["a.csv", "absent.csv"])
    except FileNotFoundError as err:
        assert "absent.csv" in str(err)
    else:
        raise AssertionError("missing file not reported")


def _cells(df):
    return sorted(tuple(r) for r in df.select("num_linha", "nom_coluna", "valor").collect())


def test_files_read_by_path_bind_columns_by_name(spark, tmp_path):
    # Made-up Latin-1 files with different separators and column orders.
    (tmp_path / "m1.csv").write_bytes("num_cpf_cnpj;des_nome_associado\nm1;João\nm2;NA\n".encode("latin-1"))
    (tmp_path / "m 2.txt").write_bytes("des_nome_associado\tnum_cpf_cnpj\n\nBia\tm3".encode("latin-1"))
    for paths in ([str(tmp_path / "m1.csv"), str(tmp_path / "m 2.txt")], str(tmp_path)):
        assert _cells(read_delimited_lines(read_lines(spark, paths))) == [
            (2, "des_nome_associado", "Bia"), (2, "des_nome_associado", "João"), (2, "num_cpf_cnpj", "m1"),
            (2, "num_cpf_cnpj", "m3"), (3, "des_nome_associado", None), (3, "num_cpf_cnpj", "m2")]
    assert rows_of_spark(read_lines(spark, str(tmp_path)).select("nom_arquivo").distinct()) == rows_of_spark(
        list_files(spark, str(tmp_path)).select("nom_arquivo"))


def test_types_of_a_file_read_by_path_ignore_missing_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a;b\n1;x\nNA;y\n")
    types = infer_field_types(read_delimited_lines(read_lines(spark, str(tmp_path)))).collect()
    assert {r.nom_coluna: r.tipo for r in types} == {"a": "bigint", "b": "string"}


def test_lines_of_files_read_in_several_splits_are_numbered_in_order(spark, tmp_path):
    for name, rows in (("a", 700), ("b", 3), ("c", 400)):
        (tmp_path / name).write_text("x\n" + "".join(f"{name}{i}\n" for i in range(2, rows + 1)))
    (tmp_path / "empty").write_text("")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        lines = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert len(lines) == 1103
    assert all(r.conteudo.decode() == (f"{r.nom_arquivo[-1]}{r.num_linha}" if r.num_linha > 1 else "x") for r in lines)


def test_missing_paths_and_surplus_fields_are_reported(spark, tmp_path):
    (tmp_path / "s.csv").write_text("a;b\n1;2;\n1\n")
    (tmp_path / "short.csv").write_text("a;b\n1\n")
    accepted, rejected = split_data_lines(read_lines(spark, str(tmp_path)))
    assert [r.campos for r in accepted.collect()] == [["1"]]
    assert [r.nom_arquivo.rsplit("/", 1)[1] for r in rejected.collect()] == ["s.csv"]
    with pytest.raises(Exception, match="absent.csv"):
        read_lines(spark, [str(tmp_path / "absent.csv")])


def test_files_known_by_path_are_loaded_once(spark, tmp_path):
    # Made-up deliveries: batch L1 is sent twice, and the earlier file counts; L2 names an unknown member.
    (tmp_path / "members.csv").write_text("des_nome_associado,num_cpf_cnpj,dat_associacao\nAna,m1,01/02/2020\nBia,NA,\n")
    (tmp_path / "branches.csv").write_text("cod_cooperativa;cod_agencia;des_nome_agencia\n532;4;centro\n")
    header = "num_cpf_cnpj;cod_cooperativa;cod_agencia;cod_conta;num_plastico;dat_transacao;vlr_transacao"
    row = "m1;532;4;77;5100000000000001;05/03/2025 10:00:00;1,50"
    folder = tmp_path / "transactions"
    folder.mkdir()
    for name, rows in (("a", [row, row.replace("m1", "NA"), row]), ("b", [row] * 5), ("c", [row.replace("m1", "m9")])):
        (folder / name).write_text("\n".join([header, *rows]))
    sent = [("a", "L1", 2), ("b", "L1", 3), ("c", "L2", 1)]
    deliveries = spark.createDataFrame(
        [(f"file:{folder}/{n}", batch, n, dt.datetime(2025, 4, day)) for n, batch, day in sent],
        "caminho string, id_lote string, nom_arquivo string, dat_recebimento timestamp_ntz")
    paths = [str(tmp_path / "members.csv"), str(tmp_path / "branches.csv"), str(folder)]
    warehouse = Warehouse.fresh(spark, "paths")
    for _ in range(2):
        staged = files.load_files(warehouse, *paths, deliveries).collect()
        assert sorted((r.id_lote, r.nom_arquivo, r.num_registro, r.num_cpf_cnpj) for r in staged) == [
            ("L1", "a", 1, "m1"), ("L1", "a", 3, "m1")]
        assert {r.coluna: r.qtd_linhas for r in warehouse.read("linhas_descartadas").collect()} == {
            "num_cpf_cnpj": 1, "cod_cooperativa": 0, "cod_agencia": 0, "dat_transacao": 0}
        assert [r.id_lote for r in warehouse.read("lotes_rejeitados").collect()] == ["L2"]
    read = {r.nom_arquivo.rsplit("/", 1)[1]: (r.qtd_colunas, r.qtd_linhas_dados) for r in warehouse.read("arquivos_lidos").collect()}
    assert read == {"members.csv": (3, 2), "branches.csv": (3, 1), "a": (7, 3), "b": (7, 5), "c": (7, 1)}
    absent = deliveries.unionByName(deliveries.limit(1).replace(f"file:{folder}/a", f"file:{folder}/absent", "caminho"))
    with pytest.raises(FileNotFoundError, match="absent"):
        files.load_files(warehouse, *paths, absent)


def test_types_of_columns_ignore_missing_values_and_order(spark):
    # Made-up file: a code, a number with a decimal point, a comma decimal, a number beyond 64 bits, a column without values.
    lines = _lines(spark, {"a.csv": "a;b;c;d;e\n0532;NA;1,5;1;NA\nNA; 2.5 ;3;99999999999999999999;\n+7;-4\n"})
    got = {r.nom_coluna: (r.tipo, r.qtd_valores, r.qtd_ausentes)
           for r in infer_field_types(read_delimited_lines(lines)).collect()}
    assert got == {"a": ("bigint", 2, 1), "b": ("double", 2, 1), "c": ("string", 2, 1), "d": ("double", 2, 1),
                   "e": (None, 0, 3)}


def test_transaction_files_from_bytes_to_staged_rows(spark):
    # Made-up deliveries: good.csv has two equal purchases, a row without member and no city column;
    # bad.csv names an unknown branch and is rejected whole.
    good = "dat_transacao;vlr_transacao;num_cpf_cnpj;cod_cooperativa;cod_agencia;cod_conta;num_plastico;nom_modalidade"
    row = "5/3/2025 10:00:00;1.234,56;m1;532;4.0;77;5100000000000001;Crédito"
    bad = "num_cpf_cnpj,cod_cooperativa,cod_agencia,cod_conta,num_plastico,dat_transacao"
    lines = _lines(spark, {
        "good.csv": "\n".join([good, row, row, row.replace("m1", "NA")]),
        "bad.csv": f"{bad}\nm1,532,4,77,5100000000000001,05/03/2025\nm1,532,9,77,5100000000000001,05/03/2025"})
    members = spark.createDataFrame([("m1",)], "num_cpf_cnpj string")
    branches = spark.createDataFrame([("0532", 4)], "cod_cooperativa string, cod_agencia smallint")
    warehouse = Warehouse.fresh(spark, "files")
    for new in (lines.where("nom_arquivo = 'good.csv'"), lines, lines):
        staged = files.stage_transaction_lines(warehouse, new, members, branches).collect()
        assert sorted((r.id_lote, r.num_linha % 2**files.LINE_BITS) for r in staged) == [("good.csv", 2), ("good.csv", 3)]
        assert {(r.cod_cooperativa, r.cod_agencia, r.cod_conta, str(r.vlr_transacao), str(r.dat_transacao),
                 r.nom_modalidade, r.nom_cidade_estabelecimento) for r in staged} == {
            ("0532", 4, 77, "1234.56", "2025-03-05 10:00:00", "CREDITO", None)}


def test_a_delivery_of_unusable_rows_only_is_counted(spark):
    # Made-up delivery: its only row has no time of day, so it lacks a key.
    lines = _lines(spark, {"a.csv": "num_cpf_cnpj,cod_cooperativa,cod_agencia,dat_transacao\nm1,532,4,05/03/2025"})
    members = spark.createDataFrame([("m1",)], "num_cpf_cnpj string")
    branches = spark.createDataFrame([("0532", 4)], "cod_cooperativa string, cod_agencia smallint")
    warehouse = Warehouse.fresh(spark, "files")
    assert files.stage_transaction_lines(warehouse, lines, members, branches).count() == 0
    assert {r.coluna: r.qtd_linhas for r in warehouse.read("linhas_descartadas").collect()} == {
        "num_cpf_cnpj": 0, "cod_cooperativa": 0, "cod_agencia": 0, "dat_transacao": 1}
