"""Jobs over delivered delimited files, read by path or kept as a table of physical lines."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import null_token
from tessera.operators import assign_surrogate_keys, keep_smallest
from tessera.plans import staging
from tessera.plans.cleaning import build_clean_branches, build_clean_members, clean_member_rows
from tessera.session import configure, new_work_dir, written
from tessera.sources.delimited import (
    detect_delimiters,
    infer_field_types,
    list_files,
    read_delimited_lines,
    read_lines,
    split_data_lines,
)
from tessera.sources.feeds import Feeds
from tessera.sources.warehouse import Warehouse
from tessera.tables import CONTROLE_LOTES, STG_TRANSACOES

# A staged row's number holds its file's number above this many bits and its line below them.
LINE_BITS = 36
MEMBER_FIELDS = ["num_cpf_cnpj", "des_nome_associado", "dat_associacao", "cod_faixa_renda", "des_faixa_renda"]
BRANCH_FIELDS = ["cod_cooperativa", "cod_agencia", "des_nome_cooperativa", "des_nome_agencia"]


def detect_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered file's separator, kind, column count and data line count."""
    configure(spark)
    return detect_delimiters(Feeds(spark, data_dir).feed_file_lines)


def read_delimited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data field of every delivered file, bound to its header column by name."""
    configure(spark)
    return read_delimited_lines(Feeds(spark, data_dir).feed_file_lines)


def infer_file_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type of every column of each delivered file, with its counts of values and missing values."""
    configure(spark)
    return infer_field_types(read_delimited_lines(Feeds(spark, data_dir).feed_file_lines))


def _field(name: str) -> Column:
    """A line's field under the header column ``name``; NULL where the header lacks it."""
    place = F.nullif(F.array_position("colunas", name), F.lit(0)).cast("int")
    return null_token(F.try_element_at("campos", place)).alias(name)


def build_members_from_lines(lines: DataFrame) -> DataFrame:
    """The cleaned member register from the physical lines of delivered member files.

    One row per member over all files: the latest join date, ties to the first
    file by name and its first line.
    """
    accepted, _ = split_data_lines(lines)

    rows = accepted.where(F.col("tipo_arquivo") == "members").select(
        *[_field(name) for name in MEMBER_FIELDS], F.struct("nom_arquivo", "num_linha").alias("num_linha"))
    joined = F.col("dat_associacao")
    kept = keep_smallest(
        clean_member_rows(rows), ["num_cpf_cnpj"], [joined.isNull(), -F.unix_date(joined), F.col("num_linha")])
    return kept.select(*MEMBER_FIELDS, "num_linha.nom_arquivo", "num_linha.num_linha")


def build_branches_from_lines(lines: DataFrame) -> DataFrame:
    """The cleaned branch register from delivered branch files: per branch the first line of the first file by name."""
    accepted, _ = split_data_lines(lines)
    rows = accepted.where(F.col("tipo_arquivo") == "branches").select(
        *[_field(name) for name in BRANCH_FIELDS], F.struct("nom_arquivo", "num_linha").alias("num_linha"))
    return build_clean_branches(rows).select(*BRANCH_FIELDS)


def members_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned member register built from the delivered member files."""
    configure(spark)
    return build_members_from_lines(Feeds(spark, data_dir).feed_file_lines)


def stage_transaction_lines(warehouse: Warehouse, lines: DataFrame, members: DataFrame, branches: DataFrame,
                            deliveries: DataFrame | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Stage the physical lines of delivered transaction files; all staged rows.

    ``deliveries`` gives each file's batch, name and time of receipt
    (caminho, id_lote, nom_arquivo, dat_recebimento); without it each file is a
    batch of its own name. Batches that the load log marks finished are skipped.
    New files get the numbers after the stored ones, by name, so a row's id stays
    the same for good. What the last run with new batches left out is stored beside the
    rows: ``arquivos_rejeitados``, ``linhas_descartadas`` per missing key and
    ``lotes_rejeitados``.
    """
    spark = warehouse.spark
    warehouse.create(STG_TRANSACOES)
    warehouse.create(CONTROLE_LOTES)
    if deliveries is None:
        deliveries = lines.select(
            F.col("nom_arquivo").alias("caminho"), F.col("nom_arquivo").alias("id_lote"), "nom_arquivo",
            F.lit(None).cast("timestamp_ntz").alias("dat_recebimento")).distinct()
    finished = warehouse.read(CONTROLE_LOTES.name).where(F.col("des_status").isin(staging.FINISHED, staging.REJECTED))
    last = warehouse.read(STG_TRANSACOES.name).agg(F.max(F.shiftright("num_linha", LINE_BITS))).first()[0] or 0
    files = written(assign_surrogate_keys(
        deliveries.join(finished.select("id_lote"), "id_lote", "left_anti"), ["caminho"], "_file", last + 1), "new-files")

    new_lines = lines.join(files.select(F.col("caminho").alias("nom_arquivo")), "nom_arquivo", "left_semi")
    accepted, rejected = split_data_lines(new_lines)
    rows = accepted.where(F.col("tipo_arquivo") == "transactions").select(
        F.col("nom_arquivo").alias("caminho"), "num_linha", *[_field(name) for name in staging.FEED_VALUE_COLUMNS])
    rows = rows.join(files, "caminho").select(
        (F.shiftleft("_file", LINE_BITS) + F.col("num_linha")).alias("num_linha"),
        "id_lote", "nom_arquivo", "dat_recebimento", *staging.FEED_VALUE_COLUMNS)
    landed = new_work_dir(spark, "transaction-files")
    rows.write.parquet(landed)  # the fields, since staging reads them more than once
    rows = spark.read.schema(rows.schema).parquet(landed)

    plan = staging.stage_open_batches(warehouse, rows, members, branches, run_ts or dt.datetime.now())
    if plan is not None:
        warehouse.write("arquivos_rejeitados", rejected)
        warehouse.write("linhas_descartadas", staging.discarded_by_key(plan.counted))
        warehouse.write("lotes_rejeitados", plan.rejected)
    return warehouse.read(STG_TRANSACOES.name)


def line_in_file() -> Column:
    """The line of its file that a staged row comes from."""
    return F.col("num_linha").bitwiseAND(F.lit((1 << LINE_BITS) - 1))


def stage_transaction_files(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Delivered transaction files from their bytes to staged rows, with each row's file and line."""
    configure(spark)
    feeds = Feeds(spark, data_dir)
    staged = stage_transaction_lines(
        warehouse or Warehouse.fresh(spark, "files"), feeds.feed_file_lines,
        build_clean_members(feeds.member_feed), build_clean_branches(feeds.coop_branch_feed))
    return staged.select(F.col("id_lote").alias("nom_arquivo"), line_in_file().alias("num_linha"), *staging.EXPORT_COLUMNS)


def load_files(warehouse: Warehouse, members: str | Sequence[str], branches: str | Sequence[str],
               transactions: str | Sequence[str], deliveries: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Load delivered files, known by their paths, down to staged transactions.

    Each path is a file, a folder or a pattern. ``deliveries`` lists the
    transaction files as ``stage_transaction_lines`` takes them, with paths as
    ``list_files`` gives them; a listed file that is not there stops the load.
    ``arquivos_lidos`` holds the rows and columns read from each file. Returns
    the staged rows with their file's name and the row's number in it, from 1.
    """
    spark = warehouse.spark
    found = list_files(spark, transactions).select(F.col("nom_arquivo").alias("caminho"))
    missing = deliveries.join(found, "caminho", "left_anti").select("caminho").orderBy("caminho").take(10)
    if missing:
        raise FileNotFoundError(f"input files not delivered, first ones: {[row.caminho for row in missing]}")

    member_lines, branch_lines, lines = (read_lines(spark, paths) for paths in (members, branches, transactions))
    warehouse.write("arquivos_lidos", detect_delimiters(member_lines.unionByName(branch_lines).unionByName(lines)))
    register = build_members_from_lines(member_lines).checkpoint(eager=True)
    stage_transaction_lines(
        warehouse, lines, register, build_branches_from_lines(branch_lines).checkpoint(eager=True), deliveries, run_ts)
    names = warehouse.read(CONTROLE_LOTES.name).select("id_lote", "nom_arquivo")
    return warehouse.read(STG_TRANSACOES.name).join(names, "id_lote").select(
        "id_lote", (line_in_file() - 1).alias("num_registro"), "nom_arquivo",
        *[c for c in staging.EXPORT_COLUMNS if c != "id_transacao"])


def rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files rejected whole, with the reason."""
    configure(spark)
    _, rejected = split_data_lines(Feeds(spark, data_dir).feed_file_lines)
    return rejected


DETECT_DELIMITER_SQL = """
WITH l AS (SELECT nom_arquivo, num_linha, conteudo, octet_length(conteudo) AS bytes FROM feed_file_lines),
h AS (SELECT nom_arquivo, decode(conteudo) AS h FROM l WHERE num_linha = 1),
c AS (SELECT nom_arquivo, h,
             arg_max(sep, (n, -i)) AS best, max(n) AS n
      FROM (SELECT nom_arquivo, h, s.sep, s.i, length(h) - length(replace(h, s.sep, '')) AS n
            FROM h, (VALUES (';', 0), (',', 1), (chr(9), 2), ('|', 3)) s(sep, i))
      GROUP BY nom_arquivo, h),
d AS (SELECT nom_arquivo, count(*) AS k FROM l WHERE num_linha > 1 AND bytes > 0 GROUP BY 1)
SELECT f.nom_arquivo, CASE WHEN c.n > 0 THEN c.best END AS separador,
       CASE WHEN list_contains(string_split(c.h, CASE WHEN c.n > 0 THEN c.best ELSE chr(0) END), 'des_nome_associado')
            THEN 'members'
            WHEN list_contains(string_split(c.h, CASE WHEN c.n > 0 THEN c.best ELSE chr(0) END), 'des_nome_agencia')
            THEN 'branches' ELSE 'transactions' END AS tipo_arquivo,
       CAST(len(string_split(c.h, CASE WHEN c.n > 0 THEN c.best ELSE chr(0) END)) AS INTEGER) AS qtd_colunas,
       COALESCE(d.k, 0) AS qtd_linhas_dados
FROM (SELECT DISTINCT nom_arquivo FROM l) f LEFT JOIN c USING (nom_arquivo) LEFT JOIN d USING (nom_arquivo)
"""
