"""Delimited files delivered by the feeds, one separator and column order per file.

Two inputs are supported:

* a table of physical lines (file name, line number, bytes), as a landing
  area that has already split files into lines; and
* delimited files on any Hadoop file system, read into such a table.

In both, the header line names the columns and its most frequent candidate
separator is the file's separator. Files are never read whole into one task
or the driver: lines are split where they are, and only one small row per
file (its header) or per split is compared; no list of paths is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import null_token
from tessera.session import new_work_dir, written

# Candidate separators, in the order that settles ties.
SEPARATORS = (";", ",", "\t", "|")
_REGEX_ESCAPED = {";": ";", ",": ",", "\t": "\\t", "|": "\\|"}
# A separator counts only outside double quotes: it must be followed by an
# even number of quote characters up to the end of the line.
_OUTSIDE_QUOTES = '(?=(?:[^"]*"[^"]*")*[^"]*$)'

LATIN_1 = "ISO-8859-1"


def decode_lines(lines: DataFrame) -> DataFrame:
    """(nom_arquivo, num_linha, linha) with each line decoded from Latin-1."""
    return lines.select("nom_arquivo", "num_linha", F.decode("conteudo", LATIN_1).alias("linha"))


def _occurrences(text: Column, sep: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(sep), F.lit("")))


def detect_separator(header: Column) -> Column:
    """The candidate separator occurring most often in the header; NULL if none."""
    ranked = F.greatest(*[
        F.struct(_occurrences(header, sep).alias("n"), F.lit(-i).alias("rank"), F.lit(sep).alias("sep"))
        for i, sep in enumerate(SEPARATORS)
    ])
    return F.when(ranked["n"] > 0, ranked["sep"])


def split_fields(text: Column, sep: Column) -> Column:
    """Fields of a line split on ``sep`` outside double quotes, with quotes removed.

    A quoted field loses its surrounding quotes and '""' inside becomes '"'.
    Without a separator the whole line is one field.
    """
    plain, outside_quotes = F.lit(None).cast("array<string>"), F.lit(None).cast("array<string>")
    for s in SEPARATORS:
        plain = F.when(sep == s, F.split(text, _REGEX_ESCAPED[s])).otherwise(plain)
        outside_quotes = F.when(sep == s, F.split(text, _REGEX_ESCAPED[s] + _OUTSIDE_QUOTES)).otherwise(outside_quotes)
    quoted = F.when(sep.isNull(), F.array(text)).otherwise(outside_quotes)
    quoted = F.transform(quoted, lambda f: F.when(
        f.rlike('^"(?s:.*)"$'), F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"'))
    ).otherwise(f))
    # Looking for quotes after each separator takes far longer than splitting, and most lines have none.
    return F.when(text.contains('"'), quoted).when(sep.isNull(), F.array(text)).otherwise(plain)


def file_kind(fields: Column) -> Column:
    """'members', 'branches' or 'transactions', from the header's column names."""
    return (
        F.when(F.array_contains(fields, "des_nome_associado"), "members")
        .when(F.array_contains(fields, "des_nome_agencia"), "branches")
        .otherwise("transactions")
    )


def file_headers(decoded: DataFrame) -> DataFrame:
    """One row per file: separator, header fields and kind."""
    headers = decoded.where(F.col("num_linha") == 1).select(
        "nom_arquivo", F.col("linha").alias("cabecalho"))
    with_sep = headers.withColumn("separador", detect_separator(F.col("cabecalho")))
    fields = with_sep.withColumn("campos", split_fields(F.col("cabecalho"), F.col("separador")))
    return fields.withColumn("tipo_arquivo", file_kind(F.col("campos")))


def detect_delimiters(lines: DataFrame) -> DataFrame:
    """Each file's separator, kind, column count and number of non-empty data lines."""
    decoded = decode_lines(lines)
    data = (
        decoded.where((F.col("num_linha") > 1) & (F.length("linha") > 0))
        .groupBy("nom_arquivo").agg(F.count(F.lit(1)).alias("qtd_linhas_dados"))
    )
    files = decoded.select("nom_arquivo").distinct()
    return (
        files.join(file_headers(decoded), "nom_arquivo", "left")
        .join(data, "nom_arquivo", "left")
        .select("nom_arquivo", "separador", "tipo_arquivo",
                F.size("campos").cast("int").alias("qtd_colunas"),
                F.coalesce("qtd_linhas_dados", F.lit(0)).cast("bigint").alias("qtd_linhas_dados"))
    )


def split_data_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Data lines split into fields against their file's header.

    Returns (lines, rejected): lines carries ``campos`` and the header; a file
    with any line holding more fields than its header is rejected whole and
    listed in ``rejected`` with the reason. Headers and rejected files are
    stored, a row for each file, so that joins with them need not move the lines.
    """
    decoded = decode_lines(lines)
    header_fields = written(file_headers(decoded).select(
        "nom_arquivo", "separador", F.col("campos").alias("colunas"), "tipo_arquivo"), "file-headers")
    lines_of_data = decoded.where((F.col("num_linha") > 1) & (F.length("linha") > 0))
    data = lines_of_data.join(header_fields, "nom_arquivo").withColumn(
        "campos", split_fields(F.col("linha"), F.col("separador")))
    too_long = written(
        data.where(F.size("campos") > F.size("colunas"))
        .groupBy("nom_arquivo").agg(F.count(F.lit(1)).alias("qtd_linhas"), F.min("num_linha").alias("primeira_linha"))
        .select("nom_arquivo", F.lit("linha com campos a mais que o cabecalho").alias("motivo"),
                "qtd_linhas", "primeira_linha"), "rejected-files")
    accepted = data.join(too_long.select("nom_arquivo"), "nom_arquivo", "left_anti")
    return accepted, too_long


def read_delimited_lines(lines: DataFrame, files: Sequence[str] | None = None) -> DataFrame:
    """One row per (data line, header column) with the field's text.

    Short lines give NULL for missing fields; empty fields and the usual
    missing-value tokens are NULL; other text is kept as delivered. When
    ``files`` names input files, a name absent from ``lines`` is an error.
    """
    if files:
        _require_files(lines, files)
        lines = lines.where(F.col("nom_arquivo").isin(*files))
    accepted, _ = split_data_lines(lines)
    cells = accepted.select(
        "nom_arquivo", "num_linha", "tipo_arquivo", "campos", F.posexplode("colunas").alias("pos", "nom_coluna"))
    return cells.select(
        "nom_arquivo", "num_linha", "tipo_arquivo", "nom_coluna",
        null_token(F.try_element_at("campos", F.col("pos") + 1)).alias("valor"))


def infer_field_types(fields: DataFrame) -> DataFrame:
    """The type that fits all values of each file's column, from rows of ``read_delimited_lines``.

    ``bigint`` if every value is a whole number of 64 bits, else ``double`` if
    every value is a number with a decimal point at most, else ``string``; NULL
    for a column without values. Missing values and spaces around a value do not
    matter, so codes such as '0532' count as numbers.
    """
    value = F.btrim("valor")
    whole = F.when(value.isNotNull(), value.rlike(r"^[+-]?[0-9]+\z") & value.try_cast("bigint").isNotNull())
    number = value.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z")
    return fields.groupBy("nom_arquivo", "nom_coluna").agg(
        F.when(F.bool_and(whole), "bigint").when(F.bool_and(number), "double")
        .when(F.count("valor") > 0, "string").alias("tipo"),
        F.count("valor").alias("qtd_valores"),
        F.count_if(F.col("valor").isNull()).alias("qtd_ausentes"))


def _require_files(lines: DataFrame, files: Sequence[str]) -> None:
    wanted = lines.sparkSession.createDataFrame([(f,) for f in files], "nom_arquivo string")
    missing = [r[0] for r in wanted.join(lines.select("nom_arquivo"), "nom_arquivo", "left_anti").distinct().collect()]
    if missing:
        raise FileNotFoundError(f"input files not delivered: {sorted(missing)}")


# -- files on a file system ---------------------------------------------------------

# Splits whose first line numbers are sent to every executor; more of them are joined by a shuffle.
SHARED_SPLITS = 500_000


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """(nom_arquivo, qtd_bytes) of every file under ``paths``, without reading it."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    return found.select(F.col("_metadata.file_path").alias("nom_arquivo"), F.col("length").alias("qtd_bytes"))


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The physical lines (nom_arquivo, num_linha, conteudo) of the files that ``paths`` name.

    A path is a file, a folder or a pattern; one that names nothing is an error.
    ``nom_arquivo`` is the file's full path. Lines are numbered from 1 within
    their file, blank ones are left out and not counted, and a quoted line break
    ends a line. Large files are read in splits by several tasks: the lines are
    stored with their place in the split, and the splits' line counts, one row
    each, give the number that each split starts with.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(paths).select(
        F.col("_metadata.file_path").alias("nom_arquivo"), F.col("_metadata.file_block_start").alias("_split"),
        F.col("value").cast("binary").alias("conteudo"),
    ).where(F.octet_length("conteudo") > 0).withColumn("_place", F.monotonically_increasing_id())
    folder = new_work_dir(spark, "lines")
    lines.write.parquet(folder)
    lines = spark.read.schema(lines.schema).parquet(folder)

    earlier = Window.partitionBy("nom_arquivo").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("nom_arquivo", "_split").agg(F.min("_place").alias("first"), F.count("*").alias("n"))
    shifts = splits.select("nom_arquivo", "_split", (
        F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("_shift")).checkpoint(eager=True)
    if shifts.count() <= SHARED_SPLITS:
        shifts = F.broadcast(shifts)
    return lines.join(shifts, ["nom_arquivo", "_split"]).select(
        "nom_arquivo", (F.col("_place") + F.col("_shift")).alias("num_linha"), "conteudo")
