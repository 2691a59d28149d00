"""Continuous staging of delivered transaction files with Structured Streaming.

A file stream of raw transaction rows feeds ``foreachBatch``. Each
micro-batch (epoch):

1. stores its raw rows;
2. stages every batch it touches anew, from all rows of that batch seen so far,
   by the batch rules (first receipt counts, rows lacking keys discarded, a
   batch with any violation rejected whole);
3. records which batches it decided. The latest decision on a batch holds.

So a batch may arrive in several epochs, and files in any order. Every write of
an epoch overwrites only that epoch's partitions, and an epoch reads only rows
up to its own, so a replay after a restart rewrites exactly what was there: no
loss, no repeats. The streaming checkpoint records which files each epoch
consumed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans import staging
from tessera.session import written

STAGED = "staged"
LEDGER = "ledger"
RAW = "raw"

_STAGED_SCHEMA = (
    "num_linha bigint, id_transacao bigint, id_lote string, num_cpf_cnpj string, cod_cooperativa string, "
    "cod_agencia smallint, cod_conta int, num_plastico bigint, dat_transacao timestamp_ntz, "
    "vlr_transacao decimal(15,2), nom_modalidade string, nom_cidade_estabelecimento string, "
    "dat_recebimento timestamp_ntz, epoch bigint, mes date"
)
_LEDGER_SCHEMA = "id_lote string, epoch bigint"


@dataclass
class StreamingStaging:
    """The per-epoch work of the staging stream, writing under ``root``."""

    spark: SparkSession
    root: str
    members: DataFrame
    branches: DataFrame

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def create(self) -> None:
        """Create the output tables empty, leaving existing ones alone."""
        for name, schema in ((STAGED, _STAGED_SCHEMA), (LEDGER, _LEDGER_SCHEMA)):
            parts = ["epoch", "mes"] if name == STAGED else ["epoch"]
            self.spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*parts).parquet(self.path(name))

    def _overwrite_epoch(self, df: DataFrame, name: str, parts: list[str]) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd") \
            .partitionBy(*parts).parquet(self.path(name))

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        epoch = F.lit(epoch_id).cast("bigint").alias("epoch")
        self._overwrite_epoch(batch.select("*", epoch), RAW, ["epoch"])
        raw = self.spark.read.schema(batch.select("*", epoch).schema).parquet(self.path(RAW))
        touched = written(raw.where(F.col("epoch") == epoch_id).select("id_lote").distinct(), "epoch-batches")
        # The ledger tells which earlier epochs brought rows of these batches; no other is read.
        earlier = self.read(LEDGER, _LEDGER_SCHEMA).where(F.col("epoch") < epoch_id).join(touched, "id_lote", "left_semi")
        epochs = [epoch_id, *(row.epoch for row in earlier.select("epoch").distinct().collect())]
        rows = raw.where(F.col("epoch").isin(epochs)).drop("epoch").join(touched, "id_lote", "left_semi")
        plan = staging.plan_staging(rows, self.members, self.branches)
        self._overwrite_epoch(plan.staged.select("*", epoch), STAGED, ["epoch", "mes"])
        self._overwrite_epoch(touched.select("*", epoch), LEDGER, ["epoch"])


def start_staging_stream(
    spark: SparkSession, source: DataFrame, members: DataFrame, branches: DataFrame, root: str,
    available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Start staging ``source`` (a streaming frame of raw feed rows) into ``root``.

    The registers are checkpointed once, so each epoch reads them from the
    checkpoint instead of re-cleaning the feeds.
    """
    job = StreamingStaging(spark, root, members.checkpoint(eager=True), branches.checkpoint(eager=True))
    job.create()
    writer = source.writeStream.foreachBatch(job.process).option("checkpointLocation", job.path("_checkpoint"))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def staged_table(spark: SparkSession, root: str) -> DataFrame:
    """All rows staged by the stream so far: of each batch, those of its latest epoch."""
    root = root.rstrip("/")
    latest = spark.read.schema(_LEDGER_SCHEMA).parquet(f"{root}/{LEDGER}").groupBy("id_lote").agg(
        F.max("epoch").alias("epoch"))
    return spark.read.schema(_STAGED_SCHEMA).parquet(f"{root}/{STAGED}").join(latest, ["id_lote", "epoch"], "left_semi")


def volume_table(spark: SparkSession, root: str) -> DataFrame:
    """Current count and total per cooperative and month; late rows add to the month they belong to."""
    return staged_table(spark, root).groupBy("cod_cooperativa", "mes").agg(
        F.count(F.lit(1)).alias("qtd_transacoes"),
        F.sum("vlr_transacao").cast("decimal(25,2)").alias("volume_total"))
