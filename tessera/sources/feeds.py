"""Access to the delivered feeds and prior tables stored as parquet.

A feed folder holds one parquet table per feed (``member_feed.parquet``,
``card_txn_feed.parquet`` ...). Reads are lazy, so column pruning and filters
reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = (
    "member_feed", "coop_branch_feed", "card_txn_feed", "batch_log",
    "member_dim_prior", "activity_prior", "feed_file_lines",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; a missing table is an error."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Feeds:
    """Lazy handles on the feed tables of one delivery folder."""

    spark: SparkSession
    folder: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEED_TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
