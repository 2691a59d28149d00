"""Joins with small tables leave the transaction rows where they are."""

import datetime as dt

import pytest

from tessera.plans import cleaning, star
from tessera.sources.delimited import split_data_lines
from tessera.sources.feeds import Feeds
from tessera.streaming.staging_stream import RAW, StreamingStaging


def test_values_are_stripped_once(spark, sf0001):
    cleaned = cleaning.build_clean_transactions(Feeds(spark, sf0001).card_txn_feed)
    assert cleaned._jdf.queryExecution().executedPlan().toString().count("trim(") <= 9


def test_a_dimension_merge_is_computed_once(spark):
    target = spark.createDataFrame([(1, 10, 5, None)], "sk_cartao long, num_plastico long, cod_conta int, dat_carga timestamp_ntz")
    source = spark.createDataFrame([(10, 6), (11, 7)], "num_plastico long, cod_conta int")
    merged = star.upsert_dimension(target, source, ["num_plastico"], "sk_cartao", ["cod_conta"], star.RUN_TS)
    assert "Join" not in merged._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.sk_cartao, r.num_plastico, r.cod_conta) for r in merged.collect()) == [(1, 10, 6), (2, 11, 7)]


def test_streamed_rows_lie_in_one_folder_an_epoch(spark, sf0001, tmp_path):
    feeds = Feeds(spark, sf0001)
    job = StreamingStaging(
        spark, str(tmp_path), cleaning.build_clean_members(feeds.member_feed), cleaning.build_clean_branches(feeds.coop_branch_feed))
    job.create()
    job.process(feeds.card_txn_feed, 0)
    assert [path.name for path in (tmp_path / RAW).iterdir() if path.is_dir()] == ["epoch=0"]


def test_file_lines_meet_their_headers_without_a_shuffle(spark):
    # Made-up lines: plain fields, a quoted separator, and a file with a field too many.
    lines = [("a", 1, b"x;y"), ("a", 2, b"1;"), ("a", 3, b'"2;3";"say ""so"""'), ("b", 1, b"x|y"), ("b", 2, b"1|2|3")]
    accepted, rejected = split_data_lines(spark.createDataFrame(lines, "nom_arquivo string, num_linha long, conteudo binary"))
    assert "hashpartitioning" not in accepted._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.num_linha, r.campos) for r in accepted.collect()) == [(2, ["1", ""]), (3, ["2;3", 'say "so"'])]
    assert [r.nom_arquivo for r in rejected.collect()] == ["b"]
