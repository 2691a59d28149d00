from pyspark.sql import functions as F

from tessera.operators import assign_surrogate_keys, keep_latest, upsert
from tests.compare import rows_of_spark


def test_surrogate_keys_equal_a_global_row_number(spark):
    df = spark.createDataFrame([(f"c{i:04d}",) for i in reversed(range(500))], "name string")
    numbered = assign_surrogate_keys(df, ["name"], "sk", 101, partitions=7)
    got = sorted((r["name"], r["sk"]) for r in numbered.collect())
    assert got == [(f"c{i:04d}", 101 + i) for i in range(500)]


def test_upsert_overwrites_with_null_and_keeps_absent_keys(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k int, v string, w string")
    source = spark.createDataFrame([(1, None), (3, "c")], "k int, v string")
    merged = {r["k"]: (r["v"], r["w"]) for r in upsert(target, source, ["k"], ["v"]).collect()}
    assert merged == {1: (None, "x"), 2: ("b", "y"), 3: ("c", None)}
    unchanged = upsert(target, source.limit(0), ["k"], ["v"])
    assert sorted(unchanged.collect()) == sorted(target.collect())


def test_keep_latest_prefers_dates_then_first_line(spark):
    # Made-up member rows: equal dates tie to the smaller line; NULL dates lose.
    rows = spark.createDataFrame(
        [("m", "2020-01-01", 5), ("m", "2020-01-01", 3), ("m", None, 1), ("n", None, 9), ("n", None, 4)],
        "k string, d string, pos long").withColumn("d", F.col("d").cast("date"))
    kept = {r["k"]: r["pos"] for r in keep_latest(rows, ["k"], "d", "pos").collect()}
    assert kept == {"m": 3, "n": 4}
