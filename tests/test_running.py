"""The chunked running scan equals a plain window over the whole key, also when
keys span many chunks."""

import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitchside.operators import running
from pitchside.operators.running import Scan, prefix_scan


@pytest.fixture()
def rows(spark):
    rnd = random.Random(7)
    data = []
    for k in ["a", "b", "hot"]:
        n = 400 if k == "hot" else 30
        for i in range(n):
            seq = None if rnd.random() < 0.1 else rnd.randint(0, 300)
            data.append((k, seq, i, rnd.choice([1, -1, 0, 0]), rnd.choice([None, None, "x", "y", "z"]), rnd.randint(0, 50)))
    return spark.createDataFrame(data, "k string, seq int, t long, d int, tag string, v int")


def _window_version(df):
    w = Window.partitionBy("k").orderBy(F.col("seq").asc_nulls_last(), "t").rowsBetween(Window.unboundedPreceding, 0)
    s = F.sum("d").over(w)
    out = (df.withColumn("_s", s).withColumn("_m", F.min("_s").over(w))
           .withColumn("total", F.sum("d").over(w))
           .withColumn("score", F.col("_s") - F.least(F.lit(0), F.col("_m")))
           .withColumn("last_tag", F.last("tag", ignorenulls=True).over(w))
           .withColumn("top", F.max("v").over(w))
           .withColumn("prev_tag", F.lag("tag", 1).over(Window.partitionBy("k").orderBy(F.col("seq").asc_nulls_last(), "t")))
           .withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy(F.col("seq").asc_nulls_last(), "t"))))
    return out.select("k", "t", "total", "score", "last_tag", "top", "pos", "prev_tag")


@pytest.mark.parametrize("chunk", [1, 7, 1 << 16])
def test_scan_equals_window(rows, monkeypatch, chunk):
    monkeypatch.setattr(running, "SEQUENCE_CHUNK", chunk)
    monkeypatch.setattr(running, "TIME_CHUNK_SECONDS", 1)
    chunk_col = running.match_order_chunk(F.col("seq"), F.timestamp_seconds(F.col("t")))
    got = prefix_scan(rows, ["k"], [F.col("seq").asc_nulls_last(), F.col("t")], chunk_col,
                      Scan(sums={"total": F.col("d")}, floored={"score": F.col("d")}, lasts={"last_tag": F.col("tag")},
                           maxes={"top": F.col("v")}, previous={"prev_tag": F.col("tag")}, row_number="pos"))
    got = got.select("k", "t", "total", "score", "last_tag", "top", "pos", "prev_tag").toPandas().sort_values(["k", "t"]).reset_index(drop=True)
    want = _window_version(rows).toPandas().sort_values(["k", "t"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(got, want, check_dtype=False)


def test_floored_score_edge_case(spark):
    # Home side: disallowed, goal, goal, disallowed gives 0, 1, 2, 1.
    df = spark.createDataFrame([("m", 1, -1), ("m", 2, 1), ("m", 3, 1), ("m", 4, -1)], "k string, seq int, d int")
    out = prefix_scan(df, ["k"], [F.col("seq")], F.col("seq"), Scan(floored={"score": F.col("d")}))
    assert [r.score for r in out.orderBy("seq").collect()] == [0, 1, 2, 1]
