"""Per-feed folders unite into one signal stream; missing or empty feeds add nothing."""

import os

from pyspark.sql import functions as F

from pitchside.sources.feeds import read_feeds, with_poll_tick
from pitchside.sources.schemas import FEED_SIGNAL
from pitchside.sources.tables import Tables


def test_union_of_feeds(spark, tiny_dir, scratch_dir):
    sig = Tables(spark, tiny_dir).feed_signals
    dirs = {}
    for source in ("OPTA", "HAWK_EYE", "VAR"):
        path = os.path.join(scratch_dir, source)
        sig.filter(F.col("source") == source).write.parquet(path)
        dirs[source] = path
    empty = os.path.join(scratch_dir, "REFEREE_COMMS")
    spark.createDataFrame([], FEED_SIGNAL).write.parquet(empty)
    dirs["REFEREE_COMMS"] = empty
    dirs["MANUAL_OPERATOR"] = os.path.join(scratch_dir, "missing")
    got = read_feeds(spark, dirs)
    want = sig.filter(F.col("source").isin("OPTA", "HAWK_EYE", "VAR"))
    assert sorted(r.signal_id for r in got.collect()) == sorted(r.signal_id for r in want.collect())
    ticks = with_poll_tick(got).filter(F.col("tick") != F.floor(F.unix_micros("arrived_at") / 100000)).count()
    assert ticks == 0 and with_poll_tick(got).filter(F.col("confidence").isNull()).count() == 0


def test_no_feed_with_data_gives_an_empty_frame(spark, scratch_dir):
    assert read_feeds(spark, {"OPTA": os.path.join(scratch_dir, "none")}).count() == 0
