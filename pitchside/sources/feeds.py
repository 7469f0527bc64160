"""Stadium feeds as one signal stream.

Each feed (HAWK_EYE, OPTA, ...) lands in its own folder of Parquet files with the
declared signal schema. ``read_feeds`` unions the feeds that exist, batch or
stream; a missing or empty feed contributes nothing instead of failing.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions import rules as R
from pitchside.sources.schemas import FEED_SIGNAL
from pitchside.sources.tables import stored_table


def read_feeds(spark: SparkSession, feed_dirs: dict[str, str], stream: bool = False,
               max_files_per_trigger: int | None = None, watermark: str = "0 seconds") -> DataFrame:
    """Union of the signal feeds in ``feed_dirs`` (source name -> folder).

    Folders that are missing or hold no files are skipped, wherever they are.
    Returns an empty frame of the signal schema when no feed has data. Each streamed feed has
    its own ``watermark`` on ``arrived_at``, so a slow feed holds back the time of the union.
    """
    frames = []
    for source, path in feed_dirs.items():
        if stored_table(spark, path) is None:
            continue
        if stream:
            r = spark.readStream.schema(FEED_SIGNAL).format("parquet")
            if max_files_per_trigger:
                r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
            df = r.load(path).withWatermark("arrived_at", watermark)
        else:
            df = spark.read.schema(FEED_SIGNAL).parquet(path)
        frames.append(df.withColumn("source", F.coalesce(F.col("source"), F.lit(source))))
    if not frames:
        if stream:
            raise ValueError("no feed folder has data to stream from")
        return spark.createDataFrame([], FEED_SIGNAL)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def with_poll_tick(signals: DataFrame) -> DataFrame:
    """Default confidence 1.0 and the 100 ms poll tick of each arrival."""
    return (signals.withColumn("confidence", F.coalesce(F.col("confidence"), F.lit(1.0)))
            .withColumn("tick", F.floor(F.unix_micros("arrived_at") / F.lit(R.POLL_TICK_MS * 1000)).cast("long")))
