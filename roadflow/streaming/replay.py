"""Replay recorded data through a streaming job, for backfills or testing.

The rows arrive in several batches. The query stops after each batch and restarts from its checkpoint, like a
scheduled job.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, when
from pyspark.sql.streaming import DataStreamWriter

from roadflow.operators.frames import union_all
from roadflow.schemas import SOURCES
from roadflow.scratch import ScratchDir
from roadflow.sources import landing
from roadflow.streaming.runner import start

Job = Callable[..., DataStreamWriter]

NUM_BATCHES = 2


def split_into_batches(
    df: DataFrame, order_col: Column, num_batches: int = NUM_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into similar-sized batches by quantiles of the numeric ``order_col``; nulls go into the first."""
    quantiles = [index / num_batches for index in range(1, num_batches)]
    boundaries = (
        df.agg(percentile_approx(order_col, quantiles)).first()[0]
        if quantiles
        else None
    )
    batch_index = sum(
        (when(order_col > boundary, 1).otherwise(0) for boundary in boundaries or []),
        lit(0),
    )
    return [df.filter(batch_index == index) for index in range(num_batches)]


def replay(batches: Sequence[DataFrame], job: Job) -> None:
    """Run ``job`` on a single file stream that receives ``batches`` in order."""
    replay_together([[df] for df in batches], job)


def replay_together(batches: Sequence[Sequence[DataFrame]], job: Job) -> None:
    """Run ``job`` on multiple streams; each batch contains one DataFrame per stream."""
    spark = batches[0][0].sparkSession
    with ScratchDir(spark) as scratch:
        for batch in batches:
            streams = []
            for index, df in enumerate(batch):
                input_dir = scratch.path(f"inbox-{index}")
                df.write.mode("append").parquet(input_dir)
                streams.append(landing.read_file_stream(spark, input_dir, df.schema))
            start(job(*streams), scratch.path("checkpoint")).awaitTermination()


def replay_feeds(batches: Sequence[DataFrame], job: Job) -> None:
    """Replay feed messages like ``replay``, with one landing directory and one source stream per feed."""
    spark = batches[0].sparkSession
    feeds = union_all(batches).select("feed").distinct().collect()
    with ScratchDir(spark) as scratch:
        landing_dir = scratch.path("landing")
        landing.create_feed_directories(
            spark, landing_dir, {*SOURCES, *(row.feed for row in feeds)}
        )
        for messages_df in batches:
            landing.write_messages(messages_df, landing_dir)
            start(
                job(landing.stream_feeds(spark, landing_dir)),
                scratch.path("checkpoint"),
            ).awaitTermination()
