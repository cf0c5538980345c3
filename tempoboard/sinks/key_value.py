"""Sink that writes directly from the executors to a key-value store with sorted sets.

The caller supplies ``connect``, a picklable function that returns a client. The client must provide
``close()`` and ``pipeline()``; a pipeline queues ``set``, ``delete``, ``zadd``, ``zrem`` and
``publish`` until ``execute()``. A retried task may publish an event twice; all other commands are
idempotent.
"""

from collections.abc import Callable, Iterable
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tempoboard.functions.times import floor_div
from tempoboard.operators.leaderboards import UPSERT
from tempoboard.session import get_shuffle_partitions

USERS_PER_BATCH = 1000

ConnectionFactory = Callable[[], Any]


def batch_commands(
    commands: DataFrame, users_per_batch: int = USERS_PER_BATCH
) -> DataFrame:
    """Group ``build_board_commands`` output into one row per batch, never splitting a user."""
    num_shards = get_shuffle_partitions(commands.sparkSession)
    user_index = F.dense_rank().over(Window.partitionBy("shard").orderBy("user_id")) - 1
    return (
        commands.withColumn("shard", F.pmod(F.xxhash64("user_id"), num_shards))
        .withColumn("batch", floor_div(user_index, users_per_batch))
        .groupBy("shard", "batch")
        .agg(F.collect_list(F.struct(*commands.columns)).alias("commands"))
    )


def send_board_commands(batches: DataFrame, connect: ConnectionFactory) -> None:
    """Send each batch from ``batch_commands`` as one pipeline."""

    def queue_commands(pipeline: Any, batch: Row) -> None:
        for command in batch.commands:
            if command.op == UPSERT:
                pipeline.zadd(command.board_key, {command.user_id: command.pp})
            else:
                pipeline.zrem(command.board_key, command.user_id)

    _send_partitions(batches, connect, queue_commands)


def send_cache(cache: DataFrame, connect: ConnectionFactory) -> None:
    """Write each serving cache entry to the key-value store."""
    _send_partitions(
        cache,
        connect,
        lambda pipeline, entry: pipeline.set(entry.cache_key, entry.cache_value),
    )


def send_country_list(
    country_list: DataFrame, key: str, connect: ConnectionFactory
) -> None:
    """Replace the sorted set at ``key`` in one pipeline, with one member per country code."""

    def queue_commands(pipeline: Any, row: Row) -> None:
        pipeline.delete(key)
        if row.members:
            pipeline.zadd(key, row.members)

    members = F.map_from_entries(F.collect_list(F.struct("country", "user_count")))
    _send_partitions(
        country_list.agg(members.alias("members")), connect, queue_commands
    )


def send_events(messages: DataFrame, channel: str, connect: ConnectionFactory) -> None:
    """Publish the payload of each outbox message to ``channel``."""
    _send_partitions(
        messages,
        connect,
        lambda pipeline, message: pipeline.publish(channel, message.payload),
    )


def _send_partitions(
    df: DataFrame,
    connect: ConnectionFactory,
    queue_commands: Callable[[Any, Row], None],
) -> None:
    def send_partition(partition: Iterable[Row]) -> None:
        with closing(connect()) as client:
            for row in partition:
                pipeline = client.pipeline()
                queue_commands(pipeline, row)
                pipeline.execute()

    df.foreachPartition(send_partition)
