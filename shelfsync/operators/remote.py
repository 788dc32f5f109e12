"""Calls to remote services as partition-parallel jobs with saved replies.

A remote call is a side effect, so it must not be repeated when Spark recomputes a plan. Each
call job therefore:

1. takes the distinct inputs that still lack a saved reply (an anti join with the reply store),
2. calls the client once per input inside ``mapInPandas`` (one client per task, Arrow batches),
3. appends the replies to the store as one committed part.

Every later output reads the saved replies, never the calls. A stopped run keeps the parts that
were committed; restarting it sends only the inputs without a reply. ``waves`` splits the work
into several committed parts so a stop loses at most one wave. Delivery is at least once: a task
that fails after sending may be retried, so clients receive an idempotency key.

The store is in buckets by a digest of the inputs' keys (see ``sources.buckets``), so a small batch
opens a few buckets however many replies have been saved, and long keys such as texts are never
shuffled to find them.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfsync.operators.lookup import one_row_per_key
from shelfsync.sources.buckets import FIRST_BUCKETS, BucketedTable, enough_buckets
from shelfsync.sources.snapshots import bytes_of, materialize

REPLY_KEY = "reply_key"


class BatchClient(Protocol):
    """A client that answers a pandas batch of inputs with one reply row per input row, in their order."""

    def call(self, batch: pd.DataFrame) -> pd.DataFrame: ...


@dataclass(frozen=True)
class Pace:
    """How fast a service may be called.

    ``in_flight`` calls run at once in each task, which pays off for clients that wait for replies.
    ``per_second`` bounds the calls that start in a second over all tasks; it needs a fixed number of
    ``partitions``, which share it.
    """

    in_flight: int = 1
    per_second: float | None = None
    partitions: int | None = None

    def __post_init__(self):
        if self.per_second and not self.partitions:
            raise ValueError("a limit per second needs a number of partitions")


class _Turns:
    """Lets callers start one after another, ``gap`` seconds apart."""

    def __init__(self, gap: float):
        self._gap, self._next, self._lock = gap, 0.0, threading.Lock()

    def wait(self) -> None:
        with self._lock:
            start = max(self._next, time.monotonic())
            self._next = start + self._gap
        time.sleep(max(0.0, start - time.monotonic()))


def reply_key(keys: Sequence[str]) -> Column:
    """A digest that stands for the key columns of an input."""
    return F.md5(F.to_json(F.struct(*keys)))


def _caller(client_factory: Callable[[], BatchClient], pace: Pace) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    one_by_one = pace.in_flight > 1 or pace.per_second

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        turns = _Turns(pace.partitions / pace.per_second if pace.per_second else 0.0)

        def call_one(row: pd.DataFrame) -> pd.DataFrame:
            turns.wait()
            return client.call(row)

        with ThreadPoolExecutor(pace.in_flight) as pool:
            for batch in batches:
                if len(batch):
                    single = pool.map(call_one, [batch.iloc[i : i + 1] for i in range(len(batch))]) if one_by_one else [client.call(batch)]
                    replies = pd.concat(single, ignore_index=True)
                    yield replies.assign(**{REPLY_KEY: batch[REPLY_KEY].to_numpy()})

    return run


def reply_store(spark: SparkSession, store: str, reply_schema: StructType, buckets: int = FIRST_BUCKETS) -> BucketedTable:
    """The saved replies below ``store``, each with the digest of its input's key. A new store starts with ``buckets``."""
    return BucketedTable(spark, f"{store}/replies", StructType([StructField(REPLY_KEY, StringType()), *reply_schema.fields]), [REPLY_KEY], buckets)


def unanswered(asked: DataFrame, store: str, reply_schema: StructType) -> DataFrame:
    """The rows of ``asked`` whose ``REPLY_KEY`` has no saved reply."""
    saved = reply_store(asked.sparkSession, store, reply_schema)
    return asked.join(saved.read_for(asked).select(REPLY_KEY), REPLY_KEY, "left_anti")


def saved_replies(asked: DataFrame, store: str, reply_schema: StructType, returned: Sequence[str]) -> DataFrame:
    """The columns ``returned`` of the saved replies to ``asked``. Without long keys such as texts they are cheap to find."""
    saved = reply_store(asked.sparkSession, store, reply_schema)
    found = saved.read_for(asked).select(REPLY_KEY, *[c for c in returned if c != REPLY_KEY])
    replies = found.join(asked.select(REPLY_KEY), REPLY_KEY, "left_semi")
    return one_row_per_key(replies, [REPLY_KEY], copies=False).select(*returned)


def call_in_waves(
    todo: DataFrame,
    size: int,
    store: str,
    reply_schema: StructType,
    client_factory: Callable[[], BatchClient],
    partitions: int | None = None,
    waves: int = 1,
    pace: Pace = Pace(),
) -> None:
    """Call the client for every row of ``todo``, which has a ``REPLY_KEY`` of its own, and save the replies.

    ``todo`` is read once for each wave. ``size`` is about how many bytes it takes.
    """
    # Replies take about as much room as what is asked.
    saved = reply_store(todo.sparkSession, store, reply_schema, enough_buckets(2 * size))
    if partitions := partitions or pace.partitions:
        todo = todo.repartition(partitions, REPLY_KEY)
    caller = _caller(client_factory, pace)
    for wave in range(waves):
        part = todo.where(F.pmod(F.xxhash64(REPLY_KEY, F.lit("wave")), F.lit(waves)) == wave) if waves > 1 else todo
        saved.append(materialize(part.mapInPandas(caller, saved.schema), f"{store}/received"))


def call_and_save(
    inputs: DataFrame,
    keys: Sequence[str],
    store: str,
    reply_schema: StructType,
    client_factory: Callable[[], BatchClient],
    partitions: int | None = None,
    waves: int = 1,
    pace: Pace = Pace(),
    distinct: bool = False,
) -> DataFrame:
    """Call the client for every distinct input without a saved reply; return the replies to ``inputs``.

    ``inputs`` holds the key columns plus whatever the client needs. ``reply_schema`` must
    contain the key columns. ``partitions`` caps the number of concurrent callers. ``distinct`` says that no two
    inputs have the same key, which spares a shuffle of them.
    """
    keyed = inputs.withColumn(REPLY_KEY, reply_key(keys))
    if not distinct:
        keyed = one_row_per_key(keyed, [REPLY_KEY], copies=False)
    # Written once, as it is compared with the store before the calls and after them.
    asked = materialize(keyed, f"{store}/asked")
    call_in_waves(unanswered(asked, store, reply_schema), bytes_of(asked), store, reply_schema, client_factory, partitions, waves, pace)
    return saved_replies(asked, store, reply_schema, reply_schema.names)
