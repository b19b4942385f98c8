"""Streaming jobs. Each ``run_*`` function starts a query and, by default, runs it
over everything landed so far (``availableNow``) and waits; ``continuous=True``
returns the running query with a processing-time trigger instead.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.operators import event_metrics as em
from cartwheel.operators import events as ev
from cartwheel.plans.jobs import QUARANTINE_COLUMNS, QUARANTINED, STORE_COLUMNS, STORED, checked_payloads, payload_route
from cartwheel.session import use_utc
from cartwheel.sources import store
from cartwheel.sources.files import matching
from cartwheel.sources.tables import schema_of

# Micro-batch sizes by environment (payloads per landed file, one file per batch).
BATCH_SIZES = {"testing": 10, "development": 100, "production": 1000}
# Window lengths and trigger intervals by environment, in seconds.
WINDOW_SECONDS = {"testing": 60, "development": 300, "production": 900}
TRIGGER_SECONDS = {"testing": 10, "development": 60, "production": 300}


# Longer than any file has existed; Spark would otherwise pass over files a week older than the newest one read.
ANY_AGE = "36500d"
# Files of an event stream read at once; payload batches have a size of their own.
EVENT_FILES_PER_BATCH = 1000


def environment_settings(environment: str) -> dict:
    """Batch size, window minutes and trigger seconds of an environment."""
    return {
        "batch_size": BATCH_SIZES[environment],
        "window_minutes": WINDOW_SECONDS[environment] // 60,
        "trigger_seconds": TRIGGER_SECONDS[environment],
    }


def landed(spark: SparkSession, path: str, table: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of the Parquet files landed in ``path``, oldest first.

    Files of any age count: a backfill may land files far older than those already read.
    """
    return (
        spark.readStream.schema(schema_of(table))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", ANY_AGE)
        .parquet(path)
    )


def _start(
    spark: SparkSession, writer, checkpoint: str, continuous: bool, trigger_seconds: int,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query; run-to-completion (``availableNow``) unless ``continuous``.

    ``state_partitions`` sets how many partitions a stateful stream keeps its
    state in. Spark records it when the stream first starts (later restarts
    reuse it), so it is applied for the duration of a run-to-completion start
    and the session setting is restored afterwards.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if continuous:
        if state_partitions is not None:
            raise ValueError("state_partitions applies to run-to-completion starts; set the session value instead")
        return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key) if state_partitions is not None else None
    try:
        if previous is not None:
            spark.conf.set(key, str(state_partitions))
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        if previous is not None:
            spark.conf.set(key, previous)
    return query


def _routed_payloads(payloads: DataFrame) -> DataFrame:
    return checked_payloads(payloads).withColumn(store.ROUTE, payload_route()).drop("is_valid")


def run_payload_ingest(
    spark: SparkSession, landing: str, output: str, checkpoint: str,
    files_per_batch: int = 1, continuous: bool = False, trigger_seconds: int = 300,
) -> StreamingQuery:
    """Parse and validate arriving payloads; valid events to the store route, the rest to quarantine.

    Landed files hold at most one batch of payloads each, so ``files_per_batch``
    bounds the payloads of a micro-batch. Every payload is written once, split
    by route, through Spark's Parquet file sink, whose commit log makes the
    output exactly-once across restarts.
    """
    use_utc(spark)
    routed = _routed_payloads(landed(spark, landing, "event_payloads", files_per_batch))
    writer = routed.writeStream.format("parquet").option("path", output).partitionBy(store.ROUTE).outputMode("append")
    return _start(spark, writer, checkpoint, continuous, trigger_seconds)


def _lanes(spark: SparkSession, path: str) -> list[str]:
    """Names of the ``lane=<n>`` folders in ``path``."""
    return sorted(folder.rstrip("/").rsplit("/", 1)[1] for folder in matching(spark, f"{path.rstrip('/')}/lane=*"))


def run_payload_lanes(
    spark: SparkSession, landing: str, output: str, checkpoint: str,
    files_per_batch: int = 1, continuous: bool = False, trigger_seconds: int = 300,
) -> list[StreamingQuery]:
    """``run_payload_ingest`` for payloads landed in ``lane=<n>`` folders, all lanes at the same time.

    The micro-batches of one stream follow each other, and small ones take
    mostly planning and bookkeeping. Each lane is a stream of its own, with its
    own checkpoint and output folder, so that a backlog of many small batches
    keeps the whole cluster busy. Payloads keep their order within a lane. If a
    lane fails, the others still finish before the error is raised.
    """
    lanes = _lanes(spark, landing)

    def run(lane: str) -> StreamingQuery:
        return run_payload_ingest(
            spark, f"{landing}/{lane}", f"{output}/{lane}", f"{checkpoint}/{lane}", files_per_batch, continuous, trigger_seconds
        )

    with ThreadPoolExecutor(max(len(lanes), 1)) as pool:
        return list(pool.map(run, lanes))


def _read_ingest_route(spark: SparkSession, output: str, route: str, columns: list[str]) -> DataFrame:
    """One route of a payload ingest. Every lane has a commit log, which Spark heeds only if it reads the lane by itself."""
    folders = [f"{output}/{lane}" for lane in _lanes(spark, output)]
    if not folders:
        return store.read_route(spark, output, route, columns)
    schema = _routed_payloads(spark.createDataFrame([], schema_of("event_payloads"))).schema
    return reduce(DataFrame.unionByName, [store.read_route(spark, folder, route, columns, schema) for folder in folders])


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """Stored events of a payload ingest, in one stream or in lanes."""
    return _read_ingest_route(spark, output, STORED, STORE_COLUMNS)


def read_quarantined(spark: SparkSession, output: str) -> DataFrame:
    """Quarantined payloads of a payload ingest, in one stream or in lanes, with raw text and errors."""
    return _read_ingest_route(spark, output, QUARANTINED, QUARANTINE_COLUMNS)


def run_event_enrichment(
    spark: SparkSession, landing: str, output: str, checkpoint: str,
    files_per_batch: int = EVENT_FILES_PER_BATCH, continuous: bool = False, trigger_seconds: int = 300,
) -> StreamingQuery:
    """Validate and enrich arriving events; append valid ones to a Parquet file sink (exactly once)."""
    use_utc(spark)
    stream = landed(spark, landing, "raw_events", files_per_batch)
    enriched = ev.enrich_events(ev.valid_events(ev.validate_events(stream)))
    writer = enriched.writeStream.format("parquet").option("path", output).outputMode("append")
    return _start(spark, writer, checkpoint, continuous, trigger_seconds)


def run_event_stats(
    spark: SparkSession, landing: str, output: str, checkpoint: str,
    files_per_batch: int = EVENT_FILES_PER_BATCH, continuous: bool = False, trigger_seconds: int = 300,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Running count of valid events per type and overall, kept in streaming state.

    Each row counts once for its type and once for 'all'; updated counts go to
    a keyed change log after every micro-batch.
    """
    use_utc(spark)
    stream = landed(spark, landing, "raw_events", files_per_batch)
    valid = ev.valid_events(ev.validate_events(stream))
    counts = (
        valid.select(F.explode(F.array(F.col("event_type"), F.lit(em.ALL_TYPES))).alias("event_type"))
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    log = store.ChangeLog(spark, output, ["event_type"])
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, i: log.write_batch(df, i))
    return _start(spark, writer, checkpoint, continuous, trigger_seconds, state_partitions)


def run_windowed_metrics(
    spark: SparkSession, landing: str, output: str, checkpoint: str, window_minutes: int = 15,
    lateness: str = "1 hour", files_per_batch: int = EVENT_FILES_PER_BATCH, continuous: bool = False, trigger_seconds: int = 300,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Tumbling event-time windows of valid events with a watermark ``lateness`` behind the latest event.

    Rows later than the watermark are dropped; window state is evicted once
    the watermark passes its end. Spark filters late input with the previous
    micro-batch's watermark, so a late row can still count in the batch right
    after it became late; on-time rows are never dropped. State and change log
    have one small row per window and user, so that no window's users are
    gathered in one place; ``read_windows`` adds them up.
    """
    use_utc(spark)
    stream = landed(spark, landing, "raw_events", files_per_batch)
    valid = ev.valid_events(ev.validate_events(stream)).withWatermark("timestamp", lateness)
    agg = valid.groupBy(F.window("timestamp", f"{window_minutes} minutes").alias("w"), "user_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(em.is_type("page_view")).alias("page_views"),
        F.count_if(em.is_type("purchase")).alias("purchases"),
        em.revenue_sum().alias("total_revenue"),
    )
    out = agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "user_id", "total_events", "page_views", "purchases", "total_revenue",
    )
    log = store.ChangeLog(spark, output, ["window_start", "user_id"])
    writer = out.writeStream.outputMode("update").foreachBatch(lambda df, i: log.write_batch(df, i))
    return _start(spark, writer, checkpoint, continuous, trigger_seconds, state_partitions)


def read_windows(spark: SparkSession, output: str) -> DataFrame | None:
    """The windows of a windowed-metrics stream as they stand; ``unique_users`` is exact and skips NULL users."""
    by_user = current(spark, output, ["window_start", "user_id"])
    if by_user is None:
        return None
    return by_user.groupBy("window_start", "window_end").agg(
        F.sum("total_events").alias("total_events"),
        F.count("user_id").alias("unique_users"),
        F.sum("page_views").alias("page_views"),
        F.sum("purchases").alias("purchases"),
        F.sum("total_revenue").cast("decimal(20,2)").alias("total_revenue"),
    )


def run_hourly_processor(
    spark: SparkSession, landing: str, event_store: str, output: str, checkpoint: str,
    files_per_batch: int = EVENT_FILES_PER_BATCH, continuous: bool = False, trigger_seconds: int = 6 * 3600,
) -> StreamingQuery:
    """Hourly metrics maintained from newly landed events, late events included.

    Each micro-batch stores its valid events (by date, under its batch id,
    once even when the batch is replayed), finds the hours it touches,
    recomputes those hours from every valid event stored so far (reading only
    the touched dates) and upserts them by hour.
    """
    use_utc(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        valid = ev.valid_events(ev.validate_events(batch)).withColumn("event_date", F.to_date("timestamp"))
        store.write_batch_once(valid.hint("rebalance", "event_date"), event_store, batch_id, partition_by=("event_date",))
        written = store.read_batch(spark, event_store, batch_id, valid.schema)
        dates = [r.event_date for r in written.select("event_date").distinct().collect()]
        if not dates:
            return
        touched = written.select(F.date_trunc("hour", "timestamp").alias("hour")).distinct()
        stored = store.read_batches(spark, event_store).filter(F.col("event_date").isin(dates)).select(*ev.EVENT_COLUMNS)
        in_touched = stored.withColumn("hour", F.date_trunc("hour", "timestamp")).join(touched, "hour", "left_semi")
        store.ChangeLog(spark, output, ["hour"]).write_batch(em.hourly_aggregates(in_touched.drop("hour")), batch_id)

    stream = landed(spark, landing, "raw_events", files_per_batch)
    return _start(spark, stream.writeStream.foreachBatch(process), checkpoint, continuous, trigger_seconds)


def current(spark: SparkSession, output: str, keys: list[str]) -> DataFrame | None:
    """The latest row per key of a change-log sink."""
    return store.ChangeLog(spark, output, keys).current()
