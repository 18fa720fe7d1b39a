"""Continuous load of the landed CSV feed with Structured Streaming.

Feed lines ``(file_name, line_no, line)`` and manifest rows ``(file_name)`` arrive as one stream, in any order. Lines of a
file that isn't listed yet are written to a table of waiting lines, and read from there once, when the manifest row
comes. Lines of listed files pass straight through, so nothing is kept for them but their file name.

Each micro-batch is parsed with the batch rules: accepted rows go to the typed table, rejected lines to a quarantine
table. An index says in which batches the lines of a file wait or were loaded. A line that is delivered again is
therefore compared with the batches that hold its file and no others. Every table has one folder per batch, and
the index is written last. A batch replayed after a restart sees the index as it was before that batch and replaces its own
earlier output, so no line is lost or loaded twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewise.sources.feed import PARSED_COLUMNS, parse_lines
from pricewise.sources.stored_tables import complete_parts

# What the index says of a file: its manifest row came, or lines of it wait or were loaded, in batch ``batch``.
INDEX = "file_name string, event string, batch long"
LISTED, WAITING, LOADED = "listed", "waiting", "loaded"
# Every so many batches the index is written whole, so that few folders are read.
WHOLE_INDEX = 50


def feed_events(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines and manifest rows as one table or stream; manifest rows have no line."""
    return lines.select("file_name", "line_no", "line", F.lit(False).alias("is_listing")).unionByName(
        files.select("file_name", F.lit(True).alias("is_listing")), allowMissingColumns=True)


def _index_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """What the batches before ``batch_id`` wrote to the index."""
    parts = {int(p.rsplit("=", 1)[1]): p for p in complete_parts(spark, path)}
    start = (batch_id - 1) // WHOLE_INDEX * WHOLE_INDEX
    recent = [p for n, p in parts.items() if start <= n < batch_id]
    return spark.read.schema(INDEX).parquet(*recent) if recent else spark.createDataFrame([], INDEX)


def _rows_of(index: DataFrame, event: str, files: DataFrame, *tables: str) -> DataFrame | None:
    """The parts of ``tables`` in which files of ``files`` have that event, if any."""
    found = index.where(F.col("event") == event).join(files, "file_name", "left_semi").select("batch").distinct().collect()
    if not found:
        return None
    parts = [index.sparkSession.read.parquet(*(f"{t}/batch={r.batch}" for r in found)) for t in tables]
    return parts[0] if len(parts) == 1 else parts[0].select("file_name", "line_no").unionByName(parts[1].select("file_name", "line_no"))


def _batch_writer(table_path: str, reject_path: str, state: str) -> Callable[[DataFrame, int], None]:
    waiting_path, index_path = f"{state}/waiting", f"{state}/index"

    def write(batch: DataFrame, batch_id: int) -> None:
        save = lambda df, path: df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        # Cached lines of a small batch then take few partitions, and each table gets as few files.
        batch.sparkSession.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
        batch = batch.persist()
        index = _index_before(batch.sparkSession, index_path, batch_id).persist()
        parsed = None
        try:
            before = index.where(F.col("event") == LISTED).select("file_name")
            new = batch.where("is_listing").select("file_name").distinct().join(before, "file_name", "left_anti")
            listed = before.unionByName(new)
            lines = batch.where("not is_listing").select("file_name", "line_no", "line")
            waiting = lines.join(listed, "file_name", "left_anti")
            ready = lines.join(listed, "file_name", "left_semi")
            released = _rows_of(index, WAITING, new, waiting_path)
            if released is not None:
                ready = ready.unionByName(released.join(new, "file_name", "left_semi"))
            ready = ready.dropDuplicates(["file_name", "line_no"])
            loaded = _rows_of(index, LOADED, batch.select("file_name"), table_path, reject_path)
            if loaded is not None:
                ready = ready.join(loaded, ["file_name", "line_no"], "left_anti")
            parsed = parse_lines(ready).persist()
            save(waiting, waiting_path)
            save(parsed.where(F.col("reason").isNull()).select(*PARSED_COLUMNS), table_path)
            save(parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason"), reject_path)
            events = [df.select("file_name", F.lit(event).alias("event"), F.lit(batch_id).cast("long").alias("batch")).distinct()
                      for df, event in ((new, LISTED), (waiting, WAITING), (parsed, LOADED))]
            if batch_id % WHOLE_INDEX == 0:
                events.append(index)
            whole = events[0]
            for more in events[1:]:
                whole = whole.unionByName(more)
            save(whole.coalesce(1), index_path)
        finally:
            for df in (batch, index, parsed):
                if df is not None:
                    df.unpersist()
    return write


def start_feed_stream(lines: DataFrame, files: DataFrame, table_path: str, reject_path: str,
                      checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start the continuous load; returns the running query.

    ``available_now`` processes what has arrived and stops; otherwise the query runs
    with ``processing_time`` triggers until stopped. Waiting lines and the index lie in the folder ``feed`` of
    ``checkpoint``, since they belong to its batch numbers.
    """
    writer = (feed_events(lines, files).writeStream
              .foreachBatch(_batch_writer(table_path, reject_path, f"{checkpoint}/feed"))
              .option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_loaded(spark, table_path: str) -> DataFrame:
    """The typed rows loaded so far (all batches)."""
    return spark.read.parquet(table_path).select(*PARSED_COLUMNS)
