"""Structured Streaming jobs over arriving files.

Each job reads a folder of Parquet files as a stream with a declared schema
and writes with a checkpoint, so a stop and restart resumes from the last
committed batch: file sinks commit each batch's files in their metadata log,
so no input file is written twice or lost.

* :func:`clean_stream` and :func:`clean_full_stream` are row-local
  projections appended to a TSV or Parquet folder.
* :func:`score_stream` appends scored rows, each request once. Redelivered
  requests are recognised by an index of all ids seen (:class:`SeenRequests`),
  however late they come.
* :func:`hourly_sentiment_stream` counts each request once in the same way and
  keeps hourly counts keyed by send hour, so late requests update the hour they
  were sent in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from textlens.operators import scoring as sc
from textlens.operators.cleaning import clean_tweets_effective, clean_tweets_full
from textlens.operators.models import path_exists
from textlens.schemas import LABELLED_TWEETS, SCORE_REQUESTS
from textlens.sources.delimited import WRITE_OPTIONS


def read_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query


def _start(writer, available_now: bool, wait: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return _finish(writer.start(), wait and available_now)


def clean_stream(spark: SparkSession, source: str, output: str, checkpoint: str, file_glob: str | None = None,
                 available_now: bool = True, wait: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Effective cleaning of arriving corpus files, appended to a TSV folder with a header."""
    rows = clean_tweets_effective(read_stream(spark, source, LABELLED_TWEETS, file_glob, max_files_per_trigger))
    writer = (
        rows.writeStream.format("csv").options(**WRITE_OPTIONS).option("sep", "\t")
        .option("path", output).option("checkpointLocation", checkpoint).outputMode("append")
    )
    return _start(writer, available_now, wait)


def clean_full_stream(spark: SparkSession, source: str, output: str, checkpoint: str, stop_words: Sequence[str],
                      file_glob: str | None = None, available_now: bool = True, wait: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Full cleaning (without stemming) of arriving corpus files, appended to a Parquet folder."""
    rows = clean_tweets_full(read_stream(spark, source, LABELLED_TWEETS, file_glob, max_files_per_trigger), stop_words)
    writer = (
        rows.writeStream.format("parquet").option("path", output)
        .option("checkpointLocation", checkpoint).outputMode("append")
    )
    return _start(writer, available_now, wait)


class SeenRequests:
    """The ids of all requests that earlier batches of a stream brought, in shared storage.

    Copies of a request carry the same ``received_at``, so ids are stored by its
    day and a batch reads only the days that occur in it: usually one or two,
    whatever the age of the stream. Every batch has its own folder, replaced when
    it is replayed after a restart, and looks only at batches before it.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def first_arrivals(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows of a batch whose request came in no earlier batch, one for each request."""
        spark = batch.sparkSession
        dated = batch.dropDuplicates(["request_id"]).withColumn("seen_day", F.date_format("received_at", "yyyy-MM-dd"))
        if path_exists(spark, self.folder):
            days = [r[0] for r in dated.select("seen_day").distinct().collect()]
            seen = spark.read.schema("request_id long, batch_id long, seen_day string").parquet(self.folder)
            seen = seen.where((F.col("batch_id") < batch_id) & F.coalesce("seen_day", F.lit("")).isin([d or "" for d in days]))
            dated = dated.join(seen.select("request_id"), "request_id", "left_anti")
        ids = dated.select("request_id", "seen_day")
        ids.write.mode("overwrite").partitionBy("seen_day").parquet(f"{self.folder}/batch_id={batch_id}")
        return dated.drop("seen_day")


SCORED_COLUMNS = ("request_id", "client_id", "received_at", "masked", "logits", "scores", "predicted")
HOURLY_COUNTS = ("requests", "scored", "negative", "neutral", "positive")


def score_stream(spark: SparkSession, source: str, output: str, checkpoint: str, scorer: sc.LinearScorer,
                 file_glob: str | None = None, available_now: bool = True, wait: bool = True,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Score arriving requests once per request_id into a Parquet table.

    Each micro-batch is scored as a table is and goes to its own ``batch_id=``
    folder, overwritten if the batch is replayed after a restart. Weight tables
    of any size take this way, so a table may grow between two runs.
    """
    requests = read_stream(spark, source, SCORE_REQUESTS, file_glob, max_files_per_trigger)
    seen = SeenRequests(f"{checkpoint}/seen_requests")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scored = sc.score_texts(seen.first_arrivals(batch.persist(), batch_id), scorer).select(*SCORED_COLUMNS)
        scored.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
        batch.unpersist()

    writer = requests.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _start(writer, available_now, wait)


def _utc_hour(col_sent: str = "sent_at", col_received: str = "received_at"):
    """UTC hour of sending (or of arrival without a send time), by epoch arithmetic."""
    sent = F.unix_seconds(F.coalesce(F.col(col_sent), F.col(col_received)))
    return F.timestamp_seconds(F.floor(sent / 3600) * 3600)


def _hour_counts(scored: DataFrame) -> DataFrame:
    p = F.col("predicted")
    return scored.groupBy(_utc_hour().alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("text").isNotNull()).alias("scored"),
        F.count_if(p == 0).alias("negative"),
        F.count_if(p == 1).alias("neutral"),
        F.count_if(p == 2).alias("positive"),
    )


def hourly_sentiment_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                            scorer: sc.LinearScorer, file_glob: str | None = None, available_now: bool = True,
                            wait: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Hourly counts of predicted sentiment by send hour, late requests included.

    Each micro-batch writes its own partial counts to a ``batch_id=`` folder,
    overwritten if the batch is replayed after a restart; :func:`read_hourly`
    sums them. Readers never see a table that is being replaced.
    """
    requests = read_stream(spark, source, SCORE_REQUESTS, file_glob, max_files_per_trigger)
    seen = SeenRequests(f"{checkpoint}/seen_requests")

    def write_partials(batch: DataFrame, batch_id: int) -> None:
        partial = _hour_counts(sc.score_texts(seen.first_arrivals(batch.persist(), batch_id), scorer))
        partial.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
        batch.unpersist()

    writer = requests.writeStream.foreachBatch(write_partials).option("checkpointLocation", checkpoint)
    return _start(writer, available_now, wait)


def read_scored(spark: SparkSession, output: str) -> DataFrame:
    """The scored table written by :func:`score_stream`."""
    return spark.read.parquet(output).select(*SCORED_COLUMNS)


def read_hourly(spark: SparkSession, output: str) -> DataFrame:
    """The hourly counts written by :func:`hourly_sentiment_stream`, partial counts summed."""
    return spark.read.parquet(output).groupBy("hour").agg(*[F.sum(c).cast("long").alias(c) for c in HOURLY_COUNTS])
