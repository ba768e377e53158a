"""Streaming ingestion and feed-level metrics. All jobs consume a stream of raw reports."""

from __future__ import annotations

from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wakelens.functions.times import HOUR_S, date_literal, period_start, utc_day
from wakelens.operators.joins import null_safe_join
from wakelens.operators.positions import valid_positions
from wakelens.plans.ingest import POSITIONS_SCHEMA
from wakelens.scratch import materialise
from wakelens.sources.stored import UpdateId
from wakelens.streaming.job import StreamJob, TableStreamJob


class PositionFeed(StreamJob):
    """Appends valid reports from incoming CSV files to a table partitioned by UTC report day, via Spark's file sink."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        positions = valid_positions(stream_df).withColumn(
            "report_day", utc_day("epoch_s")
        )
        sink = positions.select(
            *StructType.fromDDL(POSITIONS_SCHEMA).names
        ).writeStream.format("parquet")
        return sink.partitionBy("report_day").option(
            "path", self.folder.uri("positions")
        )

    def positions(self) -> DataFrame:
        return self.spark.read.schema(POSITIONS_SCHEMA).parquet(
            self.folder.uri("positions")
        )

    def result(self) -> DataFrame:
        """Return the report, vessel and file counts and the time range for each day."""
        per_source = self.positions().groupBy("report_day", "mmsi", "file_name")
        return (
            per_source.agg(
                F.count("*").alias("n"),
                F.min("epoch_s").alias("first_s"),
                F.max("epoch_s").alias("last_s"),
            )
            .groupBy("report_day")
            .agg(
                F.sum("n").alias("reports"),
                F.count_distinct("mmsi").alias("vessels"),
                F.count_distinct("file_name").alias("files"),
                F.min("first_s").alias("first_s"),
                F.max("last_s").alias("last_s"),
            )
        )


class HourlyTraffic(TableStreamJob):
    """Counts distinct reports and vessels per transmitter type over sliding event-time windows.

    Reports can be redelivered at any time, so deduplication state could never expire. Previously seen reports are
    therefore stored in a table, from which each batch reads only the affected hours. New reports are pre-aggregated
    per vessel and slide interval, and those counts are rolled up into windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        window_s: int = HOUR_S,
        slide_s: int = 900,
    ):
        super().__init__(spark, location)
        if window_s % slide_s:
            raise ValueError("window_s must be a multiple of slide_s")
        self.window_s, self.slide_s = window_s, slide_s
        base_schema = "hour_s bigint, mobile_type string, mmsi string"
        self.seen = self.hourly_table(
            "seen", f"{base_schema}, epoch_s bigint, lat float, lon float"
        )
        self.slides = self.hourly_table(
            "slides", f"{base_schema}, slide_start_s bigint, reports bigint"
        )

    def apply(self, batch_df: DataFrame, update_id: UpdateId) -> None:
        dedup_keys = self.seen.schema.names
        reports = valid_positions(batch_df).withColumn(
            "hour_s", period_start("epoch_s", HOUR_S)
        )
        reports = materialise(reports.select(*dedup_keys).distinct())
        self.seen.append(
            null_safe_join(reports, self.seen.in_hours_of(reports), dedup_keys, "anti"),
            update_id,
        )

        slide_start = period_start("epoch_s", self.slide_s).alias("slide_start_s")
        grouped = self.seen.last_written().groupBy(
            "hour_s", "mobile_type", "mmsi", slide_start
        )
        self.slides.append(grouped.agg(F.count("*").alias("reports")), update_id)

    def result(self) -> DataFrame:
        earliest_start = F.col("slide_start_s") - (self.window_s - self.slide_s)
        return (
            self.slides.read()
            .withColumn(
                "window_start_s",
                F.explode(
                    F.sequence(earliest_start, "slide_start_s", F.lit(self.slide_s))
                ),
            )
            .groupBy("window_start_s", "mobile_type")
            .agg(
                F.sum("reports").alias("reports"),
                F.count_distinct(F.struct("mmsi")).alias("vessels"),
            )
        )


class LateReportsJob(TableStreamJob):
    """Counts on-time and late reports per hour, and routes late reports to the ``late`` side table.

    Deliveries (``file_day``) must arrive in date order. A report is late if it is more than ``allowance_s`` older
    than the maximum event time of all earlier deliveries. Unlike Spark's watermark, this one advances per delivery
    rather than per micro-batch, and late rows are retained instead of dropped.
    """

    def __init__(
        self, spark: SparkSession, location: str, allowance_s: int = 2 * HOUR_S
    ):
        super().__init__(spark, location)
        self.allowance_s = allowance_s
        late_schema = "mmsi string, epoch_s bigint, lat float, lon float, mobile_type string, file_day date"
        counts_schema = "file_day date, hour_start_s bigint, on_time bigint, late bigint, newest_s bigint"
        self.late, self.counts = self.table("late", late_schema), self.table(
            "counts", counts_schema
        )

    def apply(self, batch_df: DataFrame, update_id: UpdateId) -> None:
        positions = materialise(
            valid_positions(batch_df).select(*self.late.schema.names)
        )
        is_late = F.coalesce(F.col("epoch_s") < self._horizon(positions), F.lit(False))
        self.late.append(positions.filter(is_late), update_id)
        counts = positions.groupBy(
            "file_day", period_start("epoch_s", HOUR_S).alias("hour_start_s")
        ).agg(
            F.count_if(~is_late).alias("on_time"),
            F.count_if(is_late).alias("late"),
            F.max("epoch_s").alias("newest_s"),
        )
        self.counts.append(counts, update_id)

    def result(self) -> DataFrame:
        per_hour = self.counts.read().groupBy("hour_start_s")
        return per_hour.agg(
            F.sum("on_time").alias("on_time"), F.sum("late").alias("late")
        )

    def _horizon(self, positions: DataFrame) -> Column:
        """Return the watermark for each row's delivery. Collects one row per delivery day to the driver."""
        event_times = positions.select("file_day", "epoch_s").union(
            self.counts.read().select("file_day", "newest_s")
        )
        deliveries = sorted(event_times.groupBy("file_day").max("epoch_s").collect())
        running_max = accumulate((newest_s for _, newest_s in deliveries), max)
        entries = [
            (date_literal(day), F.lit(max_s))
            for (day, _), max_s in zip(deliveries[1:], running_max)
        ]
        prior_max_by_day = F.create_map(*chain(*entries)).cast("map<date, bigint>")
        return F.try_element_at(prior_max_by_day, F.col("file_day")) - self.allowance_s
