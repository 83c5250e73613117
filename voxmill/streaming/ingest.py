"""Streaming ingestion jobs for the download queue and the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmill import schemas
from voxmill.operators.catalog import parse_media_paths, recordings_from_files
from voxmill.operators.downloads import Site, get_pending_listings
from voxmill.plans.ingest import quarantine_malformed_names
from voxmill.sources.corpus import Corpus
from voxmill.sources.tables import AppendTable
from voxmill.streaming.job import StreamingJob, evaluated, deduplicate_stream


class DownloadQueueJob(StreamingJob):
    """Enqueues each video from the selected channels' incoming listings once, unless it is already downloaded.

    The state store tracks only videos from selected channels, and a micro-batch never scans the queue. A video
    listed before its channel was selected is still enqueued the next time it is listed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        channels: DataFrame,
        archive_lines: DataFrame,
        site: Site = Site(),
    ):
        super().__init__(spark, folder)
        self.channels = channels
        self.archive_lines = archive_lines
        self.site = site
        self.queue = AppendTable(spark, f"{folder}/queue", schemas.DOWNLOAD_QUEUE)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        listings_df = stream_df.select("channel_name", "video_id").dropna()
        return deduplicate_stream(
            listings_df.join(self.channels, "channel_name", "left_semi"),
            listings_df.columns,
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with evaluated(batch):
            self.queue.append(
                get_pending_listings(
                    batch, self.channels, self.archive_lines, self.site
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.queue.read()


class CatalogUpdateJob(StreamingJob):
    """Registers incoming files in the corpus catalog.

    The state holds the maximum path seen for each video, so the selected file does not depend on arrival order.
    Each micro-batch writes only its own recordings, which are compacted into the catalog every ``compact_every``
    batches.
    """

    def __init__(self, corpus: Corpus, site: Site = Site(), compact_every: int = 256):
        super().__init__(corpus.spark, f"{corpus.root}/streams/catalog")
        self.corpus = corpus
        self.site = site
        self.compact_every = compact_every

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        malformed_path = F.when(F.col("malformed"), F.col("path")).alias(
            "malformed_path"
        )
        parsed_df = parse_media_paths(stream_df, self.site)
        return (
            parsed_df.groupBy("source_id", malformed_path)
            .agg(F.max("path").alias("path"))
            .select("path")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with evaluated(batch):
            quarantine_malformed_names(
                self.corpus, batch, self.site, f"catalog-stream-{batch_id}"
            )
            self.corpus.catalog.add_arrivals(
                recordings_from_files(batch, self.site), self.compact_every
            )

    def result(self) -> DataFrame:
        return self.corpus.catalog.read()
