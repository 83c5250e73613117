"""Plan video downloads from the channel list, the channel listings and the download archives."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxmill.functions.text import trim_whitespace


@dataclass(frozen=True)
class Site:
    """URL and file naming conventions of the site that recordings are downloaded from."""

    source_type: str = "video"
    video_url_prefix: str = "https://video.example/"
    channel_url_prefix: str = "https://video.example/@"
    extension: str = ".wav"

    def video_url(self, video_id: Column | str) -> Column:
        return F.concat(F.lit(self.video_url_prefix), video_id)


def channel_folder(channel_name: Column | str) -> Column:
    """The download folder of a channel: ``news/streams`` goes to ``news_streams``."""
    return F.replace(channel_name, F.lit("/"), F.lit("_"))


def parse_channel_lines(lines: DataFrame) -> DataFrame:
    """Parse a ``channel_name`` from each line, skipping blank lines and ``#`` comments."""
    name = F.col("channel_name")
    return lines.withColumn("channel_name", trim_whitespace("line")).filter(
        (name != "") & ~name.startswith("#")
    )


def parse_channel_list(lines: DataFrame, site: Site = Site()) -> DataFrame:
    """Parse (line_no, line) rows into one row per channel, with its folder, URL and first line number."""
    return (
        parse_channel_lines(lines)
        .groupBy("channel_name")
        .agg(F.min("line_no").alias("first_line"))
        .select(
            "channel_name",
            channel_folder("channel_name").alias("folder"),
            F.concat(F.lit(site.channel_url_prefix), "channel_name").alias("url"),
            "first_line",
        )
    )


def parse_download_archive(archive_lines: DataFrame, site: Site = Site()) -> DataFrame:
    """Parse archive lines of the form ``<source type> <id>`` into (folder, video_id) rows."""
    prefix = f"{site.source_type} "
    entry = trim_whitespace("line")
    video_id = F.substr(entry, F.lit(len(prefix) + 1))
    return archive_lines.filter(entry.startswith(prefix)).select(
        "folder", video_id.alias("video_id")
    )


def get_pending_listings(
    listings: DataFrame,
    channels: DataFrame,
    archive_lines: DataFrame,
    site: Site = Site(),
) -> DataFrame:
    """Return the given channels' listings that are not in their own folder's archive, adding ``folder`` and ``url``."""
    return (
        listings.filter(F.col("video_id").isNotNull())
        .join(channels.select("channel_name"), "channel_name", "left_semi")
        .withColumn("folder", channel_folder("channel_name"))
        .join(
            parse_download_archive(archive_lines, site).distinct(),
            ["folder", "video_id"],
            "left_anti",
        )
        .select(*listings.columns, "folder", site.video_url("video_id").alias("url"))
    )


def plan_downloads(
    listings: DataFrame,
    channels: DataFrame,
    archive_lines: DataFrame,
    site: Site = Site(),
) -> DataFrame:
    """Return one row per channel and video pending download, with the video's latest non-null title."""
    timestamped_title = F.when(
        F.col("title").isNotNull(), F.struct("listed_at", "title")
    )
    videos = listings.groupBy("channel_name", "video_id").agg(
        F.max(timestamped_title)["title"].alias("title")
    )
    pending = get_pending_listings(videos, channels, archive_lines, site)
    return pending.select("channel_name", "video_id", "folder", "url", "title")
