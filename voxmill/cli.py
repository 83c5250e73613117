"""Build speech datasets from recordings, and work with their manifests."""

import json
import logging
import posixpath
from argparse import ArgumentParser, Namespace
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmill import schemas
from voxmill.functions.tokens import ClipLimits
from voxmill.models.acoustic import ToneModel
from voxmill.models.codecs import ANY_WAV_CODEC, Mp3Codec
from voxmill.models.ngrams import NgramModel
from voxmill.models.packages import ModelPackage, ModelRegistry
from voxmill.models.voice import (
    AdaptiveDetector,
    LoudnessDetector,
    VoiceDetector,
    WebRtcDetector,
)
from voxmill.operators import reports
from voxmill.operators.alignment import explode_clips, explode_clip_words
from voxmill.operators.audit import audit_store
from voxmill.operators.catalog import filter_downloads
from voxmill.operators.clips import QualityBar, filter_by_model
from voxmill.operators.downloads import Site
from voxmill.operators.placement import FILE_SEGMENT_KEY
from voxmill.operators.recognition import Recognizer
from voxmill.plans import importing, publishing
from voxmill.plans.audio_exports import export_speech, split_files
from voxmill.plans.build import build_corpus
from voxmill.plans.ingest import read_channels
from voxmill.plans.languages import retag_corpus, train_language_detector
from voxmill.plans.repair import repair_store
from voxmill.plans.restoration import restore_clip_files
from voxmill.plans.transcription import recognize_files
from voxmill.plans.withdrawal import withdraw_unlisted
from voxmill.session import create_session
from voxmill.sources.arpa import read_arpa
from voxmill.sources.audio_files import ClipFolder
from voxmill.sources.corpus import Corpus
from voxmill.sources.inputs import read_table, stream_files
from voxmill.sources.manifests import read_manifests, write_manifest
from voxmill.sources.media_tree import list_files, read_archives
from voxmill.sources.quarantine import Quarantine
from voxmill.sources.sqlite import read_sqlite_table
from voxmill.storage import Storage
from voxmill.streaming.dataset import GoodClipsJob, LanguageHoursJob
from voxmill.streaming.ingest import CatalogUpdateJob, DownloadQueueJob
from voxmill.streaming.job import StreamingJob
from voxmill.streaming.recognition import (
    DecodedClipsJob,
    DecodingThroughputJob,
    MediaTranscriptionJob,
)
from voxmill.streaming.segmentation import SpeechSegmentationJob

CODECS = {"wav": ANY_WAV_CODEC, "mp3": Mp3Codec()}
DETECTORS = {"loudness": LoudnessDetector(), "webrtc": WebRtcDetector()}
REPORTS = {
    "hours": reports.corpus_hours,
    "progress": reports.corpus_progress,
    "channels": reports.channel_hours,
    "funnel": reports.quality_funnel,
    "sweep": reports.confidence_sweep,
    "repeats": reports.repeated_audio,
    "audit": audit_store,
}
STREAM_INPUTS = {
    "download-queue": schemas.CHANNEL_VIDEOS,
    "catalog": schemas.MEDIA_FILES,
    "transcripts": schemas.MEDIA_FILES,
    "segments": schemas.VOICE_FRAMES,
    "clips": schemas.DECODER_BEAMS,
    "throughput": schemas.DECODER_BEAMS,
    "hours": schemas.CLIPS,
    "good-clips": schemas.CLIPS,
}
_MAX_DISPLAY_ROWS = 200


def _show_or_save(rows: DataFrame, output: str | None = None) -> None:
    """Save all rows as a tab-separated table, or without a place for it print the first ones."""
    if output:
        write_manifest(rows, output)
    else:
        rows.orderBy(*rows.columns[:2]).show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_site(options: Namespace) -> Site:
    return Site(
        options.source_type,
        options.video_url,
        options.channel_url,
        CODECS[options.format].extension,
    )


def _build_quality_threshold(options: Namespace) -> QualityBar:
    return QualityBar(options.language, options.confidence)


def _build_clip_limits(options: Namespace) -> ClipLimits:
    return ClipLimits(options.max_words, options.max_seconds)


def _load_detector(spark: SparkSession, options: Namespace) -> VoiceDetector:
    return DETECTORS.get(options.detector) or AdaptiveDetector.load(
        spark, options.detector
    )


def _load_model_package(spark: SparkSession, options: Namespace) -> ModelPackage:
    if options.registry:
        return ModelRegistry(spark, options.registry).load(
            options.model, options.model_version
        )
    if not options.tone_tokens:
        raise SystemExit(
            "this needs an acoustic model: give --registry or --tone-tokens"
        )
    tokens = spark.read.schema(schemas.MODEL_TOKENS).parquet(options.tone_tokens)
    return ModelPackage(ToneModel.from_table(options.model, tokens))


def _build_recognizer(spark: SparkSession, options: Namespace) -> Recognizer:
    model, ngrams, weights = _load_model_package(spark, options)
    ngrams = (
        NgramModel.from_table(read_arpa(spark, options.arpa))
        if options.arpa
        else ngrams
    )
    chosen = {
        name: value
        for name in ("alpha", "beta")
        if (value := getattr(options, name)) is not None
    }
    settings = {
        "detector": _load_detector(spark, options),
        "limits": _build_clip_limits(options),
        "codec": CODECS[options.format],
    }
    package = ModelPackage(model, ngrams, replace(weights, **chosen))
    sizes = {
        "batch_steps": options.batch_steps,
        "in_place_seconds": options.in_place_seconds,
    }
    return Recognizer.of(package, options.use_ngrams, **sizes, **settings)


def _list_media_files(spark: SparkSession, options: Namespace) -> DataFrame:
    return filter_downloads(
        list_files(spark, options.media),
        Site(extension=CODECS[options.format].extension),
    )


def _parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def build(spark: SparkSession, options: Namespace) -> None:
    """Catalog new downloads, transcribe what the model has not done, and publish its manifests."""
    result = build_corpus(
        Corpus(spark, options.corpus),
        _build_recognizer(spark, options),
        listings=(
            spark.read.schema(schemas.CHANNEL_VIDEOS).parquet(options.listings)
            if options.listings
            else None
        ),
        site=_build_site(options),
        bar=_build_quality_threshold(options),
        clip_codec=CODECS[options.clip_format],
        bytes_per_commit=options.commit_bytes,
        media=(
            spark.read.schema(schemas.MEDIA_FILES).parquet(options.media_table)
            if options.media_table
            else None
        ),
    )
    _show_or_save(result.recordings.groupBy("status").count())
    _show_or_save(result.hours)


def import_tables(spark: SparkSession, options: Namespace) -> None:
    """Start a corpus from the tables audio_files and clips of an earlier tool."""
    corpus = Corpus(spark, options.corpus).create()
    if options.in_place:
        corpus.adopt_tables(options.source)
    else:
        read = read_sqlite_table if options.sqlite else read_table
        corpus.import_tables(
            *(read(spark, options.source, name) for name in ("audio_files", "clips"))
        )


def import_manifests(spark: SparkSession, options: Namespace) -> None:
    """Store the records of manifests as a model's clips, cataloguing the recordings that are new."""
    corpus = Corpus(spark, options.corpus).create()
    print(
        "New clips:",
        importing.import_manifests(
            corpus, options.manifests, options.model, options.by_line
        ).count(),
    )


def learn_languages(spark: SparkSession, options: Namespace) -> None:
    """Train the corpus's language detector on a Parquet table of (transcript, language)."""
    examples = spark.read.parquet(options.examples).withColumn(
        "language_isreliable", F.lit(True)
    )
    detector = train_language_detector(
        examples, Corpus(spark, options.corpus).language_model
    )
    print("Languages:", " ".join(detector.languages))


def retag(spark: SparkSession, options: Namespace) -> None:
    """Tag the stored clips whose language is missing or undetermined, and publish again."""
    _show_or_save(
        retag_corpus(
            Corpus(spark, options.corpus),
            options.model,
            _build_quality_threshold(options),
        )
    )


def repair(spark: SparkSession, options: Namespace) -> None:
    """Merge videos that are catalogued twice, quarantine faulty and repeated clips, and publish again."""
    _show_or_save(
        repair_store(
            Corpus(spark, options.corpus),
            options.model,
            _build_quality_threshold(options),
        )
    )


def withdraw(spark: SparkSession, options: Namespace) -> None:
    """Take the channels that are no longer listed out of the corpus. Their files move to <corpus>/_set_aside."""
    withdrawn = withdraw_unlisted(
        Corpus(spark, options.corpus),
        options.model,
        options.channels,
        bar=_build_quality_threshold(options),
    )
    _show_or_save(withdrawn, options.output)


def restore_clips(spark: SparkSession, options: Namespace) -> None:
    """Verify the clip files, set stray and damaged ones aside, and cut missing audio again from the downloads."""
    codecs = {
        "codec": CODECS[options.format],
        "clip_codec": CODECS[options.clip_format],
    }
    files = restore_clip_files(Corpus(spark, options.corpus), **codecs)
    _show_or_save(files.groupBy("status").count())
    _show_or_save(files.filter(F.col("status") != "sound"), options.output)


def publish(spark: SparkSession, options: Namespace) -> None:
    """Replace a model's three manifests and its hours report."""
    _show_or_save(
        publishing.publish(
            Corpus(spark, options.corpus),
            options.model,
            _build_quality_threshold(options),
        )
    )


def report(spark: SparkSession, options: Namespace) -> None:
    """Show the start of a report on a model's clips, or save all of it."""
    corpus = Corpus(spark, options.corpus)
    rows = REPORTS[options.report](
        filter_by_model(corpus.clips.read(), options.model), corpus.catalog.read()
    )
    _show_or_save(rows, options.output)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run SQL over audio_files and clips, and save the answer as a manifest."""
    publishing.export_query(
        Corpus(spark, options.corpus),
        options.sql,
        dict(options.parameter),
        options.output,
    )


def transcribe(spark: SparkSession, options: Namespace) -> None:
    """List the timed clips of the audio files in any folder, and the times of their words, without a corpus."""
    quarantine = Quarantine(spark, f"{options.output}/quarantine")
    segments = recognize_files(
        _list_media_files(spark, options), _build_recognizer(spark, options), quarantine
    )
    write_manifest(
        explode_clips(segments, FILE_SEGMENT_KEY), f"{options.output}/transcripts.tsv"
    )
    write_manifest(
        explode_clip_words(segments, FILE_SEGMENT_KEY), f"{options.output}/words.tsv"
    )


def split(spark: SparkSession, options: Namespace) -> None:
    """Cut the speech of the audio files in any folder into clips without transcripts, for pre-training."""
    media = _list_media_files(spark, options)
    quarantine = Quarantine(spark, f"{options.output}/quarantine")
    settings = {
        "detector": _load_detector(spark, options),
        "codec": CODECS[options.format],
        "convert": True,
    }
    if options.intervals_only:
        write_manifest(
            split_files(media, quarantine, **settings),
            f"{options.output}/intervals.tsv",
        )
    else:
        folder = ClipFolder(
            Storage(spark).qualify(f"{options.output}/clips"),
            CODECS[options.clip_format],
        )
        export_speech(
            media, folder, f"{options.output}/clips.tsv", quarantine, **settings
        )


def summarize(spark: SparkSession, options: Namespace) -> None:
    """Report the clips and duration of manifests, in total and per language."""
    if options.quarantine:
        quarantine = Quarantine(spark, options.quarantine)
        rows = publishing.summarize_manifests(
            spark, options.manifests, quarantine, options.languages, options.by_line
        )
    elif options.by_line:
        raise SystemExit("--by-line needs a --quarantine for the invalid lines")
    else:
        rows = reports.summarize_durations(
            read_manifests(spark, options.manifests),
            options.languages,
            by=["file_path"],
        )
    _show_or_save(rows, options.output)


def deduplicate(spark: SparkSession, options: Namespace) -> None:
    """Write, beside each manifest, one with only the first record of each clip id."""
    quarantine = Quarantine(spark, options.quarantine)
    staging = posixpath.dirname(options.quarantine)
    written = publishing.deduplicate_manifests(
        spark, options.manifests, quarantine, staging, options.by_line
    )
    _show_or_save(written, options.output)


def _build_streaming_job(corpus: Corpus, options: Namespace) -> StreamingJob:
    spark = corpus.spark
    folder = f"{corpus.root}/streams/{options.job}"
    match options.job:
        case "download-queue":
            channels = read_channels(spark, corpus.channel_list)
            archive_lines = read_archives(corpus.list_downloads())
            return DownloadQueueJob(
                spark, folder, channels, archive_lines, _build_site(options)
            )
        case "catalog":
            return CatalogUpdateJob(corpus, _build_site(options))
        case "transcripts":
            return MediaTranscriptionJob(
                spark, folder, _build_recognizer(spark, options)
            )
        case "segments":
            return SpeechSegmentationJob(spark, folder)
        case "clips":
            return DecodedClipsJob(
                spark,
                folder,
                _load_model_package(spark, options).model.vocabulary,
                _build_clip_limits(options),
            )
        case "throughput":
            return DecodingThroughputJob(spark, folder)
        case "hours":
            return LanguageHoursJob(spark, folder, corpus.catalog.read)
        case _:
            return GoodClipsJob(
                spark,
                folder,
                corpus.catalog.read,
                options.model,
                _build_quality_threshold(options),
            )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder. Its tables go to <corpus>/streams."""
    job = _build_streaming_job(Corpus(spark, options.corpus).create(), options)
    arriving = stream_files(spark, options.inbox, STREAM_INPUTS[options.job])
    if options.interval:
        job.start(arriving, options.interval).awaitTermination()
    else:
        _show_or_save(job.catch_up(arriving))


def _build_parent_parsers() -> dict[str, ArgumentParser]:
    groups = defaultdict(lambda: ArgumentParser(add_help=False))
    groups["corpus"].add_argument("corpus", help="the corpus folder")
    groups["folders"].add_argument(
        "media", help="a folder with audio files at any depth"
    )
    groups["folders"].add_argument("output", help="the folder for the results")
    groups["model"].add_argument(
        "--model", required=True, help="the model's name, such as lab/asr-base"
    )
    groups["saving"].add_argument(
        "--output", help="save the whole answer here instead of printing its start"
    )

    add = groups["manifests"].add_argument
    add("manifests", nargs="+", help="files, folders of part files, or patterns")
    add(
        "--by-line",
        action="store_true",
        help="no record spans lines, so two stray quotes cannot join any",
    )

    add = groups["audio"].add_argument
    add("--format", choices=CODECS, default="wav", help="the format of the recordings")
    add(
        "--clip-format",
        choices=CODECS,
        default="wav",
        help="the format of the clips that are written",
    )
    add(
        "--detector",
        default="loudness",
        help="loudness, webrtc, or the file of a saved adaptive voice detector",
    )

    weights = groups["speech"].add_mutually_exclusive_group()
    weights.add_argument(
        "--registry", help="a shared folder of models, as <name>/<version>"
    )
    weights.add_argument(
        "--tone-tokens",
        help="a Parquet table of tokens and pitches, to use the tone model",
    )
    add = groups["speech"].add_argument
    add("--model-version", default="main")
    add(
        "--arpa",
        help="an n-gram model in ARPA format to guide the decoder, instead of the model's own",
    )
    add(
        "--no-ngrams",
        dest="use_ngrams",
        action="store_false",
        help="decode without any n-gram model",
    )
    add(
        "--alpha",
        type=float,
        help="the weight of the n-gram model, instead of the model's own",
    )
    add("--beta", type=float, help="the reward per word, instead of the model's own")
    add(
        "--batch-steps",
        type=int,
        default=Recognizer.batch_steps,
        help="the most time steps in a batch of the network",
    )
    add(
        "--in-place-seconds",
        type=float,
        help="the most speech that a task transcribes before it shares the rest",
    )
    add(
        "--max-words",
        type=int,
        default=ClipLimits.max_words,
        help="the most words in a clip",
    )
    add(
        "--max-seconds",
        type=float,
        default=ClipLimits.max_seconds,
        help="how late in a clip a word may start",
    )

    add = groups["site"].add_argument
    add(
        "--source-type",
        default=Site.source_type,
        help="the site's name in the catalog and the archives",
    )
    add(
        "--video-url",
        default=Site.video_url_prefix,
        help="what precedes a video's id in its address",
    )
    add(
        "--channel-url",
        default=Site.channel_url_prefix,
        help="what precedes a channel's name in its address",
    )

    add = groups["bar"].add_argument
    add(
        "--language", default=QualityBar.language, help="the language of the good clips"
    )
    add(
        "--confidence",
        type=float,
        default=QualityBar.confidence_above,
        help="good clips are surer than this",
    )
    return groups


def create_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="voxmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    shared = _build_parent_parsers()

    def command(run, *groups: str):
        name = run.__name__.replace("_", "-")
        parents = [shared[group] for group in groups]
        subparser = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        subparser.set_defaults(run=run)
        return subparser.add_argument

    add = command(build, "corpus", "model", "speech", "audio", "site", "bar")
    add(
        "--listings",
        help="a Parquet table of the channels' videos, to plan the next downloads from",
    )
    add(
        "--media-table",
        help="a Parquet table of file contents to take the recordings from, instead of the downloads",
    )
    add(
        "--commit-bytes",
        type=int,
        help="how much stored audio each commit takes; by default a gigabyte per core",
    )

    add = command(import_tables, "corpus")
    add("source", help="a folder with audio_files.parquet and clips.parquet")
    add("--sqlite", action="store_true", help="the source is a SQLite file instead")
    add(
        "--in-place",
        action="store_true",
        help="keep reading the Parquet tables where they are, without a copy",
    )

    add = command(learn_languages, "corpus")
    add("--examples", required=True)

    command(import_manifests, "corpus", "manifests", "model")
    command(retag, "corpus", "model", "bar")
    command(repair, "corpus", "model", "bar")
    command(restore_clips, "corpus", "audio", "saving")
    command(publish, "corpus", "model", "bar")

    add = command(withdraw, "corpus", "model", "bar", "saving")
    add(
        "--channels",
        help="the list of channels that may stay, instead of <corpus>/channels.txt",
    )

    add = command(report, "corpus", "model", "saving")
    add("report", choices=REPORTS)

    add = command(query, "corpus")
    add("sql")
    add(
        "--parameter",
        type=_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="binds :NAME",
    )
    add("--output", required=True)

    command(transcribe, "folders", "model", "speech", "audio")

    add = command(split, "folders", "audio")
    add(
        "--intervals-only",
        action="store_true",
        help="list where the speech is, and write no audio",
    )

    add = command(stream, "corpus", "model", "speech", "audio", "site", "bar")
    add("job", choices=STREAM_INPUTS)
    add("inbox", help="the folder in which the input arrives")
    add(
        "--interval",
        help='keep looking for input this often, such as "1 minute"; without it, catch up and stop',
    )

    add = command(summarize, "manifests", "saving")
    add("--languages", nargs="+", default=reports.REPORT_LANGUAGES)
    add("--quarantine", help="set invalid lines aside here, instead of failing on them")

    add = command(deduplicate, "manifests", "saving")
    add("--quarantine", required=True, help="where invalid lines go")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = create_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.run(create_session(), options)
