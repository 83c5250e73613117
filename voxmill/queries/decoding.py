"""Queries that decode stored emissions and convert stored hypotheses to transcripts, words and clips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmill.models.ngrams import NgramModel
from voxmill.operators import alignment, decoding
from voxmill.operators.decoding import (
    SEGMENT_KEY,
    BeamSearchConfig,
    decode_distinct_segments,
    deduplicate_segments,
)
from voxmill.operators.rescoring import rescore_beams
from voxmill.queries.common import load_stored_vocabulary
from voxmill.sources.inputs import read_table


def _read_best_hypotheses(spark: SparkSession, sf_dir: str) -> DataFrame:
    return deduplicate_segments(
        alignment.select_best_hypotheses(read_table(spark, sf_dir, "decoder_beams"))
    )


def greedy_transcripts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transcribe each segment with greedy decoding, taking the highest-scoring token at each step."""
    return decoding.decode_greedy(
        read_table(spark, sf_dir, "emissions"), load_stored_vocabulary(spark, sf_dir)
    )


def beam_transcripts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten beam search hypotheses per segment, without a language model."""
    vocabulary = load_stored_vocabulary(spark, sf_dir)
    decoded = decode_distinct_segments(
        read_table(spark, sf_dir, "emissions"), vocabulary, timed=False
    )
    return alignment.explode_beam_transcripts(decoded, vocabulary).select(
        *SEGMENT_KEY, "transcript", "score", "beam_rank"
    )


def lm_transcripts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the best hypothesis per segment from beam search with the n-gram language model."""
    vocabulary = load_stored_vocabulary(spark, sf_dir)
    search_config = BeamSearchConfig(
        language_model=NgramModel.from_table(read_table(spark, sf_dir, "lm_ngrams"))
    )
    decoded = decode_distinct_segments(
        read_table(spark, sf_dir, "emissions"), vocabulary, search_config, timed=False
    )
    best_hypotheses = alignment.explode_beam_transcripts(decoded, vocabulary).filter(
        F.col("beam_rank") == 0
    )
    return best_hypotheses.select(*SEGMENT_KEY, "transcript", "score")


def emissions_to_clips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build timestamped clips with confidence scores from stored emissions, without rerunning the model."""
    vocabulary = load_stored_vocabulary(spark, sf_dir)
    decoded = decode_distinct_segments(
        read_table(spark, sf_dir, "emissions"), vocabulary
    )
    return alignment.pack_clips(alignment.select_best_hypotheses(decoded), vocabulary)


def beam_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each segment's stored hypotheses to text."""
    with_transcripts = alignment.with_beam_transcripts(
        read_table(spark, sf_dir, "decoder_beams"),
        load_stored_vocabulary(spark, sf_dir),
    )
    return alignment.explode_beams(deduplicate_segments(with_transcripts))


def beam_confidence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each segment's decoder confidence: the best hypothesis's score normalized over all hypotheses."""
    return deduplicate_segments(
        alignment.segment_confidence(read_table(spark, sf_dir, "decoder_beams"))
    )


def align_characters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return character-level timestamps for each segment's best hypothesis."""
    return alignment.align_characters(
        _read_best_hypotheses(spark, sf_dir), load_stored_vocabulary(spark, sf_dir)
    )


def align_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the start and end time of each word in each segment's best hypothesis."""
    return alignment.align_words(
        _read_best_hypotheses(spark, sf_dir), load_stored_vocabulary(spark, sf_dir)
    )


def pack_clips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack each segment's words into clips of at most 15 words, with every word starting within 15 s of clip start."""
    return alignment.pack_clips(
        _read_best_hypotheses(spark, sf_dir), load_stored_vocabulary(spark, sf_dir)
    )


def rescore_beams_with_lm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rescore the stored hypotheses with the n-gram language model and return the best one per segment."""
    decoded = read_table(spark, sf_dir, "decoder_beams")
    ngrams = read_table(spark, sf_dir, "lm_ngrams")
    return rescore_beams(decoded, load_stored_vocabulary(spark, sf_dir), ngrams)
