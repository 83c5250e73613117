"""Train or load a corpus's language detector, and backfill language tags on stored clips."""

import logging

from pyspark.sql import DataFrame

from voxmill.operators.clips import QualityBar
from voxmill.operators.language import (
    LanguageDetector,
    count_features,
    needs_language_tag,
    build_language_examples,
    tag_missing_languages,
)
from voxmill.plans.publishing import republish
from voxmill.sources.corpus import Corpus
from voxmill.sources.tables import SnapshotTable

logger = logging.getLogger(__name__)


def train_language_detector(
    tagged_clips: DataFrame, model_table: SnapshotTable
) -> LanguageDetector:
    """Train a detector on reliably tagged clips, save it to ``model_table`` and return the reloaded detector."""
    model_table.replace(count_features(build_language_examples(tagged_clips)))
    return LanguageDetector.from_counts(model_table.read())


def load_or_train_language_detector(corpus: Corpus) -> LanguageDetector:
    """Load the saved detector, or train one on the stored clips and save it so that later runs tag consistently."""
    model_table = corpus.language_model
    if (
        model_table.version()
        and (detector := LanguageDetector.from_counts(model_table.read())).languages
    ):
        return detector
    detector = train_language_detector(corpus.clips.read(), model_table)
    if not detector.languages:
        logger.warning(
            "%s has no tagged text; run learn-languages and then retag to get good clips",
            corpus.root,
        )
    return detector


def retag_corpus(
    corpus: Corpus, model_name: str, criteria: QualityBar = QualityBar()
) -> DataFrame:
    """Backfill missing or undetermined language tags on the stored clips of all models, then republish.

    No audio is read, and only the data files containing affected clips are rewritten. The table update is atomic.
    Streaming readers of the table do not receive updated clips again, so they keep counting them under the original
    language. Returns the model's hours report.
    """
    corpus.clips.settle()
    detector = load_or_train_language_detector(corpus)
    untagged_clips = corpus.clips.read_by_file().filter(
        needs_language_tag(undetermined=True)
    )
    corpus.clips.revise(
        untagged_clips,
        lambda clips: tag_missing_languages(clips, detector, undetermined=True),
    )
    return republish(corpus, model_name, criteria)
