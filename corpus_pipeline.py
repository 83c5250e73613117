"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. Null and duplicate ids, extra columns and empty tables are handled as documented by the
operators in ``voxmill.llm``. Very long texts are not truncated, and their cost is linear in their length.
"""

from pyspark.sql import DataFrame, SparkSession

from voxmill.llm.exact_dedup import drop_exact_duplicates
from voxmill.llm.language_id import LanguageIdentifier
from voxmill.llm.lattice import PieceVocabulary
from voxmill.llm.packing import pack_pieces, tokenize_pieces
from voxmill.llm.queries import read_table
from voxmill.llm.secret_scan import redact_secrets
from voxmill.llm.simhash import SimHash
from voxmill.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on the ``lang`` labels, then drop texts that are null, contain no letters or match no known language."""
    return LanguageIdentifier.train(docs, PieceVocabulary.load()).keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster linked by a SimHash Hamming distance of at most two."""
    return SimHash(shingle_words=3, max_distance=2).drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker, except for widely copied example values. No rows are dropped."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a sequence of at most 2,048 tokens."""
    return pack_pieces(tokenize_pieces(docs))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean, deduplicate and pack the ``documents`` table in ``sf_dir``, materializing each stage as Parquet."""
    docs = read_table(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
