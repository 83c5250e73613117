"""Column expressions shared by the document and embedding operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return the ``text`` column, with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_key() -> Column:
    """Return a key that distinguishes rows with null or duplicate IDs. Only rows with the same ID and text share a key."""
    id_part = F.zeroifnull(document_id()).alias("id")
    return F.struct(
        id_part, F.xxhash64(document_id(), document_text()).alias("content")
    ).alias("key")


def wrap_in_struct(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``columns`` alongside it, avoiding name collisions."""
    return docs.select(F.struct("*").alias("row"), *columns)


def is_in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ID string, modulo ``n_folds``, equals ``fold``. A null ID is in no fold."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def is_sampled(fraction: Column | float) -> Column:
    """Return a predicate that deterministically samples approximately ``fraction`` of the documents."""
    return F.pmod(
        F.xxhash64(document_id(), document_text()), F.lit(1 << 48)
    ) < fraction * (1 << 48)


def is_complete(vector: Column | str) -> Column:
    """Check whether a vector is non-null and all its elements are finite numbers."""
    return F.forall(
        vector, lambda x: F.abs(x.cast("double")) < float("inf")
    ).eqNullSafe(True)
