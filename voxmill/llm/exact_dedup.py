"""Exact deduplication in two passes, with built-in functions only.

The first pass builds a Bloom filter of the text hashes that may be repeated. The second shuffles only the rows
that the filter suspects and groups them by SHA-256; all other rows pass straight through.

Texts are equal if they are identical, a null text being the empty one. Of equal texts the row with the largest
``doc_id`` stays. A null id loses to any other, and of rows that tie exactly one stays.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmill.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from voxmill.llm.documents import wrap_in_struct, document_id, document_text
from voxmill.llm.salting import salted_join
from voxmill.scratch import materialize


def mark_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """For each row: ``doc_id, keep_id, group_size, kept, text_sha256``. The texts are read once."""
    digest = F.unhex(F.sha2(document_text(), 256)).alias("digest")
    hashed = materialize(
        docs.select(
            document_id(), digest, F.monotonically_increasing_id().alias("row")
        ),
        "digests",
    )
    suspects, singles = BloomFilter.of(hashed, "digest", 2, max_filter_bytes).split(
        hashed
    )

    identity = F.struct("doc_id", "row")
    groups = suspects.groupBy("digest").agg(
        F.max(identity).alias("keeper"), F.count("*").alias("group_size")
    )
    groups = materialize(groups, "copies").withColumn("n_rows", F.col("group_size"))
    grouped = salted_join(suspects, groups, "digest", "n_rows")
    alone = singles.withColumns(
        {"keeper": identity, "group_size": F.lit(1).cast("long")}
    )
    return grouped.unionByName(alone).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("keeper.row") == F.col("row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """The rows that stay, with all their columns. Each task shuffles at most one copy of a suspected text."""
    text_hash = F.xxhash64(document_text()).alias("text_hash")
    repeated = BloomFilter.of(
        materialize(docs.select(text_hash), "hashes"), "text_hash", 2, max_filter_bytes
    )
    suspects, singles = repeated.split(
        wrap_in_struct(docs, document_id(), document_text(), text_hash)
    )

    # The hash of the whole row makes the choice among equal ids the same in every run.
    precedence = F.struct("doc_id", F.xxhash64(F.col("row").cast("string")))
    keepers = suspects.groupBy(F.sha2("text", 256)).agg(
        F.max_by("row", precedence).alias("row")
    )
    return singles.select("row.*").union(keepers.select("row.*"))
