"""Reader for back-off n-gram models in the ARPA text format, as written by common language model toolkits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmill.storage import escape_glob


def read_arpa(spark: SparkSession, location: str) -> DataFrame:
    """Read an ARPA model as an n-gram table.

    Each entry holds a log probability, an n-gram and an optional back-off weight, separated by tabs. Entries are
    self-contained, so section headers can be ignored and a large file can be read in parallel.
    """
    fields = F.split("value", "\t")
    ngram = F.get(fields, 1)
    return (
        spark.read.text(escape_glob(location))
        .filter(F.col("value").contains("\t"))
        .select(
            ngram.alias("ngram"),
            F.size(F.split(ngram, " ")).alias("n_words"),
            F.get(fields, 0).cast("double").alias("log10_prob"),
            F.get(fields, 2).cast("double").alias("log10_backoff"),
        )
    )
