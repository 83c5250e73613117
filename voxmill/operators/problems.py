"""Row-level error handling, so that operators can report invalid input without failing the job.

An invalid file, segment or line is passed downstream as a row with a short ``problem`` code and a ``detail``.
Both are null in valid rows. Jobs write the error rows to quarantine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR_FIELDS = "problem string, detail string"


def filter_errors(df: DataFrame) -> DataFrame:
    return df.filter(F.isnotnull("problem"))


def drop_errors(df: DataFrame) -> DataFrame:
    return df.filter(F.isnull("problem")).drop("problem", "detail")
