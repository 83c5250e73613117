"""Helpers for small document tables. All texts, names, numbers and credentials in these tests are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row key block bitmap count score kept keep_id fingerprint component_id spans secrets verdict held_out hidden "
    "stays text_hash length piece offset ids seed toxic owner language shard id content"
).split()

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n"),
    (903, "one"),
    (904, "Twice the very same row"),
    (904, "Twice the very same row"),
    (905, "One id, first text"),
    (905, "Another text under that id"),
    (None, "A text without an id"),
    (None, None),
    (-7, "Ünïcode 😀 漢字 é a b \x00 ▁mark\x1cend"),
    (2**62, "12 345 ..."),
]

_SYLLABLES = {
    "en": "th er an ing ou st ly wh ed tion".split(),
    "de": "sch ein ung keit pf tz ä ö ber lich".split(),
    "fr": "eau oi é è que ment aux ier ç elle".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def create_documents_df(spark, rows, clashing: bool = False):
    """Create a three-partition DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    padded = [(*row, None, None)[:4] for row in rows]
    records = [
        dict(
            zip(DOCUMENT_SCHEMA.names, (*row, None if row[1] is None else len(row[1])))
        )
        for row in padded
    ]
    table = pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def to_multiset(rows) -> Counter:
    """Return the rows of a DataFrame or list as a multiset, for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def read_parquet_rows(folder, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
