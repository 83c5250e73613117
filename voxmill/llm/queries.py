"""Predefined queries over a folder with the ``documents``, ``labels``, ``embeddings`` and ``benchmark`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmill.llm import pii_patterns, secret_scan
from voxmill.llm.decontamination import BenchmarkIndex
from voxmill.llm.documents import is_in_fold
from voxmill.llm.exact_dedup import mark_exact_duplicates
from voxmill.llm.language_id import LanguageIdentifier
from voxmill.llm.lattice import PieceVocabulary
from voxmill.llm.lm_scoring import TrigramModel
from voxmill.llm.packing import pack_pieces, tokenize_pieces
from voxmill.llm.piece_sampling import sample_segmentations
from voxmill.llm.pii import PiiTagger, label_by_patterns
from voxmill.llm.simhash import SimHash
from voxmill.llm.spans import count_spans_of_kind, format_spans
from voxmill.llm.top_k import TopKSearch, quantize
from voxmill.llm.toxicity import ToxicityLexicon
from voxmill.llm.vectors import with_quantized
from voxmill.llm.whitening import Whitening
from voxmill.scratch import materialize
from voxmill.storage import escape_glob

TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{escape_glob(folder)}/{name}.parquet")


def _span_report_columns(
    base_spans: Column, added_spans: Column, kinds: list[str], added_kinds: list[str]
) -> list[Column]:
    """Return per-kind counts and a checksum of the regex-matched spans, followed by all spans formatted as text."""

    def select_span_fields(span: Column) -> Column:
        return F.struct(*(span[name].alias(name) for name in ("kind", "start", "end")))

    return [
        *(count_spans_of_kind(base_spans, kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(base_spans, kinds), 256).alias("base_sha256"),
        format_spans(
            F.concat(
                F.transform(base_spans, select_span_fields),
                F.transform(added_spans, select_span_fields),
            ),
            kinds + added_kinds,
        ).alias("spans"),
    ]


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each piece's position and a checksum of its token IDs."""
    pieces_df = tokenize_pieces(read_table(spark, sf_dir))
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def secrets_by_ownership(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan each document for secrets. Spans of kind ``live`` mark generated values that occur in only one source."""

    def get_value_spans(verdict: str) -> Column:
        return secret_scan.secret_value_spans(
            F.filter("secrets", lambda secret: secret.verdict == verdict), verdict
        )

    def count_values(verdict: str) -> Column:
        return (
            F.size(F.array_distinct(get_value_spans(verdict)["start"]))
            .cast("long")
            .alias(f"n_{verdict}")
        )

    base_spans = F.filter(
        "secrets", lambda secret: secret.kind.isin(secret_scan.FORMAT_KINDS)
    )
    report_cols = _span_report_columns(
        base_spans,
        get_value_spans(secret_scan.LIVE),
        secret_scan.FORMAT_KINDS,
        [secret_scan.LIVE],
    )
    secrets_df = secret_scan.scan_secrets(read_table(spark, sf_dir))
    return secrets_df.select(
        "doc_id",
        *report_cols,
        count_values(secret_scan.LIVE),
        count_values(secret_scan.EXAMPLE),
    )


def sampled_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece encodings per document, with their scores and a round-trip check."""
    return sample_segmentations(read_table(spark, sf_dir), PieceVocabulary.load(), k=3)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on the labels of 75% of the documents."""
    docs_df = read_table(spark, sf_dir)
    is_held_out = is_in_fold(4, 2)
    lexicon = ToxicityLexicon().trained(
        docs_df, read_table(spark, sf_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return lexicon.score(docs_df).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "n_matches"
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its connected component at Hamming distance <= 2."""
    return SimHash(shingle_words=3, max_distance=2).components(
        read_table(spark, sf_dir)
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours by quantized inner product for each embedding whose ID is divisible by 50."""
    vectors_df = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return TopKSearch(k=5).search(
        vectors_df.filter(F.col("vec_id") % 50 == 0), vectors_df
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under unigram and trigram models trained on 90% of the documents."""
    docs_df = read_table(spark, sf_dir)
    is_held_out = is_in_fold(10, 0)
    model = TrigramModel.train(docs_df.filter(~is_held_out))
    n_train_tokens = F.lit(model.words.n_tokens).cast("long").alias("train_tokens")
    count_cols = "n_tokens", "n_known", n_train_tokens
    return model.score(docs_df).select(
        "doc_id", is_held_out.alias("held_out"), *count_cols, "base_score", "score"
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, return the size of its exact-duplicate group and which document deduplication keeps."""
    return mark_exact_duplicates(read_table(spark, sf_dir))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect PII in each document: regex matches, plus additional spans from a network trained on those matches."""
    docs_df = read_table(spark, sf_dir)
    pii_df = PiiTagger.train(label_by_patterns(docs_df)).find(docs_df)
    base_spans = F.filter("spans", lambda span: span.by_pattern)
    added_spans = F.filter("spans", lambda span: ~span.by_pattern)
    n_added = F.size(added_spans).cast("long").alias("n_added")
    return pii_df.select(
        "doc_id",
        *_span_report_columns(base_spans, added_spans, pii_patterns.PII_KINDS, []),
        n_added,
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with an identifier trained on 80% of the documents."""
    docs_df = read_table(spark, sf_dir)
    is_held_out = is_in_fold(5, 0)
    identifier = LanguageIdentifier.train(
        docs_df.filter(~is_held_out), PieceVocabulary.load()
    )
    return identifier.identify(docs_df).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whiten each quantized embedding to unit variance along the top four principal components of the distinct ones."""
    quantized_df = with_quantized(
        read_table(spark, sf_dir, "embeddings"), "embedding", "vector", steps=256
    )
    vectors_df = materialize(quantized_df.select("vec_id", "vector"), "vectors").dropna(
        subset="vector"
    )
    distinct_df = materialize(
        vectors_df.select("vector").distinct(), "distinct-vectors"
    )
    whitening = Whitening.fit(distinct_df, n_components=4)
    whitened_df = whitening.transform(vectors_df).withColumn(
        "deviation", whitening.centre.exact_deviation("vector")
    )
    # Use an outer explode: for an inner one, Spark would evaluate the projection again to filter out empty arrays.
    exploded_df = whitened_df.select(
        "vec_id", "deviation", F.posexplode_outer("whitened").alias("place", "whitened")
    )
    return exploded_df.dropna(subset="place").select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(whitening.centre.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(whitening.explained), "place").alias("explained"),
        F.lit(whitening.identity_error(distinct_df)).alias("identity_error"),
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words of each document covered by benchmark 10-grams, and summarize the matching benchmark items."""
    overlap_df = BenchmarkIndex.of(
        read_table(spark, sf_dir, "benchmark"), window_words=10
    ).find(read_table(spark, sf_dir))
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
