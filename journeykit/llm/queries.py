"""Queries that run each corpus operator over full input tables with production settings.

The data directory holds ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``. Where
an operator returns text or token IDs, its query reports a hash of them instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from journeykit.llm.mixing import Mixture, plan_mixture
from journeykit.llm.nearest_neighbours import nearest_neighbours
from journeykit.llm.packing import tokenize_and_split, pack_pieces
from journeykit.llm.pii import find_pii
from journeykit.llm.pii_labelers import BASE_KINDS
from journeykit.llm.quality_classifier import score_quality
from journeykit.llm.quality_rules import apply_quality_rules
from journeykit.llm.simhash import near_duplicate_groups
from journeykit.llm.staging import repartition_small_input, stage
from journeykit.llm.substring_dedup import remove_repeated_substrings
from journeykit.llm.token_counts import count_tokens, token_counts
from journeykit.llm.toxicity import score_toxicity
from journeykit.llm.vocabularies import load_vocabulary

COUNTING_TOKENIZER = "piece_bpe_32k.model"
TRAINING_TOKENIZER = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
FOLDS = 5
QUERY_SAMPLE_INTERVAL = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels must not be trained on."""
    return crc32(col("doc_id").cast("string")) % FOLDS == 0


def load_trusted_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the IDs of documents labelled as high quality, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter((col("quality") == 1) & ~held_out()).select("doc_id")


def plan_training_mixture(docs: DataFrame) -> tuple[Mixture, DataFrame]:
    """Return the mixture plan for ``docs`` and their training token counts, including EOS."""
    counts = token_counts(col("text"), load_vocabulary(TRAINING_TOKENIZER))
    texts = repartition_small_input(docs.select("doc_id", "source", "text"))
    doc_sizes = stage(
        texts.select("doc_id", "source", (counts.n_tokens + 1).alias("n_tokens"))
    )
    return plan_mixture(doc_sizes), doc_sizes


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those exceeding a 4,096-token context."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, load_vocabulary(COUNTING_TOKENIZER))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the fixed thresholds and outlier test."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using trusted documents as the only labelled examples."""
    docs = read_table(spark, data_dir, "documents")
    return _build_predictions(
        score_quality(docs, load_trusted_doc_ids(spark, data_dir)), QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the lexicon terms it contains."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    scores, _ = score_toxicity(
        read_table(spark, data_dir, "documents"),
        labels.selectExpr("doc_id", "toxic AS label"),
    )
    return _build_predictions(scores, TOXICITY_THRESHOLD)


def repeated_substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, and hash the remaining text."""
    deduplicated = remove_repeated_substrings(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        expr(
            "aggregate(removed, 0L, (sum, span) -> sum + span.`end` - span.start) AS n_removed"
        ),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's sequence and offset after packing into 2,048-token sequences."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(docs, load_vocabulary(TRAINING_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def mixture_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents from the temperature mixture, returning one row per draw."""
    mixture, doc_sizes = plan_training_mixture(read_table(spark, data_dir, "documents"))
    return mixture.draws(doc_sizes).withColumn("exponent", lit(mixture.exponent))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a hash of its base spans."""

    def serialize_spans(column_name: str) -> Column:
        format_expr = (
            f"transform({column_name}, s -> concat_ws(':', s.kind, s.start, s.`end`))"
        )
        return array_join(expr(format_expr), ",")

    pii_spans = find_pii(read_table(spark, data_dir, "documents"))
    return pii_spans.withColumn("base", expr("filter(spans, s -> s.base)")).select(
        "doc_id",
        *[
            expr(f"bigint(size(filter(base, s -> s.kind = '{k}'))) AS n_{k}")
            for k in BASE_KINDS
        ],
        sha2(serialize_spans("base"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each with an ID divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def _build_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    extra_columns = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, *extra_columns
    )
