"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its
output is staged as Parquet in the shared directory and read back as the next stage's ``docs``. All
stages except the last preserve the input columns. Empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from journeykit.llm import cli, queries
from journeykit.llm.packing import tokenize_and_split, pack_pieces
from journeykit.llm.pii import redact_pii
from journeykit.llm.quality_classifier import drop_low_quality
from journeykit.llm.simhash import drop_near_duplicates
from journeykit.llm.staging import stage
from journeykit.llm.vocabularies import load_vocabulary
from journeykit.runtime import run_with_snapshot_cleanup, release_snapshots

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts.

    The filter depends only on the text, so duplicate rows get the same result and null ids get no
    special handling. The threshold is inclusive. If there are no trusted documents, every text with
    at least one word is kept.
    """
    trusted_ids = queries.load_trusted_doc_ids(spark, sf_dir)
    return drop_low_quality(docs, trusted_ids, queries.QUALITY_THRESHOLD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping a single copy of the first document in each cluster.

    Null and empty texts form one cluster. For duplicate ids, the first row ordered by text is kept.
    Rows with a null id are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. No rows are dropped.

    Null and empty texts are unchanged, duplicate rows are redacted identically, and overlapping
    spans are merged into one tag.
    """
    return redact_pii(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones to the same token count.

    A null source is treated as its own source, and a null or empty text counts as one token. Within
    a source, rows with the same id (including null) are sampled together. Sources of equal size get
    equal weights.
    """
    mixture, _ = queries.plan_training_mixture(docs)
    return mixture.apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ids and position in its sequence.

    Duplicate rows are packed separately. A null or empty text yields one piece containing only the
    EOS token, and only texts longer than a sequence are split. Ties between pieces of equal length
    are broken by a hash of their ids.
    """
    pieces = tokenize_and_split(docs, load_vocabulary(queries.TRAINING_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids"))).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Intermediate snapshots are cleaned up, so only the final output remains in the shared directory.
    """

    def materialize_stage(stage_fn: Stage, input_df: DataFrame) -> DataFrame:
        return run_with_snapshot_cleanup(
            lambda: stage(stage_fn(spark, input_df, sf_dir))
        )

    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        input_df, docs = docs, materialize_stage(stage_fn, docs)
        release_snapshots(input_df)
    return docs


if __name__ == "__main__":
    cli.main({"corpus_pipeline": run})
