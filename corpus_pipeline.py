"""Build a training mixture from raw documents: filter by quality, deduplicate, decontaminate, redact, and mix.

Each stage takes the session, the previous stage's output, and the data directory, which holds the tables
``documents``, ``labels`` and ``benchmark``. Every stage processes long texts without truncation, passes through extra
columns regardless of name, and returns no rows for empty input. Only the last stage shuffles all texts, and only once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.llm.decontamination import drop_contaminated
from matchmill.llm.frames import read_corpus_table, read_plain_table, stage
from matchmill.llm.mixing import USEFUL_EPOCHS, mix_sources
from matchmill.llm.near_duplicates import drop_near_duplicates
from matchmill.llm.quality import drop_low_quality
from matchmill.llm.secret_scan import redact_secrets
from matchmill.sources.tables import spread


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. All rows are kept unless the labels contain both classes.

    Classification uses only the text, treating null as empty, so duplicates get the same result with or without an id.
    """
    labels = read_plain_table(spark, sf_dir, "labels")
    labelled_docs = read_corpus_table(spark, sf_dir, "documents")
    return drop_low_quality(spread(docs), labels, labelled_docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and deduplicate rows with the same id and text.

    Texts that are null or have no words are not clustered. A row with a null id is kept only if its cluster has no ids.
    """
    return drop_near_duplicates(spread(docs), threshold=0.8, shingle_words=5)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Texts that are null or have no words are kept. Each row is checked independently, even with null or duplicate ids.
    """
    return drop_contaminated(spread(docs), read_plain_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``.

    All rows are kept, including duplicates, and null texts stay null. A null source or id counts as one additional
    owner or repository.
    """
    return redact_secrets(spread(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Schedule all documents, upsampling small sources so each source is weighted by the square root of its size.

    Weights are capped so that no source exceeds 16 epochs. Null is treated as its own source, and every row counts as
    a document, including duplicates. Input columns that share a name with a schedule column are overwritten.
    """
    return mix_sources(docs, temperature=2.0, max_epochs=USEFUL_EPOCHS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the mixture. Each stage's output is written as Parquet to the shared directory and read by the next."""
    docs = read_plain_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
