"""Queries that run each operator on a full table in a data directory and summarise the result for auditing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.llm.decontamination import benchmark_overlap
from matchmill.llm.digests import compute_id_list_digests
from matchmill.llm.fingerprints import evaluate_edit_sensitivity, format_fingerprint
from matchmill.llm.frames import read_corpus_table, read_plain_table
from matchmill.llm.html_text import extract_main_text
from matchmill.llm.infilling import fill_in_middle, restore_texts
from matchmill.llm.licenses import distinct_labels, scan_licenses
from matchmill.llm.mixing import SCHEDULE_COLUMNS, USEFUL_EPOCHS, mix_sources
from matchmill.llm.near_duplicates import find_near_duplicate_groups
from matchmill.llm.prefix_trie import PrefixTrie
from matchmill.llm.quality import MIN_SCORE, is_held_out, quality_scores
from matchmill.llm.repeats import remove_duplicate_substrings
from matchmill.llm.secret_scan import BASE_KINDS, RULES, scan_secrets
from matchmill.llm.simhash import simhash_groups


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes found in an earlier document. Report the amount removed and a hash of the rest."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        _count(F.col("spans")).alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def run_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and the benchmark items it matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_plain_table(spark, data_dir, "benchmark")
    return benchmark_overlap(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(F.col("item_ids")).alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence name positions, name and notice labels, and best score (0 if nothing matches)."""
    matches = F.col("matches")
    name_matches = F.filter("matches", lambda match: match["by_name"])
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _count(name_matches).alias("n_base"),
        F.array_min(name_matches["start"]).alias("first_word"),
        F.array_max(name_matches["start"]).alias("last_word"),
        F.array_join(distinct_labels(name_matches), ",").alias("base_labels"),
        F.array_join(distinct_labels(matches), ",").alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def run_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's schedule slots in a mixture that weights each source by the square root of its size.

    Small sources that would be repeated for more than 16 epochs are downweighted.
    """
    mixture = mix_sources(
        read_plain_table(spark, data_dir, "documents"), max_epochs=USEFUL_EPOCHS
    )
    return mixture.select("doc_id", "source", *SCHEDULE_COLUMNS)


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score, its predicted label, and whether it was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_plain_table(spark, data_dir, "labels")
    return quality_scores(docs, labels).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def run_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and report its length in code points."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document as ``kind:start:end`` spans, with counts by kind and by verdict.

    For base kinds the span covers the full match, so an assignment's span starts at its keyword. For other kinds it
    covers only the value.
    """

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def to_sortable_span(finding: Column) -> Column:
        start = F.when(finding.kind.isin(*BASE_KINDS), finding.match_start).otherwise(
            finding.start
        )
        rule_position = F.array_position(
            F.lit([rule.kind for rule in RULES]), finding.kind
        )
        return F.struct(
            start,
            rule_position,
            F.concat_ws(":", finding.kind, start, finding.end).alias("span"),
        )

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(findings, to_sortable_span))["span"], ","
        )

    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            _count(filter_findings("kind", kind)).alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(format_spans(filter_findings("kind", *BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
        *[
            _count(filter_findings("verdict", verdict)).alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ],
    )


def run_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint and its similarity to those of an edited copy and of the next document."""
    return evaluate_edit_sensitivity(
        read_plain_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        format_fingerprint(F.col("anchors")).alias("fingerprint"),
        format_fingerprint(F.col("edited_anchors")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at a Jaccard threshold of 0.85 over five-word shingles, and flag the one kept in each group."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), threshold=0.85
    ).drop("text_hash")


def run_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash over three-word shingles, and its group at a Hamming distance of at most 2."""
    groups = simhash_groups(
        read_corpus_table(spark, data_dir, "documents"), max_distance=2, shingle_words=3
    )
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def run_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's line-level fill-in-the-middle split, with hashes of the sample and the restored text."""
    samples = fill_in_middle(
        read_corpus_table(spark, data_dir, "documents"),
        seed=7,
        percent=100,
        spm_percent=50,
    )
    return restore_texts(samples).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        *[
            F.sha2(text_col, 256).alias(f"{text_col}_sha256")
            for text_col in ("output", "restored")
        ],
    )


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Report each trie node by its minimum ``conv_id`` and depth, with a digest of the conversations ending there."""
    return trie.nodes.join(
        compute_id_list_digests(trie.ends, "node", "conv_id"), "node", "left"
    ).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _count(values: Column) -> Column:
    return F.size(values).cast("long")
