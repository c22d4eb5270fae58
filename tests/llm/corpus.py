"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from tests.compare import simulate_cluster, work_done

# Column names that the operators use internally, plus some that need quoting.
INTERNAL_COLUMN_NAMES = "row text_hash node label score spans block verdict_id verdict_hash copies kept slot epoch lane".split()
INTERNAL_COLUMN_NAMES += ["a.b", "odd `name`"]


def generate_text(seed, num_words, vocab_size=50_000):
    """Generate random words. With a large vocabulary, texts from different seeds have little overlap."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size):x}q" for _ in range(num_words))


def edited(text, seed, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"e{rng.randrange(10**9)}"
    return " ".join(words)


def make_dataframe(spark, rows, **types):
    """Build a three-partition DataFrame from tuples."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(types.items())
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def documents(spark, rows, **extra_types):
    """Build a DataFrame with ``doc_id``, ``text``, any extra columns and every column in `INTERNAL_COLUMN_NAMES`."""
    types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        **extra_types,
        **dict.fromkeys(INTERNAL_COLUMN_NAMES, pa.string()),
    }
    return make_dataframe(
        spark, [(*row, *INTERNAL_COLUMN_NAMES) for row in rows], **types
    )


def sort_rows(rows):
    """Return rows as tuples in a deterministic order."""
    return sorted(map(tuple, rows), key=repr)


def sample(data_dir, name="documents", *columns):
    """Read columns of a sample table as tuples, defaulting to ``doc_id`` and ``text`` from ``documents``."""
    table = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns or ["doc_id", "text"])
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def reference_tokenize(text):
    """Split text into runs of letters, digits and non-ASCII characters, lowercasing only A-Z."""
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def measure_shuffle_bytes(spark, job):
    """Return the bytes shuffled to run a job and write its result, with automatic broadcast joins disabled."""
    with simulate_cluster(spark), work_done(spark) as metrics:
        job().write.format("noop").mode("overwrite").save()
    return metrics.bytes_shuffled
