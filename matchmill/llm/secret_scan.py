"""Detect credentials in a corpus and classify them by how many owners share them.

Regex rules find candidates. A value published by many owners is treated as an example copied from documentation, while
a high-entropy value limited to a few owners is probably live. Only hashes of values are shuffled or written.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmill.functions.columns import get_unique_column_name
from matchmill.llm.frames import (
    join_document_results,
    select_keyed_texts,
    map_texts,
    stage,
)
from matchmill.operators.joins import skew_join


class SecretRule(NamedTuple):
    """A detection rule whose last capture group is the secret. ``base`` rules are reported regardless of verdict."""

    kind: str
    pattern: str
    min_length: int
    base: bool


# Documented formats of common credentials, in regex syntax supported by both Python and RE2.
RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        True,
    ),
    SecretRule("access", r"(AKIA[A-Z0-9]{16,})", 20, True),
    SecretRule("hex", r"([0-9a-f]{24,})", 24, True),
    SecretRule(
        "provider",
        r"\b((?:gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza|npm_)[\w-]{16,})",
        20,
        False,
    ),
    SecretRule("bearer", r"\b(?i:bearer) +([\w.~+/-]{20,}=*)", 20, False),
    SecretRule("jwt", r"(?:^|[^\w-])(eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+)", 30, False),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)@", 6, False),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s+([A-Za-z0-9+/=]+(?:\r?\n[A-Za-z0-9+/=]+)*)",
        40,
        False,
    ),
)
BASE_KINDS = tuple(rule.kind for rule in RULES if rule.base)
EXAMPLE_OWNERS, EXAMPLE_REPOSITORIES = 3, 5
MIN_BITS_PER_CHARACTER = 2.5
MASKS = {"live": "[SECRET]", "example": "[EXAMPLE]", "placeholder": "[EXAMPLE]"}
_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|changeme|placeholder|your[_-]|xxxx|[${}<>*]", re.IGNORECASE
)
_LOCATION_FIELDS = ("start", "rule", "end", "match_start")
_CANDIDATE_TYPE = pa.struct(
    {
        **dict.fromkeys(_LOCATION_FIELDS, pa.int32()),
        "value_hash": pa.binary(),
        "random": pa.bool_(),
    }
)
_CANDIDATES_SCHEMA = "candidates array<struct<start: int, rule: int, end: int, match_start: int, value_hash: binary, random: boolean>>"


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Return ``doc_id, text_hash, findings`` for each input row. ``owner`` and ``repository`` name columns of ``docs``.

    A finding has a ``kind``, the ``start`` and ``end`` of its value in code points (end exclusive), the counts of
    distinct ``owners`` and ``repositories`` with that value, and a ``verdict``: "example" if both counts meet their
    thresholds, otherwise "live" if the value looks random, otherwise "placeholder". ``match_start`` is the start of the
    full match, which for an assignment is its keyword. Kinds outside `BASE_KINDS` are reported only when live. Findings
    are sorted by start, then by their order in `RULES`.

    Null text has no findings, and long texts are not truncated. A null owner counts as one owner, and a null repository
    as one repository per owner. Duplicate rows are counted once and get identical results. Other columns are ignored,
    regardless of name. Empty input produces empty output.
    """
    texts = select_keyed_texts(
        docs,
        owner=F.col(owner).cast("string"),
        repository=F.col(repository).cast("string"),
    )
    scanned = stage(map_texts(texts, _find_candidates, _CANDIDATES_SCHEMA))
    document_key = F.concat_ws(":", "doc_id", "text_hash").alias("document")
    candidates = scanned.select(
        document_key, "owner", "repository", F.inline("candidates")
    )
    ownership_counts = (
        candidates.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
        .groupBy("value_hash")
        .agg(F.count("*").alias("owners"), F.sum("count").alias("repositories"))
    )
    is_example = (F.col("owners") >= example_owners) & (
        F.col("repositories") >= example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("random"), "live")
        .otherwise("placeholder")
    )
    finding = F.struct(
        "start",
        "rule",
        "end",
        "kind",
        "owners",
        "repositories",
        "verdict",
        "match_start",
    )
    findings_by_document = (
        skew_join(candidates, ownership_counts, "value_hash")
        .withColumns(
            {
                "kind": F.lit([rule.kind for rule in RULES])[F.col("rule")],
                "verdict": verdict,
            }
        )
        .filter(F.col("kind").isin(*BASE_KINDS) | (F.col("verdict") == "live"))
        .groupBy("document")
        .agg(
            F.transform(
                F.sort_array(F.collect_set(finding)), lambda x: x.dropFields("rule")
            ).alias("findings")
        )
    )
    return skew_join(
        scanned.select("doc_id", "text_hash", document_key),
        findings_by_document,
        "document",
        "left",
    ).select("doc_id", "text_hash", F.coalesce("findings", F.array()).alias("findings"))


def redact_secrets(
    docs: DataFrame, owner: str = "source", repository: str = "doc_id"
) -> DataFrame:
    """Replace each `scan_secrets` finding with the mask for its verdict, preserving all rows and columns."""
    findings_col = get_unique_column_name(docs, "findings")
    flagged_docs = (
        scan_secrets(docs, owner, repository)
        .filter(F.size("findings") > 0)
        .dropDuplicates(["doc_id", "text_hash"])
    )
    joined = join_document_results(
        docs, stage(flagged_docs).withColumnRenamed("findings", findings_col), "left"
    )
    flagged_text = F.when(F.isnotnull(findings_col), F.col("text"))
    masked_text = F.arrow_udf(_mask_findings, "string")(
        flagged_text, F.col(findings_col)
    )
    return joined.withColumn("text", F.coalesce(masked_text, "text")).drop(findings_col)


def _mask_findings(texts: pa.Array, findings: pa.Array) -> pa.Array:
    """Mask the findings in each text. Overlapping findings are merged and use the mask of the first."""
    masked_texts = [None] * len(texts)
    for i in pc.indices_nonzero(texts.is_valid()).to_pylist():
        text = _decode_text(texts[i])
        parts = []
        cursor = 0
        for finding in findings[i].as_py():
            if finding["start"] >= cursor:
                parts += [text[cursor : finding["start"]], MASKS[finding["verdict"]]]
            cursor = max(cursor, finding["end"])
        masked_texts[i] = "".join([*parts, text[cursor:]])
    return pa.array(masked_texts, pa.string())


def _decode_text(text: pa.Scalar) -> str:
    return text.as_buffer().to_pybytes().decode(errors="replace")


def _find_candidates(texts: pa.Array) -> dict:
    """Prefilter texts with one combined regex, then run each rule on the few that match to locate candidates."""
    combined_pattern = "|".join(f"(?:{rule.pattern})" for rule in RULES)
    candidates = [[] for _ in range(len(texts))]
    for i in pc.indices_nonzero(
        pc.match_substring_regex(texts, combined_pattern).fill_null(False)
    ).to_pylist():
        candidates[i] = list(_iter_rule_matches(_decode_text(texts[i])))
    return {"candidates": pa.array(candidates, pa.list_(_CANDIDATE_TYPE))}


def _iter_rule_matches(text: str) -> Iterator[tuple]:
    for rule_idx, rule in enumerate(RULES):
        for match in re.finditer(rule.pattern, text, re.ASCII):
            value, (start, end) = match[match.lastindex], match.span(match.lastindex)
            if len(value) >= rule.min_length:
                yield start, rule_idx, end, match.start(), hashlib.sha256(
                    value.encode()
                ).digest(), _looks_random(value)


def _looks_random(value: str) -> bool:
    entropy = -sum(
        n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()
    )
    return entropy >= MIN_BITS_PER_CHARACTER and not _PLACEHOLDER_PATTERN.search(value)
