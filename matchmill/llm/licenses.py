"""Detect license notices in a corpus using a positional index of their rarest words.

One pass computes the document frequency of every template word. The index then stores the positions of each template's
highest-IDF words. Each occurrence of an indexed word in a document yields a candidate start position. The template's
other postings are intersected with the document at their relative positions, and its key phrases must match exactly.
Common words are never looked up, and only the frequency counts are shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmill.llm.arrays import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    distinct,
    split_batches_by_size,
    split_words,
)
from matchmill.llm.frames import select_keyed_texts, map_texts
from matchmill.llm.license_notices import LICENSE_NAMES, NOTICES, LicenseNotice

INDEXED_WORDS = 3
# Maximum distance of a word from its template position, to allow for inserted or deleted words.
POSITION_TOLERANCE = 3
# Number of template words compared against texts at once, which bounds memory use for any text.
WORDS_PER_CHUNK = 2**18
_MATCHES_SCHEMA = (
    "matches array<struct<label: string, by_name: boolean, start: long, score: double>>"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "label": pa.string(),
        "by_name": pa.bool_(),
        "start": pa.int64(),
        "score": pa.float64(),
    }
)


class _Template(NamedTuple):
    """A notice encoded as vocabulary ids, with its indexed word positions and key phrase ranges."""

    label: str
    by_name: bool
    codes: np.ndarray
    weights: np.ndarray
    indexed: list[int]
    key_ranges: list[range]


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[LicenseNotice] = NOTICES,
    names: Mapping[str, str] = LICENSE_NAMES,
    min_score: float = 0.6,
) -> DataFrame:
    """Scan for license notices and return ``doc_id, n_words, matches`` for each input row.

    Each match has a ``label``, an estimated ``start`` word index, and a ``score``: the IDF-weighted fraction of the
    template that matched. ``by_name`` flags occurrences of one of the ``names``; all are reported, with score 1. Words
    are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    Null texts are treated as empty and have no matches, long texts are scanned in full, and duplicate rows get
    identical results. Ids are only passed through. Matches are sorted by start, then label. Other columns are ignored
    regardless of name. Empty input produces empty output.
    """
    name_notices = [
        LicenseNotice(label, (name,), name) for name, label in names.items()
    ]
    vocabulary = sorted(
        {
            word
            for notice in [*name_notices, *notices]
            for word in _tokenize(notice.text)
        }
    )
    texts = select_keyed_texts(docs).select("doc_id", "text")
    idf = _compute_idf(texts, vocabulary)
    templates = [
        _build_template(notice, notice in name_notices, vocabulary, idf)
        for notice in [*name_notices, *notices]
    ]
    return map_texts(
        texts,
        partial(_scan_batch, vocabulary, templates, min_score),
        f"n_words long, {_MATCHES_SCHEMA}",
    )


def distinct_labels(matches: Column) -> Column:
    """Return the sorted, distinct labels in an array of matches."""
    return F.sort_array(F.array_distinct(matches["label"]))


def _tokenize(text: str) -> list[bytes]:
    return split_words(pa.array([text]), NON_ALPHANUMERIC).values.to_pylist()


def _encode_texts(
    texts: pa.Array, vocabulary: list[bytes]
) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokenized texts and each word's vocabulary id, or -1 if it is out of vocabulary."""
    words = split_words(texts, NON_ALPHANUMERIC)
    return (
        words,
        pc.index_in(words.values, pa.array(vocabulary, pa.binary()))
        .fill_null(-1)
        .to_numpy(),
    )


def _compute_idf(texts: DataFrame, vocabulary: list[bytes]) -> np.ndarray:
    """Compute each word's smoothed IDF over all documents. One extra id holds the total document count."""
    vocab_size = len(vocabulary)

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(vocab_size + 1, np.int64)
        for batch in split_batches_by_size(batches):
            words, word_ids = _encode_texts(batch["text"], vocabulary)
            in_vocab = np.flatnonzero(word_ids >= 0)
            np.add.at(
                doc_freqs,
                distinct(words.text_of(in_vocab) * vocab_size + word_ids[in_vocab])
                % vocab_size,
                1,
            )
            doc_freqs[vocab_size] += len(batch)
        yield pa.record_batch(
            {"code": np.arange(vocab_size + 1), "documents": doc_freqs}
        )

    counts = (
        texts.select("text")
        .mapInArrow(count_doc_freqs, "code long, documents long")
        .groupBy("code")
        .sum("documents")
    )
    doc_freqs = np.zeros(vocab_size + 1)
    for word_id, total in counts.collect():
        doc_freqs[word_id] = total
    return np.log((doc_freqs[vocab_size] + 1) / (doc_freqs[:vocab_size] + 1)) + 1


def _build_template(
    notice: LicenseNotice, by_name: bool, vocabulary: list[bytes], idf: np.ndarray
) -> _Template:
    words, key_ranges = _tokenize(notice.text), []
    for phrase in map(_tokenize, notice.key_phrases):
        phrase_starts = [
            pos
            for pos in range(len(words))
            if phrase and words[pos : pos + len(phrase)] == phrase
        ]
        key_ranges += [range(pos, pos + len(phrase)) for pos in phrase_starts[:1]]
    if not key_ranges or len(key_ranges) < len(notice.key_phrases):
        raise ValueError(
            f"The notice of {notice.label} needs key phrases, all of them part of its text"
        )
    word_ids = np.array([vocabulary.index(word) for word in words])
    positions_by_idf = np.argsort(-idf[word_ids], kind="stable").tolist()
    # Always index the rarest required word, so a notice is found even if the rarest optional words are missing.
    required_pos = next(
        pos for pos in positions_by_idf if any(pos in phrase for phrase in key_ranges)
    )
    indexed_positions = sorted(
        {required_pos, *positions_by_idf[: min(INDEXED_WORDS, len(words) // 4)]}
    )
    return _Template(
        notice.label,
        by_name,
        word_ids,
        idf[word_ids] / idf[word_ids].sum(),
        indexed_positions,
        key_ranges,
    )


def _scan_batch(
    vocabulary: list[bytes],
    templates: list[_Template],
    min_score: float,
    texts: pa.Array,
) -> dict:
    words, word_ids = _encode_texts(texts, vocabulary)
    indexed_ids = [
        template.codes[pos] for template in templates for pos in template.indexed
    ]
    hit_positions = np.flatnonzero(np.isin(word_ids, indexed_ids))
    matches = defaultdict(list)
    for template in templates:
        for text_idx, start, score in _find_template_matches(
            template, words, word_ids, hit_positions, min_score
        ):
            matches[text_idx].append((template.label, template.by_name, start, score))
    sorted_matches = [
        sorted(matches[i], key=lambda match: (match[2], match[0]))
        for i in range(len(texts))
    ]
    return {
        "n_words": np.diff(words.bounds),
        "matches": pa.array(sorted_matches, pa.list_(_MATCH_ARROW_TYPE)),
    }


def _find_template_matches(
    template: _Template,
    words: TokenizedTexts,
    word_ids: np.ndarray,
    hit_positions: np.ndarray,
    min_score: float,
) -> Iterator[tuple[int, int, float]]:
    """Yield the text index, start word index and score of each match of a template in a batch."""
    postings = [
        (hit_positions[word_ids[hit_positions] == template.codes[pos]], pos)
        for pos in template.indexed
    ]
    candidates = np.concatenate(
        [np.column_stack([words.text_of(hits), hits - pos]) for hits, pos in postings]
    )
    if not len(candidates):
        return
    candidates = np.unique(candidates, axis=0)
    length = len(template.codes)
    tolerance = 0 if template.by_name else POSITION_TOLERANCE
    last_text_idx = -1
    last_start = -1
    for chunk in np.array_split(
        candidates, len(candidates) * length // WORDS_PER_CHUNK + 1
    ):
        scores, has_key_phrases = _score_candidates(
            template, tolerance, words, word_ids, *chunk.T
        )
        is_match = has_key_phrases & (scores >= min_score)
        for (text_idx, start), score in zip(
            chunk[is_match].tolist(), scores[is_match].tolist()
        ):
            if text_idx != last_text_idx or start - last_start >= min(
                2 * tolerance + 1, length
            ):
                last_text_idx, last_start = text_idx, start
                yield text_idx, max(start - int(words.bounds[text_idx]), 0), score


def _score_candidates(
    template: _Template,
    tolerance: int,
    words: TokenizedTexts,
    word_ids: np.ndarray,
    texts: np.ndarray,
    starts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the template's score at each candidate start and whether all its key phrases match there."""
    length = len(template.codes)
    positions = starts[:, None] + np.arange(-tolerance, length + tolerance)
    in_bounds = (positions >= words.bounds[texts, None]) & (
        positions < words.bounds[texts + 1, None]
    )
    context_ids = np.where(in_bounds, word_ids.take(positions, mode="clip"), -1)
    # Match mask indexed by (candidate, shift, template word).
    is_match = (
        np.lib.stride_tricks.sliding_window_view(context_ids, length, axis=1)
        == template.codes
    )
    has_key_phrases = np.all(
        [
            is_match[:, :, phrase].all(axis=2).any(axis=1)
            for phrase in template.key_ranges
        ],
        axis=0,
    )
    return 1 - ~is_match.any(axis=1) @ template.weights, has_key_phrases
