"""Splitting of texts into overlapping passages of hashed words, with TF-IDF weighting."""

from collections.abc import Callable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode

from starload.llm.arrays import Ragged, parent_indices, ranges
from starload.llm.frames import CHUNK_BYTES, columns_to_numpy
from starload.llm.words import split_words

NUM_TERMS = 1 << 17
"""Number of hash buckets for words. Bounds the size of every array that is collected or sent to all tasks."""
STRIDE = 16
"""Number of words between passage starts. Each passage is two strides long."""

_IS_WORD_BYTE = bytes(bytes([byte]).isalnum() or byte >= 0x80 for byte in range(256))


def normalized_word_fingerprints(texts: Ragged) -> Ragged:
    """Fingerprint each word after lowercasing and stripping punctuation. Texts must be valid UTF-8."""
    lowercased = Ragged.from_binary(
        pc.utf8_lower(texts.to_binary().view(pa.large_string()))
    )
    padded_bytes = np.r_[lowercased.values, np.zeros(2, np.uint8)]
    in_word = np.frombuffer(bytearray(padded_bytes).translate(_IS_WORD_BYTE), bool)
    # Treat U+0080 to U+00BF and U+2000 to U+2FFF as separators, given their UTF-8 lead byte and length.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        in_word[
            np.flatnonzero(padded_bytes == lead_byte)[:, None] + np.arange(length)
        ] = False
    return split_words(lowercased, in_word[:-2]).fingerprints()


def to_term_ids(words: np.ndarray) -> np.ndarray:
    """Map word fingerprints to term IDs. ID 0 is reserved for padding."""
    return (1 + (words >> 32) * (NUM_TERMS - 1) // (1 << 32)).astype(np.int32)


class Passages(NamedTuple):
    """Overlapping passages for a batch of texts. A text without words has no passages."""

    strides: np.ndarray
    """Term IDs of all texts, in rows of length ``STRIDE``."""
    first: np.ndarray
    """Index of each passage's first row in ``strides``. The next row is its second half."""
    text: np.ndarray
    """Index of the text that contains each passage."""
    start: np.ndarray
    """Word offset of each passage within its text."""

    @classmethod
    def of(cls, words: Ragged) -> Self:
        """Split the output of ``normalized_word_fingerprints`` into passages."""
        row_counts = np.maximum(-(-words.lengths // STRIDE), 2)
        row_offsets = np.cumsum(row_counts) - row_counts
        strides = np.zeros((row_counts.sum(), STRIDE), np.int32)
        strides.ravel()[ranges(row_offsets * STRIDE, words.lengths)] = to_term_ids(
            words.values
        )
        counts = np.where(words.lengths > 0, row_counts - 1, 0)
        return cls(
            strides,
            ranges(row_offsets, counts),
            parent_indices(counts),
            STRIDE * ranges(0, counts),
        )

    def terms(self) -> np.ndarray:
        """Return one row of distinct term IDs per passage, with 0 in the remaining positions.

        Term frequency is binary, so a heavily repeated word cannot dominate a passage.
        """
        terms = np.sort(
            np.hstack([self.strides[self.first], self.strides[self.first + 1]]), axis=1
        )
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = 0
        return terms


def normalized_tfidf(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2-normalized TF-IDF weights of each passage."""
    weights = idf[terms]
    return weights / np.linalg.norm(weights, axis=1, keepdims=True)


def passage_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield ``Passages.terms`` for each chunk of a partition's ``text`` column."""
    for batch in batches:
        for texts in Ragged.from_binary(batch["text"]).portions(CHUNK_BYTES):
            yield Passages.of(normalized_word_fingerprints(texts)).terms()


def sum_by_term(
    texts: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the per-partition matrices from ``partition_func`` in Spark, collecting only the total."""

    def emit_nonzero_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrix = partition_func(batches)
        rows = np.flatnonzero(matrix.any(axis=1))
        values = Ragged(
            matrix[rows].astype(np.float32).ravel(), shape[1] * np.arange(len(rows) + 1)
        )
        yield pa.record_batch([rows, values.to_lists()], ["row", "values"])

    partials = texts.mapInArrow(emit_nonzero_rows, "row bigint, values array<float>")
    cells = partials.select(
        (col("row") * shape[1]).alias("first"), posexplode("values")
    )
    totals = cells.groupBy(expr("int(first + pos) AS cell")).agg(
        expr("float(sum(col)) AS total")
    )
    cell_indices, cell_totals = columns_to_numpy(totals.toArrow(), "cell", "total")
    matrix = np.zeros(shape, np.float32)
    matrix.ravel()[cell_indices] = cell_totals
    return matrix


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the IDF of each term, treating each passage as a document."""

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(NUM_TERMS, np.int64)
        num_passages = 0
        for terms in passage_terms(batches):
            counts += np.bincount(terms.ravel(), minlength=NUM_TERMS)
            num_passages += len(terms)
        counts[0] = num_passages
        return counts[:, None]

    counts = sum_by_term(texts, count_doc_frequencies, (NUM_TERMS, 1)).ravel()
    return np.r_[np.float32(0), np.log1p((counts[0] + 1) / (counts[1:] + 1))]
