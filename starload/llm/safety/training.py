"""Language-agnostic training of a lexicon, its allowlist and its cutoff from labelled documents."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, log, xxhash64

from starload.llm.arrays import Ragged, parent_indices
from starload.llm.frames import arrow_schema, checkpoint, map_texts, columns_to_numpy
from starload.llm.labels import join_labels
from starload.llm.safety.folding import normalize_text
from starload.llm.safety.lexicon import ALLOWLIST_PHRASES, Lexicon, Matcher
from starload.session import get_shuffle_partitions

STEM_LENGTHS = range(3, 9)
# A candidate's minimum count in toxic examples and minimum lift (toxic rate divided by clean rate).
_MIN_OCCURRENCES = 2
_MIN_LIFT = 10
# Covering a toxic example takes _EXPLAINING_MATCHES matches, plus one per _WORDS_PER_MATCH words. A term's
# gain is the matches it contributes minus a cost per occurrence in clean examples, and must reach _MIN_GAIN.
_EXPLAINING_MATCHES = 3
_WORDS_PER_MATCH = 100
_FALSE_POSITIVE_COST = 0.5
_MIN_GAIN = 4


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    known: Mapping[str, float] | None = None,
    allowlist: Sequence[str] = ALLOWLIST_PHRASES,
    max_examples: int = 20_000,
    max_entries: int = 2_000,
    text_col: str = "text",
) -> Lexicon:
    """Fit a lexicon on a deterministic pseudo-random sample of up to ``max_examples`` rows from ``clean_labels``.

    Candidates are up to ``max_entries`` words and stems that are much more frequent in toxic examples.
    Most only co-occur with toxic terms, so a candidate is selected only if it covers toxic examples that
    better terms leave uncovered. A term's weight is the smoothed fraction of its occurrences that are in
    toxic examples. ``known`` terms are added unchanged. Nothing is learned without toxic examples.
    Duplicate texts count once.
    """
    sample = join_labels(
        docs.select("doc_id", col(text_col).alias("text")), labels, max_examples
    )
    deduplicated = sample.groupBy("text").agg(F.max("label").alias("label"))
    # The sample is small but each row is expensive to process, so repartition for parallelism.
    shuffled = deduplicated.repartition(
        get_shuffle_partitions(docs.sparkSession), xxhash64("text")
    )
    examples = checkpoint(
        shuffled.select(
            "label", map_texts(col("text"), _normalize_texts, "string").alias("folded")
        )
    )

    weights = _select_covering_terms(
        examples, _candidates(examples, max_entries), max_examples
    )
    weights.update(known or {})
    lexicon = Lexicon(
        weights, [*allowlist, *_learn_allowlist(examples, weights, max_entries)]
    )
    return lexicon._replace(cutoff=_best_threshold(examples, lexicon, max_examples))


def _normalize_texts(texts: Ragged) -> pa.Array:
    return pa.array(
        [
            normalize_text(content.decode(errors="replace"))
            for content in texts.as_bytes()
        ],
        pa.string(),
    )


def _count_by_label(entries: DataFrame) -> DataFrame:
    return entries.groupBy("entry").agg(
        expr("sum(label) AS toxic"), expr("sum(1 - label) AS clean")
    )


def _candidates(examples: DataFrame, limit: int) -> dict[str, tuple[int, int]]:
    """Return the top candidate terms with their (toxic, clean) counts. A word counts once per example."""
    label_counts = Counter(dict(examples.groupBy("label").count().collect()))
    if not label_counts[1]:
        return {}
    word_counts = _count_by_label(
        examples.selectExpr(
            "label", "explode(array_distinct(split(folded, ' '))) AS entry"
        )
    )
    stems_sql = ", ".join(
        f"IF(length(entry) >= {n}, left(entry, {n}) || '*', '')" for n in STEM_LENGTHS
    )
    entry_counts = (
        word_counts.selectExpr(
            f"explode(array(entry, {stems_sql})) AS entry", "toxic", "clean"
        )
        .filter("entry <> ''")
        .groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    lift = (col("toxic") / label_counts[1]) / (
        (col("clean") + 0.5) / (label_counts[0] + 1)
    )
    candidates_df = entry_counts.filter(
        (col("toxic") >= _MIN_OCCURRENCES) & (lift >= _MIN_LIFT)
    )
    top_rows = candidates_df.orderBy(desc(col("toxic") * log(lift)), "entry").take(
        limit
    )
    return {entry: (toxic, clean) for entry, toxic, clean in top_rows}


def _explode_matches(
    examples: DataFrame,
    matcher_factory: Callable[[], Matcher],
    extract_values: Callable[[str, Matcher], Iterable],
    column_ddl: str,
) -> DataFrame:
    """Return a (``label``, value) row for each value that ``extract_values`` produces for an example."""
    schema = arrow_schema(f"label int, {column_ddl}")

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matcher = matcher_factory()
        for batch in batches:
            labelled_texts = zip(
                batch["label"].to_pylist(), (text.as_py() for text in batch["folded"])
            )
            records = [
                (label, value)
                for label, text in labelled_texts
                for value in extract_values(text, matcher)
            ]
            if records:
                yield pa.record_batch(
                    [list(column) for column in zip(*records)], schema=schema
                )

    return examples.mapInArrow(process_partition, f"label int, {column_ddl}")


def _select_covering_terms(
    examples: DataFrame, candidates: dict[str, tuple[int, int]], max_examples: int
) -> dict[str, float]:
    """Select terms by greedy set cover of the toxic examples. Ties go to the most specific entry."""
    entries = sorted(
        candidates, key=lambda entry: (entry.endswith("*"), -len(entry), entry)
    )
    entry_index = {entry: i for i, entry in enumerate(entries)}

    def summarize_matches(normalized: str, matcher: Matcher) -> list[dict]:
        counts = Counter(
            entry_index[match.entry] for match in matcher.matches(normalized)
        )
        terms = [
            term
            for term in sorted(counts)
            for _ in range(min(counts[term], _EXPLAINING_MATCHES))
        ]
        return [
            {
                "terms": terms,
                "needed": _EXPLAINING_MATCHES
                + normalized.count(" ") // _WORDS_PER_MATCH,
            }
        ]

    column_ddl = "example struct<terms:array<int>,needed:int>"
    summaries = _explode_matches(
        examples.filter("label = 1"),
        lambda: Matcher(entries),
        summarize_matches,
        column_ddl,
    )
    summaries = (
        summaries.orderBy(F.hash("example"))
        .select("example.*")
        .limit(max_examples)
        .toArrow()
    )
    terms = Ragged.from_lists(summaries["terms"])
    uncovered = summaries["needed"].to_numpy().copy()
    match_counts = np.zeros((len(entries), len(terms)), np.int8)
    np.add.at(match_counts, (terms.values, parent_indices(terms.lengths)), 1)

    toxic_counts, clean_counts = (
        np.array([candidates[entry] for entry in entries]).reshape(-1, 2).T
    )
    weights = toxic_counts / (toxic_counts + clean_counts + 1)
    selected = {}
    while match_counts.size:
        max_contribution = np.minimum(uncovered, _EXPLAINING_MATCHES).astype(np.int8)
        gain = (
            np.minimum(match_counts, max_contribution).sum(axis=1)
            - _FALSE_POSITIVE_COST * clean_counts
        )
        best = gain.argmax()
        if gain[best] < _MIN_GAIN:
            break
        selected[entries[best]] = float(weights[best])
        uncovered -= np.minimum(match_counts[best], uncovered)
        # Stems and longer forms of this term share some of its matches, so avoid counting those twice.
        stem = entries[best].rstrip("*")
        overlapping = [
            entry.startswith(stem) or stem.startswith(entry.rstrip("*"))
            for entry in entries
        ]
        match_counts[overlapping] = np.maximum(
            match_counts[overlapping] - match_counts[best], 0
        )
        match_counts = match_counts[:, uncovered > 0]
        uncovered = uncovered[uncovered > 0]
    return selected


def _learn_allowlist(
    examples: DataFrame, terms: Iterable[str], limit: int
) -> list[str]:
    """Return matched words, alone or with an adjacent word, found in multiple clean examples and no toxic ones."""

    def extract_contexts(text: str, matcher: Matcher) -> set[str]:
        phrases = set()
        for start, end, _ in matcher.matches(text):
            before = text.rfind(" ", 0, start)
            after = text.find(" ", end + 1)
            phrases |= {
                text[start:end],
                text[max(before, 0) : end],
                text[start : max(after, end)],
            }
        return {phrase.strip() for phrase in phrases}

    counts_df = _count_by_label(
        _explode_matches(
            examples, lambda: Matcher(terms), extract_contexts, "entry string"
        )
    )
    benign_df = counts_df.filter(
        (col("toxic") == 0) & (col("clean") >= _MIN_OCCURRENCES)
    )
    return [row.entry for row in benign_df.orderBy(desc("clean"), "entry").take(limit)]


def _best_threshold(examples: DataFrame, lexicon: Lexicon, max_examples: int) -> float:
    """Return the midpoint between consecutive densities that minimizes misclassifications."""
    density_df = _explode_matches(
        examples,
        lexicon.matcher,
        lambda *args: [lexicon.density(*args)],
        "density double",
    )
    matched = (
        density_df.filter("density > 0")
        .orderBy(F.hash("density"))
        .limit(max_examples)
        .toArrow()
    )
    labels, densities = columns_to_numpy(matched, "label", "density")
    if not labels.any():
        return lexicon.cutoff
    unique_densities, inverse = np.unique(np.r_[0, densities], return_inverse=True)
    error_deltas = np.cumsum(np.bincount(inverse, np.r_[0, 2 * labels - 1]))[:-1]
    best = error_deltas.argmin()
    return float(unique_densities[best : best + 2].mean())
