"""Detection of documents that quote, copy or paraphrase benchmark items.

Each document passage is queried against the benchmark passages in a latent space. That search can miss
short excerpts, so every excerpt-length n-gram is also looked up in an exact-match index. The span around each
candidate is then verified word by word against the full item and its answer. The corpus is never shuffled.
The benchmark is sent to the tasks in size-bounded parts, with one pass over the corpus per part.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    sort_array,
    xxhash64,
)

from starload.llm.arrays import Ragged
from starload.llm.frames import checkpoint, map_texts
from starload.llm.leakage.checks import Criteria, Evidence, compute_evidence
from starload.llm.leakage.excerpts import ExcerptIndex
from starload.llm.leakage.latent import LatentIndex, randomised_svd
from starload.llm.leakage.passages import (
    STRIDE,
    Passages,
    compute_idf,
    normalized_word_fingerprints,
)
from starload.operators.ordered import OrderedGroups, running_total
from starload.storage.scratch import materialize_with_metrics, scratch_scope

CLOSING_WORDS = 6
"""Number of trailing words used as the fallback answer when an item has none."""

_EVIDENCE_FIELDS = "in_order:double,content:double,answer:double,verbatim:bigint"
_LEAKS_TYPE = (
    f"array<struct<{_EVIDENCE_FIELDS},cosine:double,item_id:bigint,word:bigint>>"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_col: str | None = None,
    criteria: Criteria = Criteria(),
    rank: int = 192,
    part_bytes: int = 1 << 20,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array with the best match per leaked item, strongest first.

    ``benchmark`` has an integer ``item_id``, ``text``, and optionally the column named by ``answer_col``.
    Each leak holds the ``Evidence`` fields, ``cosine``, ``item_id`` and ``word``, its approximate start offset.
    Null texts and texts without words never match, on either side. Different items with the same text are
    all reported; duplicate items are reported once. ``part_bytes`` bounds the benchmark text held in memory.
    """
    valid_text = make_valid_utf8(col(text_col))
    items = benchmark.select(
        col("item_id").cast("bigint"),
        make_valid_utf8("text").alias("text"),
        make_valid_utf8(col(answer_col) if answer_col else lit("")).alias("answer"),
    )
    idf = compute_idf(docs.select(valid_text.alias("text")).union(items.select("text")))
    docs = docs.withColumn("leaks", array().cast(_LEAKS_TYPE))
    with scratch_scope(docs.sparkSession):
        for part_idx, part in enumerate(_split_benchmark(items, part_bytes)):
            part_leaks = _find_leaks_for_part(valid_text, part, idf, rank, criteria)
            docs = (checkpoint(docs) if part_idx else docs).withColumn(
                "leaks", concat("leaks", part_leaks)
            )
    docs = docs.withColumn("leaks", sort_array("leaks", asc=False))
    return docs.withColumn("contaminated", size("leaks") > 0)


def _split_benchmark(items: DataFrame, part_bytes: int) -> Iterator[DataFrame]:
    """Deduplicate the items and split them into parts that exceed ``part_bytes`` by at most one item."""
    deduped = (
        items.filter("text <> ''")
        .distinct()
        .withColumn("lot", xxhash64("item_id", "text", "answer"))
    )
    item_bytes = octet_length("text") + coalesce(octet_length("answer"), lit(0))
    with_totals = OrderedGroups(deduped, [], ["lot"]).calculate(
        deduped, passed=running_total(item_bytes)
    )
    with_parts, metrics = materialize_with_metrics(
        with_totals.selectExpr("*", f"(passed - 1) DIV {part_bytes} AS part"),
        parts=F.max("part") + 1,
    )
    return (
        with_parts.filter(col("part") == part_idx)
        for part_idx in range(metrics["parts"] or 0)
    )


def _find_leaks_for_part(
    text: Column, part: DataFrame, idf: np.ndarray, rank: int, criteria: Criteria
) -> Column:
    items = part.toArrow()
    words, answers = (
        normalized_word_fingerprints(Ragged.from_binary(items[name]))
        for name in ("text", "answer")
    )
    passages = Passages.of(words)
    if not len(passages.text):
        return array().cast(_LEAKS_TYPE)
    terms = passages.terms()
    index = LatentIndex.of(
        randomised_svd(part.select("text"), np.unique(terms[terms > 0]), idf, rank),
        terms,
    )
    excerpts = ExcerptIndex.of(words, passages, criteria.excerpt_words)
    searcher = _LeakSearcher(
        items["item_id"].to_pylist(),
        words,
        answers,
        passages,
        index,
        excerpts,
        criteria,
    )
    return map_texts(text, searcher.leaks, _LEAKS_TYPE)


class _LeakSearcher(NamedTuple):
    """The items and search indexes for one benchmark part, sent to every task."""

    item_ids: list[int | None]
    words: Ragged
    answers: Ragged
    passages: Passages
    index: LatentIndex
    excerpts: ExcerptIndex
    criteria: Criteria

    def leaks(self, texts: Ragged) -> pa.Array:
        """Return the best match per leaked item for each text."""
        words = normalized_word_fingerprints(texts)
        matches = [
            (evidence, cosine, doc_idx, item_idx, start)
            for (doc_idx, item_idx, start), cosine in self._candidates(words).items()
            if self.criteria.are_met(
                evidence := self._evidence(words[doc_idx], item_idx, start)
            )
        ]
        best_matches: list[dict[int, dict]] = [{} for _ in range(len(texts))]
        for evidence, cosine, doc_idx, item_idx, start in sorted(matches):
            match_fields = {
                "cosine": cosine,
                "item_id": self.item_ids[item_idx],
                "word": max(start, 0),
            }
            best_matches[doc_idx][item_idx] = evidence._asdict() | match_fields
        return pa.array([list(doc_matches.values()) for doc_matches in best_matches])

    def _candidates(self, words: Ragged) -> dict[tuple[int, int, int], float]:
        """Return the highest cosine per (text, item, word offset at which an exact copy would start)."""
        passages, max_cosines = Passages.of(words), {}
        for query_id, match_id, cosine in self._passage_pairs(words, passages):
            start = int(passages.start[query_id] - self.passages.start[match_id])
            candidate = passages.text[query_id], self.passages.text[match_id], start
            max_cosines[candidate] = max(cosine, max_cosines.get(candidate, 0))
        return max_cosines

    def _passage_pairs(
        self, words: Ragged, passages: Passages
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query passage, benchmark passage, cosine) for latent matches and exact excerpt matches."""
        terms = passages.terms()
        yield from self.index.search(terms, self.criteria.min_cosine)
        for query_ids, match_ids in self.excerpts.search(words, passages):
            cosines = self.index.cosines(terms[query_ids], match_ids)
            yield from zip(query_ids.tolist(), match_ids.tolist(), cosines.tolist())

    def _evidence(self, doc_words: np.ndarray, item_idx: int, start: int) -> Evidence:
        item_words = self.words[item_idx]
        answer = self.answers[item_idx]
        # Widen the span because a paraphrase may be longer or reordered.
        margin = 2 * STRIDE + len(item_words) // 2 + len(answer)
        span = doc_words[max(start - margin, 0) : start + len(item_words) + margin]
        answer = answer if len(answer) else item_words[-CLOSING_WORDS:]
        return compute_evidence(item_words, answer, span, self.index.space.idf)
