"""Remove byte strings that occur more than once in the corpus, using distributed prefix doubling.

Suffixes are first ranked by a short prefix. Each step then pairs a position's rank with the rank at a later
offset, sorts the pairs in Spark, and reranks them, which doubles the prefix length (Manber and Myers,
1993). A suffix is discarded as soon as it is unique (Dementiev et al., 2008). The suffixes that remain when
the prefix length reaches the threshold are exactly the starts of the repeated strings.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starload.llm.arrays import Ragged, span_mask, merge_spans
from starload.llm.blocks import BLOCK_BYTES, Block, Blocks
from starload.llm.dedup.rank_runs import Runs, rank_pairs, rerank
from starload.llm.dedup.suffix_seeds import seed_ranks
from starload.llm.frames import checkpoint
from starload.storage.scratch import materialize_with_metrics, scratch_scope

_MAX_SEED_BYTES = 64
_RESULT_SCHEMA = (
    "n_bytes bigint, n_removed bigint, spans array<struct<start:bigint,end:bigint>>, "
    "kept_bytes binary, kept_text string"
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every UTF-8 byte within a substring of ``min_bytes`` bytes that also occurs at another position.

    Occurrences may be in the same document and may overlap, but never cross a document boundary. All are
    removed, so duplicate rows become empty unless shorter than ``min_bytes``. Null is treated as empty.

    Adds ``n_bytes``, ``n_removed``, the removed ``spans`` as half-open byte ranges, ``kept_bytes``, and
    ``kept_text``, which also drops partial UTF-8 characters left at span boundaries.
    """
    if min_bytes < 1:
        raise ValueError("a repeated string needs at least one byte")
    blocks = Blocks.stored(docs, text, block_bytes)
    prefix_length = min(-(-min_bytes // 4), _MAX_SEED_BYTES)
    runs = checkpoint(seed_ranks(blocks, prefix_length, min_bytes, block_bytes))
    while offset := min(prefix_length, min_bytes - prefix_length):
        with scratch_scope(docs.sparkSession):
            pairs, metrics = materialize_with_metrics(rank_pairs(runs, offset))
            runs = checkpoint(rerank(pairs))
        if not metrics["rows"]:
            break
        prefix_length += offset
    return blocks.annotate(
        lambda block, block_runs: _remove_spans(block, block_runs, min_bytes),
        _RESULT_SCHEMA,
        runs,
    )


def _remove_spans(block: Block, block_runs: pa.Table, min_bytes: int) -> list:
    texts = block.texts
    runs = Runs.from_table(block_runs)
    doc_starts = block.origin + texts.offsets + np.arange(len(texts) + 1)
    starts, ends = merge_spans(
        runs.position, runs.position + runs.length - 1 + min_bytes
    )
    doc_idx = np.searchsorted(doc_starts, starts, "right") - 1
    span_offsets = np.searchsorted(starts, doc_starts)
    starts = starts - doc_starts[doc_idx]
    ends = ends - doc_starts[doc_idx]
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    kept_bytes = texts.filter(
        ~span_mask(
            texts.offsets[doc_idx] + starts,
            texts.offsets[doc_idx] + ends,
            len(texts.values),
        )
    )
    return [
        texts.lengths,
        texts.lengths - kept_bytes.lengths,
        pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        kept_bytes.to_binary(),
        _decode_kept_text(texts, starts.tolist(), ends.tolist(), span_offsets.tolist()),
    ]


def _decode_kept_text(
    texts: Ragged, starts: list[int], ends: list[int], span_offsets: list[int]
) -> list[str]:
    kept_texts = []
    for content, (lo, hi) in zip(texts.as_bytes(), pairwise(span_offsets)):
        kept_ranges = zip([0, *ends[lo:hi]], [*starts[lo:hi], len(content)])
        kept_texts.append(
            "".join(
                content[start:stop].decode(errors="ignore")
                for start, stop in kept_ranges
            )
        )
    return kept_texts
