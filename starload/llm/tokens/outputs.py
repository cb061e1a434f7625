"""Output formats for operators that produce token ids.

Outputs are computed in the task that holds the ids, which avoids passing them through Spark to another task.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starload.llm.arrays import Ragged
from starload.llm.tokens.vocabularies import read_rank_file


class OutputColumn(NamedTuple):
    """A column's DDL definition and the function that computes it from lists of token ids."""

    column: str
    compute: Callable[[Ragged], pa.Array]


IDS = OutputColumn("ids array<int>", lambda ids: ids.astype(np.int32).to_lists())
"""Token ids as an integer array."""

PACKED_IDS = OutputColumn(
    "packed_ids binary", lambda ids: ids.astype("<u4").to_binary()
)
"""Token ids packed as little-endian uint32, the layout that training code memory-maps."""


def decoded_bytes(rank_file: str) -> OutputColumn:
    """Return a ``decoded`` column that maps token ids to their bytes. Unknown ids raise an error.

    The lookup table is only as large as the vocabulary, so it is sent to every task and token order is preserved.
    """
    token_bytes = Ragged.from_bytes(read_rank_file(rank_file))
    return OutputColumn(
        "decoded binary", lambda ids: ids.expand(token_bytes).to_binary()
    )


def outputs_ddl(outputs: Sequence[OutputColumn]) -> str:
    """Return the DDL schema string for the output columns."""
    return ", ".join(output.column for output in outputs)


def build_outputs(
    outputs: Sequence[OutputColumn], batches: Iterable[Ragged]
) -> list[pa.ChunkedArray]:
    """Compute the output columns for consecutive batches of documents."""
    batch_outputs = ([output.compute(ids) for output in outputs] for ids in batches)
    return [pa.chunked_array(chunks) for chunks in zip(*batch_outputs)]
