"""Token counting without materializing token ids."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starload.llm.arrays import Ragged
from starload.llm.frames import CHUNK_BYTES, map_texts
from starload.llm.tokens.merging import merge_pairs
from starload.llm.tokens.pretokens import pretokenize
from starload.llm.tokens.vocabularies import merge_rules_from_definition

# Bytes of text per batch. BPE merges run once per distinct pre-token in each batch.
_SHARED_BYTES = 20 << 20


def count_tokens(
    docs: DataFrame, definition_file: str, text_col: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column matching the ``tokenizers`` library's count for a byte-level BPE definition.

    A pre-token's token count is its byte length minus the number of merges applied. A special token in the
    text counts as one token; none are added. Null and empty texts have 0 tokens. No shuffle is required.
    """
    definition = json.loads(Path(definition_file).read_bytes())
    merge_rules = merge_rules_from_definition(definition)
    special_tokens = {
        token["content"].encode() for token in definition.get("added_tokens", ())
    }

    def count_in_pretoken(pretoken: bytes) -> int:
        return (
            1
            if pretoken in special_tokens
            else len(pretoken) - merge_pairs(pretoken, merge_rules)[1]
        )

    def count_batch(texts: Ragged) -> pa.Array:
        pretokens, codes = pretokenize(texts, list(special_tokens))
        tokens_per_pretoken = np.fromiter(
            map(count_in_pretoken, pretokens.as_bytes()), np.int32
        )
        totals = [
            chunk.sums(tokens_per_pretoken[chunk.values])
            for chunk in codes.portions(CHUNK_BYTES)
        ]
        return pa.array(np.concatenate(totals))

    return docs.withColumn(
        "n_tokens", map_texts(col(text_col), count_batch, "bigint", _SHARED_BYTES)
    )
