"""Byte-level BPE that encodes each distinct pre-token in the corpus only once.

1. Each block of documents is split into pre-tokens, which are deduplicated within the block. Their
   positions stay local to the block.
2. A shuffle co-locates identical pre-tokens from all blocks, and each is encoded once.
3. The token ids are joined back to the blocks and expanded to the original pre-token positions.

This avoids skew: even a very frequent word is shuffled once per block, not once per occurrence.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from starload.llm.arrays import Ragged
from starload.llm.blocks import Block, Blocks
from starload.llm.lookups import MESSAGE_SCHEMA, ShardRouter, answer, lists_in
from starload.llm.tokens.merging import REMOVED_SYMBOL, merge_pairs
from starload.llm.tokens.outputs import (
    IDS,
    OutputColumn,
    outputs_ddl,
    decoded_bytes,
    build_outputs,
)
from starload.llm.tokens.pretokens import pretokenize
from starload.llm.tokens.vocabularies import read_rank_file, merge_rules_from_ranks
from starload.llm.words import Words

_IDS_PER_BATCH = 1 << 18


def encode_texts(
    docs: DataFrame,
    rank_file: str,
    outputs: Sequence[OutputColumn] = (IDS,),
    text_col: str = "text",
    block_bytes: int = 12 << 20,
) -> DataFrame:
    """Tokenize each text using a ``.tiktoken`` rank file, without special tokens, and add the ``outputs``.

    Null and empty texts produce an empty list. Larger blocks shuffle fewer pre-tokens but use more memory.
    """
    tokens = read_rank_file(rank_file)
    merge_rules = merge_rules_from_ranks(tokens)
    token_to_id = {token: rank for rank, token in enumerate(tokens)}
    id_type = np.min_scalar_type(len(tokens))
    blocks = Blocks.shuffled(docs, text_col, block_bytes)
    shards = blocks.shards(-(-block_bytes // 4))

    def pretokenize_block(block: Block) -> tuple[Ragged, Ragged, ShardRouter]:
        pretokens, codes = pretokenize(block.texts)
        as_words = Words(
            pretokens.values,
            pretokens.offsets[:-1],
            pretokens.lengths,
            np.array([0, len(pretokens)]),
        )
        router = ShardRouter(block.number, as_words.fingerprints().values, shards)
        return pretokens, codes, router

    def build_requests(block: Block) -> list:
        pretokens, _, router = pretokenize_block(block)
        return router.parcels(lists=pretokens)

    def encode_pretoken(pretoken: bytes) -> list[int]:
        symbols = (
            [token_to_id[pretoken]]
            if pretoken in token_to_id
            else merge_pairs(pretoken, merge_rules)[0]
        )
        return [symbol for symbol in symbols if symbol != REMOVED_SYMBOL]

    def encode_shard(requests: pa.Table) -> Ragged:
        pretokens, codes = lists_in(requests).distinct()
        return Ragged.from_integers(
            map(encode_pretoken, pretokens.as_bytes()), id_type
        ).take(codes)

    def reassemble(block: Block, responses: pa.Table) -> list:
        _, codes, router = pretokenize_block(block)
        ids = router.lists(responses, id_type)
        return build_outputs(
            outputs, (chunk.expand(ids) for chunk in codes.portions(_IDS_PER_BATCH))
        )

    encoded = answer(blocks.map(build_requests, MESSAGE_SCHEMA), encode_shard)
    return blocks.annotate(reassemble, outputs_ddl(outputs), encoded)


def decode_ids(docs: DataFrame, rank_file: str, ids_col: str = "ids") -> DataFrame:
    """Decode each list of token ids into a binary ``decoded`` column, without a shuffle.

    The result is valid UTF-8 if the list encodes a complete text. A null list decodes to empty bytes.
    """
    outputs = [decoded_bytes(rank_file)]

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        (texts,) = build_outputs(
            outputs, Ragged.from_lists(id_lists).portions(_IDS_PER_BATCH)
        )
        return texts.combine_chunks().cast(pa.binary())

    return docs.withColumn("decoded", arrow_udf(decode_batch, "binary")(ids_col))
