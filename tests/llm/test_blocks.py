import numpy as np
import pytest

from starload.llm.blocks import Block, Blocks
from starload.llm.lookups import MESSAGE_SCHEMA, ShardRouter, answer, lists_in
from starload.llm.words import mix64
from tests.llm.corpora import make_documents
from tests.support import assert_rows

OTHER_COLUMNS = [
    "TIMESTAMP '2023-03-12 03:30:00' AS seen",
    "TIMESTAMP_NTZ '2023-03-12 02:30:00' AS `local time`",
    "map('k', array(1.50, NULL)) AS content",
    "named_struct('a', DATE '0001-01-01', 'b', X'00FF') AS block",
    "NULL AS c0",
    "1 AS twice",
    "2 AS twice",
]


@pytest.mark.parametrize("cut", [Blocks.stored, Blocks.shuffled])
def test_annotate_preserves_columns_of_any_name_and_type(spark, cut):
    docs = make_documents(spark, [(1, "é"), (2, None)]).selectExpr("*", *OTHER_COLUMNS)
    annotated = cut(docs, "TEXT").annotate(
        lambda block: [block.texts.lengths], "size bigint"
    )
    assert annotated.dtypes == [*docs.dtypes, ("size", "bigint")]
    assert sorted(annotated.collect()) == [
        (*row, size) for row, size in zip(sorted(docs.collect()), (2, 0))
    ]


def test_lists_of_any_length_round_trip_through_shards(spark):
    texts = [
        "xyz"[length % 3] * length
        for length in (0, 1, 254, 255, 256, 510, 70_000, 0, 255)
    ]
    blocks = Blocks.stored(
        make_documents(spark, enumerate(texts)), "text", block_bytes=600
    )

    def make_router(block: Block) -> ShardRouter:
        return ShardRouter(block.number, mix64(block.texts.lengths), shards=3)

    def decode_replies(block: Block, replies) -> list:
        return [make_router(block).lists(replies, np.uint8).to_binary()]

    replies = answer(
        blocks.map(
            lambda block: make_router(block).parcels(lists=block.texts), MESSAGE_SCHEMA
        ),
        lists_in,
    )
    assert_rows(
        blocks.annotate(decode_replies, "text string", replies), enumerate(texts)
    )
