"""Test token counts, token IDs and token files against the reference tokenizer libraries."""

import base64
import hashlib
import io
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit, size
from tokenizers import Tokenizer

from starload.llm import reports
from starload.llm.arrays import Ragged
from starload.llm.tokens import library
from starload.llm.tokens.byte_bpe import decode_ids, encode_texts
from starload.llm.tokens.counts import count_tokens
from starload.llm.tokens.files import read_token_files, write_token_files
from starload.llm.tokens.pretokens import SPLIT_PATTERN, pretokenize, tokenizer_file
from starload.llm.tokens.seekable import CorruptFileError, FrameReader, FrameWriter
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, random_text, table
from tests.support import assert_rows, data_dir, get_executed_plan

DEFINITION, RANKS = map(
    tokenizer_file, (reports.TOKENIZER_DEFINITION, reports.TOKENIZER_RANKS)
)
EDGE_CASE_FRAGMENTS = [
    *"ab1'''stlr!   \n\t\x1c\xa0\x85\u2003\u3000é©東²",
    "ll",
    "ve",
    "<|endoftext|>",
]


def sample_texts() -> list[str | None]:
    rng = random.Random(1)
    fuzz_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(80)))
        for _ in range(150)
    ]
    code_points = (
        code_point
        for code_point in range(0, 0x34000, 23)
        if not 0xD800 <= code_point < 0xE000
    )
    all_planes = "'s ".join(map(chr, code_points))
    return [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        all_planes,
        "we'",
        "ll",
        random_text(rng, 20_000),
    ]


def reference_token_ids(texts, definition=DEFINITION) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(definition)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def load_tiktoken_encoding(rank_file=RANKS) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        max_size=4,
    )
)
def test_pretokenize_matches_split_pattern(texts):
    pretokens, codes = pretokenize(Ragged.from_bytes([text.encode() for text in texts]))
    decoded = [pretoken.decode() for pretoken in pretokens.as_bytes()]
    for i, text in enumerate(texts):
        assert [decoded[code] for code in codes[i]] == regex.findall(
            SPLIT_PATTERN, text
        )


def test_token_counts_match_reference_tokenizer(spark):
    texts = sample_texts()
    docs = make_documents(spark, enumerate(texts)).withColumn("n_tokens", lit("stale"))
    assert_rows(
        count_tokens(docs, DEFINITION).drop("text"),
        enumerate(map(len, reference_token_ids(texts))),
    )


def test_count_tokens_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_documents(spark, []), tokenizer_file("word_bpe_49k.json"))


@pytest.mark.parametrize(
    "rank_file", [RANKS, tokenizer_file("byte_bpe_multi_50k.tiktoken")]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, rank_file):
    rows = [*enumerate(sample_texts()), (None, "no id"), (3, "a")]
    docs = make_documents(spark, rows).withColumns(
        {"block": lit(7), "IDS": lit(0), "a.b": lit("kept")}
    )
    result_df = decode_ids(encode_texts(docs, rank_file, block_bytes=20_000), rank_file)
    encode = load_tiktoken_encoding(rank_file).encode_ordinary
    assert result_df.columns == ["doc_id", "text", "block", "a.b", "ids", "decoded"]
    assert_rows(
        result_df,
        [
            (*row, 7, "kept", encode(row[1] or ""), (row[1] or "").encode())
            for row in rows
        ],
    )


def test_encode_scans_and_shuffles_texts_once(spark):
    docs = reports.read_table(spark, data_dir("sf0.001"), "documents")
    plan = get_executed_plan(encode_texts(docs, RANKS).select(size("ids")))
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_decode_accepts_null_arrays_and_rejects_unknown_ids(spark):
    assert_rows(
        decode_ids(spark.sql("SELECT CAST(NULL AS ARRAY<INT>) AS ids"), RANKS),
        [(None, b"")],
    )
    with pytest.raises(PythonException, match="out of bounds"):
        decode_ids(spark.sql("SELECT array(1, 60000) AS ids"), RANKS).collect()


def test_pretoken_caching_and_eviction_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(library, "_TEXT_AT_ONCE", 3_000)
    monkeypatch.setattr(library, "_REMEMBERED_BYTES", 10_000)
    texts = [row["text"] for row in table("documents")[:60]] + ["<|endoftext|>", ""]
    batches = library.LibraryEncoder(DEFINITION).load()(
        Ragged.from_bytes([text.encode() for text in texts])
    )
    assert [
        ids for batch in batches for ids in batch.to_lists().to_pylist()
    ] == reference_token_ids(texts)


def build_seekable_file(payloads: list[bytes]) -> bytes:
    stream = io.BytesIO()
    writer = FrameWriter(stream)
    for payload in payloads:
        writer.add(payload)
    writer.finish()
    return stream.getvalue()


def test_seekable_file_supports_random_access_and_standard_zstd_decoding():
    payloads = [b"one" * 50, b"", b"three"]
    file_bytes = build_seekable_file(payloads)
    reader = FrameReader(io.BytesIO(file_bytes))
    assert [reader.frame(i) for i in (2, 0, 1)] == [b"three", b"one" * 50, b""]
    stream_reader = zstandard.ZstdDecompressor().stream_reader(
        file_bytes, read_across_frames=True
    )
    assert stream_reader.read() == b"".join(payloads)


def test_corruption_is_detected_and_other_frames_stay_readable():
    # The corruption is synthetic.
    file_bytes = build_seekable_file([b"first", b"second"])
    reader = FrameReader(io.BytesIO(file_bytes.replace(b"first", b"worst")))
    assert reader.frame(1) == b"second"
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.frame(0)
    for truncated in (file_bytes[:-1], file_bytes[:3], file_bytes[-12:]):
        with pytest.raises(CorruptFileError):
            FrameReader(io.BytesIO(truncated))


@pytest.mark.parametrize(
    ("name", "end_id"), [("byte_bpe_50k.json", 2), ("word_bpe_49k.json", 70_000)]
)
def test_token_files_store_ids_in_document_order(spark, tmp_path, name, end_id):
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(sample_texts())]
    docs = make_documents(spark, random.Random(2).sample(rows, len(rows)))
    output_dir = str(tmp_path / "my tokens")
    docs = docs.withColumn("file", lit(1))
    write_token_files(
        docs, output_dir, tokenizer_file(name), end_id, text_bytes_per_file=50_000
    )

    token_ids = [
        [*ids, end_id]
        for ids in reference_token_ids((text for _, text in rows), tokenizer_file(name))
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    assert len(list(Path(output_dir, "data").iterdir())) > 2
    assert_rows(
        read_token_files(spark, output_dir),
        zip((doc_id for doc_id, _ in rows), offsets, token_ids),
    )


def test_reads_only_requested_documents_and_ignores_orphan_files(spark, tmp_path):
    texts = ["alpha beta", "gamma delta", "epsilon"]
    write_token_files(
        make_documents(spark, enumerate(texts)), str(tmp_path), DEFINITION, 2
    )
    first_ids, second_ids, _ = reference_token_ids(texts)
    # Simulate a corrupt frame and a partial file left by a lost task.
    (file,) = (tmp_path / "data").iterdir()
    file.write_bytes(
        file.read_bytes().replace(
            np.array(first_ids, "<u2").tobytes(), bytes(2 * len(first_ids))
        )
    )
    (tmp_path / "data" / "tokens-00000000-lost.zst").write_bytes(b"half a file")

    requested_df = make_documents(spark, [(1, None), (1, None), (99, None)])
    assert_rows(
        read_token_files(spark, str(tmp_path), requested_df),
        [(1, len(first_ids) + 1, [*second_ids, 2])],
    )
    with pytest.raises(PythonException, match="wrong checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_token_reports_cover_every_document(spark):
    input_dir = data_dir("sf0.001")
    rows = sorted((row["doc_id"], row["text"]) for row in table("documents"))
    expected_counts = []
    expected_round_trips = []
    expected_stored = []
    offset = 0
    for (doc_id, text), ids in zip(rows, reference_token_ids(text for _, text in rows)):
        packed = np.array([*ids, 2], "<u4").tobytes()
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (packed[:-4], text.encode())
        )
        expected_counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 512))
        expected_round_trips.append((doc_id, len(ids), *digests))
        expected_stored.append((doc_id, offset, len(ids) + 1, zlib.crc32(packed)))
        offset += len(ids) + 1
    assert_rows(reports.token_counts(spark, input_dir), expected_counts)
    assert_rows(reports.token_round_trip(spark, input_dir), expected_round_trips)
    assert_rows(reports.stored_tokens(spark, input_dir), expected_stored)
