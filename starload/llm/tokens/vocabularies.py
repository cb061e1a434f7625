"""Load byte-level BPE vocabularies. They are read on the driver and serialized with the job's tasks."""

import base64
from collections.abc import Mapping
from pathlib import Path
from typing import Any

from starload.llm.tokens.merging import MergeRules

# Tokenizer definitions map printable bytes to the same code point, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_OTHER_BYTES = sorted(set(range(0x100)) - _PRINTABLE_BYTES)
BYTES_TO_UNICODE = [
    chr(n if n in _PRINTABLE_BYTES else 0x100 + _OTHER_BYTES.index(n))
    for n in range(0x100)
]

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def read_rank_file(path: str) -> list[bytes]:
    """Parse ``<base64 token> <rank>`` lines into token bytes indexed by id. Unused ids map to empty bytes."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    return [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)]


def merge_rules_from_ranks(tokens: list[bytes]) -> MergeRules:
    """Build a merge rule for every token pair that concatenates to a token, ranked by that token's id."""
    ids = {token: token_id for token_id, token in enumerate(tokens)}
    ranks = {
        ids[token[:split_pos]] << 32 | ids[token[split_pos:]]: token_id
        for token, token_id in ids.items()
        for split_pos in range(1, len(token))
        if token[:split_pos] in ids and token[split_pos:] in ids
    }
    return MergeRules(
        [ids[bytes([byte])] for byte in range(256)], ranks, list(range(len(tokens)))
    )


def is_plain_byte_level(definition: Mapping[str, Any]) -> bool:
    """Return whether a tokenizer definition only applies the standard split pattern and byte-pair merges."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens = definition.get("added_tokens", ())
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and "merges" in model
        and not any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS))
        and not any(
            token.get(option)
            for token in added_tokens
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        )
        and not any(
            char.isspace() for token in added_tokens for char in token["content"]
        )
    )


def merge_rules_from_definition(definition: Mapping[str, Any]) -> MergeRules:
    """Build merge rules from a plain byte-level definition, ranking merges in the order they are listed."""
    if not is_plain_byte_level(definition):
        raise ValueError("the tokenizer is not plain byte-level BPE")
    ids = definition["model"]["vocab"]
    merges = definition["model"]["merges"]
    pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
    return MergeRules(
        [ids[char] for char in BYTES_TO_UNICODE],
        {
            ids[left] << 32 | ids[right]: rank
            for rank, (left, right) in enumerate(pairs)
        },
        [ids[left + right] for left, right in pairs],
    )
