"""Split texts into pre-tokens, the units that byte-level BPE encodes independently.

Pre-tokens are the matches of ``SPLIT_PATTERN``. Each boundary depends only on the neighbouring
characters, so all boundaries are found with vectorized comparisons of character classes.
"""

import os
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from starload.llm.arrays import Ragged, change_mask, lengths_to_offsets, ranges
from starload.llm.frames import CHUNK_BYTES
from starload.llm.words import BYTE_MASKS, sliding_uint64

# The split pattern used by the public byte-level vocabularies, and the contractions it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
_ASCII_CLASSES = bytes(
    _LETTER * byte.isalpha() + _NUMBER * byte.isdigit() + _SPACE * byte.isspace()
    for byte in map(int.to_bytes, range(256))
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pretokenize(
    texts: Ragged, special_tokens: Sequence[bytes] = ()
) -> tuple[Ragged, Ragged]:
    """Return the distinct pre-tokens and each text as indices into them. Special tokens are not split."""
    pretokens, counts = [], []
    for batch in texts.portions(CHUNK_BYTES):
        boundaries = _cuts(batch, special_tokens)
        pretokens.append(Ragged(batch.values, boundaries).to_binary().cast(pa.binary()))
        counts.append(np.diff(np.searchsorted(boundaries, batch.offsets)))
    encoded = pa.chunked_array(pretokens).dictionary_encode()
    pretokens.clear()
    encoded = encoded.combine_chunks()
    indices = Ragged(
        encoded.indices.to_numpy(), lengths_to_offsets(np.concatenate(counts))
    )
    return Ragged.from_binary(encoded.dictionary), indices


def _cuts(texts: Ragged, special_tokens: Sequence[bytes]) -> np.ndarray:
    """Return the starting byte offset of each pre-token, followed by the end offset."""
    content = texts.values
    special_starts, special_ends = _special_token_spans(texts, special_tokens)
    # Pattern matching restarts at every text and special token boundary.
    is_restart = np.zeros(len(content) + 1, bool)
    is_restart[np.r_[texts.offsets, special_starts, special_ends]] = True

    is_char_start = ((content & 0xC0) != 0x80) | is_restart[:-1]
    char_class = _character_classes(content)[is_char_start]
    first_byte = content[is_char_start]
    is_segment_start = is_restart[:-1][is_char_start]
    is_whitespace = char_class == _SPACE
    is_pretoken_start = change_mask(char_class)
    # Split off the last whitespace character before non-whitespace. A plain space prefixes the next pre-token.
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_segment_start[1:]
    is_pretoken_start[:-1] |= is_last_whitespace
    is_pretoken_start[1:] &= ~(is_last_whitespace & (first_byte[:-1] == 0x20))
    is_boundary = is_restart.copy()
    is_boundary[:-1][is_char_start] = is_pretoken_start | is_segment_start

    apostrophes = np.flatnonzero(is_boundary[:-1] & (content == ord("'")))
    lookahead = sliding_uint64(content)[apostrophes]
    segment_ends = np.flatnonzero(is_restart)
    remaining_bytes = (
        segment_ends[np.searchsorted(segment_ends, apostrophes, "right")] - apostrophes
    )
    for contraction in _CONTRACTIONS:
        is_match = lookahead & BYTE_MASKS[len(contraction)] == int.from_bytes(
            contraction, "little"
        )
        match_starts = apostrophes[is_match & (remaining_bytes >= len(contraction))]
        is_boundary[match_starts + 1], is_boundary[match_starts + len(contraction)] = (
            False,
            True,
        )
    is_boundary[ranges(special_starts + 1, special_ends - special_starts - 1)] = False
    return np.flatnonzero(is_boundary)


def _character_classes(content: np.ndarray) -> np.ndarray:
    """Return the class of the character starting at each byte.

    The tokenizer library classifies non-ASCII characters, because Unicode versions differ on what is a letter.
    """
    classes = np.frombuffer(bytearray(content).translate(_ASCII_CLASSES), np.uint8)
    multibyte_starts = np.flatnonzero(content >= 0xC0)
    lengths = (
        2 + (content[multibyte_starts] >= 0xE0) + (content[multibyte_starts] >= 0xF0)
    )
    sequences, inverse = np.unique(
        sliding_uint64(content)[multibyte_starts] & BYTE_MASKS[lengths],
        return_inverse=True,
    )
    chars = [
        sequence.decode(errors="replace")[0]
        for sequence in sequences.view("S8").tolist()
    ]
    multibyte_classes = np.full(len(chars), _OTHER, np.uint8)
    for char_class, pattern in _CLASS_PATTERNS.items():
        members = set(
            normalizers.Replace(Regex(f"[^{pattern}]"), "").normalize_str(
                "".join(chars)
            )
        )
        multibyte_classes[[char in members for char in chars]] = char_class
    classes[multibyte_starts] = multibyte_classes[inverse]
    return classes


def _special_token_spans(texts: Ragged, special_tokens: Sequence[bytes]) -> np.ndarray:
    content, spans = texts.values.tobytes(), []
    if any(token in content for token in special_tokens):
        find_matches = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        ).finditer
        for start, end in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()):
            spans += [match.span() for match in find_matches(content, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2).T
