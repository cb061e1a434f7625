"""Encoding with the ``tokenizers`` library inside a task."""

import codecs
import json
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from starload.llm.arrays import Ragged
from starload.llm.frames import CHUNK_BYTES, release_memory
from starload.llm.tokens.pretokens import pretokenize
from starload.llm.tokens.vocabularies import BYTES_TO_UNICODE, is_plain_byte_level

_TEXT_AT_ONCE = 12 << 20
# A task starts afresh when the pre-tokens that it remembers have grown to this size.
_REMEMBERED_BYTES = 8 << 20


class LibraryEncoder:
    """A tokenizer definition that can travel to tasks. It adds, truncates and pads nothing.

    For plain byte-level BPE, the library's model sees only distinct pre-tokens. Other kinds get whole texts.
    """

    def __init__(self, definition_file: str):
        self._definition = Path(definition_file).read_text(encoding="utf-8")
        self._is_plain = is_plain_byte_level(json.loads(self._definition))
        self.largest_id = max(Tokenizer.from_str(self._definition).get_vocab().values())

    def load(self) -> Callable[[Ragged], Iterator[Ragged]]:
        """A function from texts to their ids, which it gives in consecutive portions."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def ids_of(text: bytes) -> list[int]:
            return tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids

        def by_text(texts: Ragged) -> Iterator[Ragged]:
            for some in texts.portions(CHUNK_BYTES):
                yield Ragged.from_integers(map(ids_of, some.as_bytes()))

        return _CachingPretokenEncoder(tokenizer).encode if self._is_plain else by_text


class _CachingPretokenEncoder:
    """Remembers the ids of the pre-tokens that it has seen."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenize = tokenizer.model.tokenize
        added = tokenizer.get_added_tokens_decoder()
        self._special = {
            token.content.encode(): [number] for number, token in added.items()
        }
        self._forget()

    def encode(self, texts: Ragged) -> Iterator[Ragged]:
        for portion in texts.portions(_TEXT_AT_ONCE):
            pieces, codes = pretokenize(portion, list(self._special))
            ids = self._ids_of(pieces)
            release_memory()
            yield from (some.expand(ids) for some in codes.portions(CHUNK_BYTES // 4))

    def _ids_of(self, pieces: Ragged) -> Ragged:
        if len(self._pieces.values) > _REMEMBERED_BYTES:
            self._forget()
        known = len(self._pieces)
        self._pieces, codes = self._pieces.followed_by(pieces).distinct()
        new = self._pieces.take(np.arange(known, len(self._pieces)))
        spelled, _ = codecs.charmap_decode(
            new.values, "strict", "".join(BYTES_TO_UNICODE)
        )
        found = (
            self._tokenize(spelled[start:end])
            for start, end in pairwise(new.offsets.data)
        )
        ids = ([token.id for token in tokens] for tokens in found)
        self._ids = self._ids.followed_by(Ragged.from_integers(ids))
        return self._ids.take(codes[known:])

    def _forget(self) -> None:
        self._pieces = Ragged.from_bytes(list(self._special))
        self._ids = Ragged.from_integers(self._special.values())
