"""Text normalization against blocklist evasion: mixed case, homoglyphs, leetspeak and invisible characters.

Accented letters are preserved because they distinguish words in many languages.
"""

import re
import string
import unicodedata

import numpy as np

# Map Cyrillic and Greek homoglyphs to the Latin letters they resemble.
_HOMOGLYPHS = str.maketrans(
    "авекмнорстухѕіјһԁԛԝαβεικορτυχνηγωΖΗΜΝΥ",
    "abekmhopctyxsijhdqwabeikoptuxvnywzhmny",
)
# Map leetspeak digits and symbols to letters. "l" also maps to "i", because "1" can stand for either.
_LEET_SUBSTITUTIONS = str.maketrans(
    "0134578@$!l",
    "oieastbasii",
)

_WORD_CHARACTERS = string.ascii_letters + string.digits + "@$!"
_ASCII_TABLE = "".join(
    char.lower() if char in _WORD_CHARACTERS else " " for char in map(chr, range(0x80))
)
_BYTE_TABLE = _ASCII_TABLE.translate(_LEET_SUBSTITUTIONS).encode() + bytes(
    range(0x80, 0x100)
)
_SYMBOL_PATTERN = re.compile(rb"[@$!]+")


def normalize_text(text: str) -> str:
    """Return the normalized words joined by single spaces, with a leading and a trailing space."""
    content = (text if text.isascii() else _normalize_non_ascii(text)).encode()
    if any(symbol in content for symbol in b"@$!"):
        content = _SYMBOL_PATTERN.sub(_keep_in_word_symbols, content)
    return b" ".join([b"", *content.translate(_BYTE_TABLE).split(), b""]).decode()


def _keep_in_word_symbols(signs: re.Match) -> bytes:
    """Treat symbols as leetspeak only before a letter or digit, and as punctuation elsewhere."""
    start, end = signs.span()
    if not signs.string[end : end + 1].isalnum() or b"!!" in signs[0]:
        return b" "
    return (
        signs[0] if signs.string[start - 1 : start].isalnum() else signs[0].lstrip(b"!")
    )


def _normalize_non_ascii(text: str) -> str:
    """Normalize non-ASCII characters, processing each distinct code point once."""
    code_points = np.frombuffer(
        unicodedata.normalize("NFKC", text).encode("utf-32-le"), np.int32
    ).copy()
    non_ascii_indices = np.flatnonzero(code_points >= 0x80)
    non_ascii = code_points[non_ascii_indices].tolist()
    replacements = {
        code_point: _normalize_char(chr(code_point)) for code_point in set(non_ascii)
    }
    code_points[non_ascii_indices] = [
        replacements[code_point] for code_point in non_ascii
    ]
    return (
        code_points[code_points >= 0].tobytes().decode("utf-32-le").replace("ß", "ss")
    )


def _normalize_char(char: str) -> int:
    """Return the replacement code point, or -1 to drop a leftover combining mark or invisible character."""
    category = unicodedata.category(char)
    if category in ("Mn", "Me", "Cf"):
        return -1
    if category[0] not in "LMN":
        return ord(" ")
    return ord(char.translate(_HOMOGLYPHS).lower()[0].translate(_HOMOGLYPHS))
