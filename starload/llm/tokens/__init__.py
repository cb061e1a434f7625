"""Tokenization: token counts, token ids and token files."""
