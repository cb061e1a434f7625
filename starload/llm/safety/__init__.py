"""Toxicity scoring for text."""
