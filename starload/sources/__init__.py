"""Readers for delimited feeds, JSON documents and relational databases."""
