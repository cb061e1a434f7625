"""Incremental maintenance of stored data without full reloads. Every job is safe to interrupt and rerun."""
