"""Detection of benchmark items that have leaked into the corpus."""
