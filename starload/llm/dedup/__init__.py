"""Detection and removal of duplicate text in a corpus."""
