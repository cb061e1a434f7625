"""Load plans: configured sources and targets, and the jobs that run them."""
