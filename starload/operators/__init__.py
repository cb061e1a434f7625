"""General-purpose, skew-resistant DataFrame operators that keep hot keys from overloading a single task."""
