"""The retail data mart: consumers, their children, and store and online transactions."""
