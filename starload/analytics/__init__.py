"""Summary tables and reports. Transactions are aggregated before they are ranked or joined to consumers."""
