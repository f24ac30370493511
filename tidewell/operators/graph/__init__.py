"""Graph metrics implemented with joins and aggregations."""
