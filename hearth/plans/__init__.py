"""End-to-end plans: the medallion pipelines and the named query catalog."""
