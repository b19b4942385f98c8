"""DataFrame-to-DataFrame operators: warehouse models, metrics, checks and event work."""
