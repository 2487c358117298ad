"""Multi-stage pipelines: source extraction, the nightly run, and publishing to a database."""
