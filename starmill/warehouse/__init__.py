"""The star schema: table definitions, storage, incremental loads, corrections and backups."""
