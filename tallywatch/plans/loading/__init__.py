"""Jobs that load, audit, ingest and correct transactions."""
