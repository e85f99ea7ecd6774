"""Jobs composed from the operators: validation, ingest, reports, analytics."""
