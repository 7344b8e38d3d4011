"""Jobs built from the operators: staging, reports, ingest, history, audits, refresh."""
