"""Jobs built from the operators: reports, listings, audits, maintenance, feed ingest, exports."""
