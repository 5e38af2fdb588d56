"""Jobs over a tables directory: ingest, report, alerts and analytics."""
