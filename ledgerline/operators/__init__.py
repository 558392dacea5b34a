"""DataFrame-to-DataFrame operators: dedupe, curation, reports, checks and views."""
