"""End-to-end jobs and reports, each a DataFrame plan over the service's tables."""
