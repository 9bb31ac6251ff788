"""DataFrame operators: page ingestion, the practice join, the link and its reports."""
