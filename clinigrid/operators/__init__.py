"""DataFrame-to-DataFrame operators: mapping, validation, ingest, records, quality, retrieval, answering."""
