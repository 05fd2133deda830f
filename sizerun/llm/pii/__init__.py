"""PII detection in documents, using strict patterns and a trained tagger for irregular formats."""
