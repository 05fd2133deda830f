"""Operators that turn crawled text into training data for language models.

| Module | Purpose |
| --- | --- |
| `html` | Extract the main text of web pages |
| `host_quality` | Filter out low-quality documents and hosts that mostly publish them |
| `pii` | Detect personal data and secrets |
| `licenses` | Detect license notices |
| `exact_dedup`, `near_dedup`, `substring_dedup` | Remove exact, near and substring duplicates |
| `mixing` | Reweight sources and sample a training mix |
| `tokens` | Tokenize text and store the token IDs compactly |

A *documents* table has `doc_id` and `text` columns. All operators treat null text as empty and
each row as a separate document, even if its `doc_id` is null or duplicated. Reports ignore other
columns, and filters pass them through unchanged, whatever their names. Empty input produces empty
output.
"""
