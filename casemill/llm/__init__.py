"""Prepare a text corpus for training language models: identify, filter, deduplicate, score and tokenize it.

Document operators read the `doc_id` and `text` columns. All other columns are ignored or passed through unchanged,
regardless of name. Null text is treated as empty, and a null ID is treated as a regular ID. Text is never truncated,
and an empty input produces an empty result with the usual output schema.
"""
