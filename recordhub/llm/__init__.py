"""LLM training data preparation: convert, score, deduplicate, mix and pack a corpus.

The operators take *documents*: a DataFrame with an integer ``doc_id`` and a string ``text``.
*Words* are delimited by ASCII whitespace. Unless documented otherwise, null text is treated as
empty, text is never truncated, empty input produces empty output, and other columns pass through
unchanged, except that an output column replaces an input column of the same name.
"""
