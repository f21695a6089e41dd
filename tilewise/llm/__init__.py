"""Operators that turn a web crawl into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise, null text is treated
as empty, text is never truncated, duplicate rows each produce a result, and empty input produces empty output.
Other columns are passed through, except that an output column replaces an input column of the same name.

Nothing else in the library depends on this subpackage.
"""
