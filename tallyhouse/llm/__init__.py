"""Operators that turn a crawl or a corpus into training data for language models.

Most take ``docs``, a DataFrame with an integer ``doc_id`` and a ``text`` column. They share these conventions:

* Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Input text is never truncated.
* IDs may be null or duplicated. Reports have one row per input row, including duplicates.
* Other columns are never read, regardless of their names. Filters pass them through unchanged, and reports omit them.
* Empty input produces an empty result with the usual schema.

The rest of the library does not depend on this package.
"""
