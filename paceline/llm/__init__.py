"""Operators that turn a text corpus into training data for language models.

Documents are rows with a ``doc_id`` and a ``text``. Unless an operator documents otherwise:

* a null text is treated as empty, and a null ``doc_id`` is treated as a regular id;
* each input row, including duplicates, produces one output row, so empty input gives empty output;
* other columns pass through, but an output column overwrites an input column of the same name;
* texts are loaded whole, and task memory scales with the longest text, not with the row count.
"""
