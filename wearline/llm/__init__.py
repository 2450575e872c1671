"""Operators that turn a raw text corpus into training data for language models.

*Documents* are rows with a ``doc_id`` and a ``text``. A *word* is a run of characters other than ASCII whitespace
(space and the control characters from tab to carriage return). Unless an operator documents otherwise:

- all input rows and columns are preserved, and an added column overwrites an existing one of the same name;
- null text is treated as an empty string, and an empty input table produces an empty output table;
- rows with a duplicate or null ``doc_id`` are distinguished by their text, and identical rows get identical results.
"""
