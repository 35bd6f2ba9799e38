"""Operators that turn web pages and documents into training data for language models.

Each module implements one DataFrame-to-DataFrame operator, and ``jobs`` applies them to the tables
of a workspace. They share these conventions:

- A *word* is a maximal run of characters other than ASCII whitespace (space and codes 9 to 13).
- Ids are integers. The id and text column names are configurable.
- Other columns pass through when the output has one row per input row. A column added by an
  operator overwrites any input column of the same name.
- A task holds only a bounded slice of its partition in memory, or one document if that is larger.
"""
