"""Operators that prepare text corpora for training language models.

All operators follow these conventions unless their docstrings state otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Duplicate rows count as separate documents. A null id is treated like any other id.
- Empty input produces an empty result with the usual schema.
- Columns that an operator does not reference never affect its result. An added column replaces
  any input column with the same name.

Nothing else in the library imports this package.
"""
