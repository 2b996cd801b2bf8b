"""Operators that prepare text corpora for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless an operator documents
otherwise, null text is treated as empty, words are delimited by ASCII whitespace, and other columns
are not read, so they cannot cause name collisions. Nothing else in the library depends on this
package.
"""
