"""Text corpus preparation for language model training.

A *document DataFrame* has an integer ``doc_id`` column and a ``text`` column. Other columns pass
through unchanged regardless of name, except that an output column replaces an input column with
the same name.
"""
