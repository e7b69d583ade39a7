"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and token files.

Operators read only the columns they require, such as `doc_id` and `text`, so extra input columns never cause name
collisions. Operators that filter or mix documents preserve the input columns.
"""
