"""Text corpus preprocessing for language model training.

Each module implements one DataFrame operator, and `queries` applies them to a data directory.
Document operators require a string column `text`, and most also require an integer `doc_id`. Both
may contain duplicates or nulls. Other columns pass through unless an operator outputs a column
with the same name.
"""
