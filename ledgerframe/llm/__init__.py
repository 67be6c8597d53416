"""Training-data preparation: filters, deduplication, tokenization and archives over document tables.

Each module holds one operator as DataFrame functions; ``queries`` applies them to stored
tables. Documents have a ``doc_id`` and a ``text``; any further columns are left alone.
"""
