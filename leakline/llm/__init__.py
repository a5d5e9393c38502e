"""Operators that prepare large text collections for language-model training.

Each module holds one operator over a DataFrame of documents (or vectors):
``vector_search``, ``license_scan``, ``quality_classifier``, ``sql_bpe``,
``near_duplicates``, ``quality_rules``, ``packing``, ``token_store``,
``language_id``, ``toxicity``, ``hard_negatives``, ``embedding_duplicates`` and
``phrase_mining``.  ``queries`` applies them to a folder of
tables.  Nothing outside this subpackage imports it.
"""
