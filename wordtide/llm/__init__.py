"""Corpus operators for preparing language-model training data.

Each module holds one operator over a table of documents (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``) or of embeddings, with a function of
``(spark, tables_dir)`` that applies it to a whole stored table:

* ``language_id``: language per word span and per document
* ``shingle_join``: near-duplicate documents by 5-word shingles
* ``personal_data``: personal data and the terms that give it away
* ``mixing``: sources mixed to target weights
* ``packing``: documents packed into training sequences
* ``language_model``: compact n-gram model and document scores
* ``secret_scan``: credentials in text
* ``repeats``: long byte strings that occur more than once
* ``code_search``: exact nearest binary codes
* ``vector_search``: approximate nearest vectors
* ``byte_pairs``: byte-pair token ids, shared passages encoded once
* ``conversations``: conversations brought back into proper turns
* ``whitening``: principal components and whitened vectors
"""
