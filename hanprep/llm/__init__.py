"""Operators that prepare text corpora, vectors and chats for language-model training.

Each module holds one operator with a general interface, and a job of
``(spark, base_dir)`` that applies it to a whole stored table:

* ``quality``: text quality from compressed sizes under two dictionaries
* ``near_duplicates``: classes of near-copied texts from dart MinHash signatures
* ``passages``: passages repeated across documents, found by chaining shared seeds
* ``mixing``: documents sampled per source to target shares
* ``subwords``: exact SentencePiece encoding and decoding
* ``language``: language of a text by prediction by partial matching
* ``token_files``: token ids in ordered Parquet files
* ``reply_trees``: reply trees formatted as conversations with a loss mask
* ``vector_groups``: near-duplicate vectors through an inverted multi-index
* ``top_vectors``: exact top-k inner products on a bit-sliced index
* ``licenses``: licences that texts name or quote, found by voting for diagonals
* ``periodic_runs``: stretches that repeat the same words, found by minimizers
* ``prefix_trie``: the tree of beginnings that conversations share
"""
