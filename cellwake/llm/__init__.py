"""Preparing text corpora for training language models.

=========================  =================================================================
``pseudonyms``             replace personal numbers, dates and addresses within their format
``language``               identify languages
``line_dedup``             delete later copies of repeated runs of lines
``main_text``              extract articles from web pages
``quality_classifier``     learn a quality score from few labels
``secret_scan``            find credentials
``tokenizer``              encode and decode with a SentencePiece model
``simhash``                group near duplicates
``decontamination``        find and remove benchmark passages
``quality_rules``          keep a ledger of failed rules, and apply policies to it
``prefix_trie``            find the openings that conversations share
``spelling``               group spelling variants under their usual form
``neighbours``             search embeddings for their nearest neighbours
=========================  =================================================================

Most operators take DataFrames with ``doc_id`` (an integer) and ``text``. All read only the columns
that they name, so other columns never clash with their work. ``queries`` applies them to a folder
of tables; ``kernels`` holds the array routines that run inside tasks.
"""
