"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames and the job that applies it to
a whole table:

    url_rules        allow and block rules over page addresses
    chat_format      conversations as marked-up text with a loss mask
    line_templates   recurring line templates dropped from documents
    decontaminate    benchmark passages found despite edits
    ngram_join       near duplicates by word n-grams
    phrase_dedup     passages of words that occur more than once
    language_id      a recurrent network over bytes that names the language
    byte_dedup       later copies of repeated byte strings
    exact_dedup      equal texts
    piece_tokens     subword pieces with their place in the original text
    set_sketch       near duplicates by sketches of their word pairs
    importance       documents drawn because they read like a target text set
    vector_codes     vectors coded by small codebooks

``textscan``, ``repeats``, ``blocks``, ``segments``, ``suffixes`` and ``components`` are shared helpers.
"""
