"""Operations on large text and embedding corpora for language-model training data.

Each module holds one operation on DataFrames; ``queries`` applies them to stored
tables, and ``corpus_pipeline`` at the repository top chains five of them.
"""
