"""Operations on text corpora and embeddings for preparing language-model training data.

Each module holds one operation as a function over DataFrames.  Nothing else in
the library depends on this package.
"""
