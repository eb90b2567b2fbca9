"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and column names and returns a DataFrame. Models
are trained here on labelled documents; vocabularies of tokenizers are read from
a path the caller names. Nothing else in the library imports this package.
"""
