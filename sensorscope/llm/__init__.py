"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents and returns a DataFrame.  It reads only the
id and text columns it is told about, so further columns, whatever their names, do no harm.
"""
