"""Preparing text corpora for language-model training.

Quality rules, language identification, secret scanning, near and substring
de-duplication, toxicity scoring, language-model scoring, tokenising and
packing. Every operator takes DataFrames with a ``text`` column and keeps all
heavy work in Spark tasks; ``jobs`` applies each one to a folder of tables.
"""
