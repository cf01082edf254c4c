"""Preparation of language-model training data: language, duplicates, leaks, packing.

Each module holds one operator on DataFrames; :mod:`panelcast.llm.queries` applies
them to the tables of a corpus folder. Nothing else in the library depends on this
package.
"""
