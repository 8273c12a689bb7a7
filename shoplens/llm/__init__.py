"""Preparing text for language-model training: one module per operator.

Every operator takes and returns DataFrames, works on whole texts, keeps every row and
says in its docstring what nulls, empty texts and repeated rows give.  ``jobs`` applies
the operators to the tables of a data folder.
"""
