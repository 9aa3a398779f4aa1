"""Operators for preparing text corpora for language-model training.

Each module holds one operator as a plain ``DataFrame -> DataFrame`` function;
``jobs`` applies them to the tables of a folder. Nothing else in the package
depends on this one.
"""
