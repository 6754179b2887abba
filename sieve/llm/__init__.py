"""Operators that prepare text corpora for language-model training.

Each module holds one operator and its jobs; a job is a function of
``(spark, folder)`` that applies the operator to the whole table it is made
for. Nothing else in the library imports this package.
"""
