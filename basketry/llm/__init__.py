"""Operations on text corpora for language-model training data.

Each module holds one operation on DataFrames; :mod:`basketry.llm.jobs` applies
them to the tables of a source folder. Nothing else in the library needs this
subpackage.
"""
