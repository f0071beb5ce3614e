"""Operations for preparing text corpora as language-model training data.

Each module holds one operator with its general interface; ``queries`` applies
them to a folder of tables. Nothing else in the library imports this package.
"""
