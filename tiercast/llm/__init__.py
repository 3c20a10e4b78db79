"""Operators for preparing language-model training text with Spark.

Each module holds one operator as a function from DataFrame to DataFrame;
``queries`` applies them to the tables of a folder.
"""
