"""Operators that turn raw documents into training data for language models.

Each module holds one operator on Spark DataFrames; :mod:`stagehand.llm.queries`
applies them to whole tables.  Nothing else in the library imports this package.
"""
