"""Preparation of text corpora for language-model training.

Each module holds one operator on documents, web pages or archives. The
operators take and return DataFrames; every `run_*` function takes
(spark, folder of the tables) and applies its operator to the whole table.
"""
