"""Operators that prepare text for language-model training, one module each.

Every operator takes DataFrames and parameters and returns a DataFrame. ``queries`` holds
ready-made runs of the operators over a folder of ``<table>.parquet`` files.
"""
