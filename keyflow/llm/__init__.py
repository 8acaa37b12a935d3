"""Operators for preparing training text: deduplication, decontamination,
scoring, extraction and tokenisation of document tables.

Every operator takes DataFrames and column names and returns a DataFrame. The
module of each operator also holds the job that applies it to the tables of a
folder.
"""
