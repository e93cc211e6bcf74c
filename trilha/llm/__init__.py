"""Preparation of text corpora for training language models.

Each module holds one operator: quality rules, source mixing, repeated-passage
removal, main-text extraction, language identification, secret scanning, token
length statistics, similarity join, quotation linking, benchmark decontamination,
filter audits, reputation of web hosts and repetitive stretches.  ``jobs`` applies them to the tables of a data folder.
"""
