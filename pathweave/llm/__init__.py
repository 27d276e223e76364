"""Preparing text corpora for training language models.

Each module holds one operator over tables of documents or web pages: secret
scanning, source mixing, benchmark decontamination, line and near-duplicate
removal, main-text extraction, quality scoring and rules, license scanning
and language-model scoring.  ``queries`` applies them to landed tables.
"""
