"""Preparing text corpora for language-model training.

Each module holds one operator over plain DataFrames (toxicity grades,
n-gram scoring, token counts, language identification, near-duplicate
embeddings and texts, benchmark decontamination, source mixing, page
rendering, licence scans, manifests, repetitions and nearest neighbours).  ``queries`` applies each of them to the
tables of a folder.
"""
