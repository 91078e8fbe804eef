"""Toxic span tagging with a conditional random field (CRF), and span-based document scoring.

``features`` extracts token features, ``labelling`` derives token labels from document labels,
``crf`` implements the tagger, and ``model`` fits it on a sample and applies it to a DataFrame.
"""
