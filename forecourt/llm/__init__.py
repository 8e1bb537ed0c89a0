"""Preparation of text for training language models.

Near-duplicate, toxicity and line filters, source mixing, packing, fingerprints, WARC
archives and chat formats. Each module holds one operator; ``jobs`` applies them to a
folder of tables.
"""
