"""Preparation of training text for language models: operators over documents, pages and vectors.

Each module holds one operator as a ``DataFrame -> DataFrame`` function with its own options;
``queries`` applies them to whole tables with production settings.
"""
