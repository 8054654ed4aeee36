"""Corpus preparation for language models: operators over tables of documents.

Each module holds one operator with its own general interface; ``reports``
holds the jobs of ``(spark, folder)`` that apply the operators to a folder's
``documents`` table.  Texts are read whole, and every operator gives NULL
texts, empty texts and repeated rows a defined result.
"""
