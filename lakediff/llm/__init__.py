"""Preparing a text corpus for language-model training, as Spark jobs.

Each module holds one operation (packing, deduplication, scoring, screening);
``queries`` applies them to the tables of a folder.
"""
