"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and
whatever else the table holds) and works on whole texts. The functions that
take ``(spark, root)`` apply an operator to the tables in a folder.
"""
