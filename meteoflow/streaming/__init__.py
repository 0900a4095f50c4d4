"""Structured Streaming versions of the incremental analyses.

Every job reads a folder where Parquet files of readings (or raw lines) land,
keeps its progress and state under ``checkpoint_dir`` and writes its output
under ``out_dir``. Output is written per micro-batch into a new attempt
folder of ``<table>/batch_id=<n>``; a batch replayed after a crash writes a
second attempt with the same rows, and readers take one committed attempt
per batch, so nothing is counted twice and nothing is ever deleted (see
:mod:`meteoflow.sources.result_table`).
"""
