"""Runnable jobs: each takes a session and the folder holding the input tables and
returns the job's result as a DataFrame.

The input folder holds one Parquet table per raw feed (``trip_feed``,
``ticket_feed``, ``leg_feed``, ``payment_feed``, ``export_chunks``) and the
supplied word lists (``stop_words``, ``lemma_forms``); the cluster-evaluation jobs
also read ``embeddings`` (vectors with given labels).
"""
