"""Batch jobs.

A job takes the session and ``source``, the folder of input tables, and returns a flat report.
A job that writes tables also takes ``output``, the folder to write them to; without one it
writes to a scratch folder that lasts as long as the application.

Each ``*_sql`` module states the results of its neighbour in DuckDB SQL, as an independent check.
"""
