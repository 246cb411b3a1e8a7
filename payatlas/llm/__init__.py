"""Preparation of training text at scale: filtering, deduplication, packing.

Every operator takes DataFrames and returns DataFrames.  Each module also
has one query function taking ``(spark, folder)``, which applies the operator
to the whole of its table in ``folder``.
"""
