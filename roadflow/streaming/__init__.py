"""Incremental jobs over a readings feed that arrives as files.

Every job reads the landing folder with Structured Streaming and merges each
micro-batch into its table in ``foreachBatch``. Results depend neither on the
order in which files arrive nor on how often a micro-batch is applied, so a
stream that stops can go on from its checkpoint.
"""
