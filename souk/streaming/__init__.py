"""The request pipelines as Structured Streaming queries.

Each stream reads a request table as a file stream, drops requests it has
already seen (streaming de-duplication on ``request_id``, kept in the state
store, so a repeat in a later micro-batch is dropped too), and hands every
micro-batch to the batch pipeline in ``foreachBatch``.  Everything a batch
writes goes to a partition named by its batch id, written once: a batch
replayed after a failure finds its committed output and keeps it, so
nothing is added twice, and a batch reads "the tables as of this batch" by
taking only the partitions of earlier batches.
"""
