"""Structured Streaming jobs built on the batch operators.

Every job reads its feed with ``readStream`` and does its work in
``foreachBatch``: the dimension and rule tables are read again inside each
micro-batch, so changes to them are picked up, and every batch writes into
folders named by its batch id, so a batch replayed after a failure replaces
its own output instead of duplicating it. Offsets are checkpointed by the
streaming query itself.
"""
