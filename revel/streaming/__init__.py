"""Structured Streaming versions of the review jobs.

Reviews arrive as files in a folder, in export order.  Every query keeps
its progress (and its state, where it has any) in a checkpoint folder, and
writes through a sink that commits together with the checkpoint, so a
restart neither loses nor repeats rows.
"""
