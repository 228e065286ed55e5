"""Structured Streaming jobs for the live player and portal feeds.

Every job checkpoints its progress and writes each micro-batch's output to
its own folder (``batch=<id>``), overwriting it when the batch is replayed
after a restart, so output is neither lost nor doubled.
"""
