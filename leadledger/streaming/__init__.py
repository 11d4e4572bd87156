"""Structured Streaming jobs over arriving partner files and gateway requests.

Both jobs keep no streaming state: each micro-batch is reduced to partial
aggregates that combine associatively, written under its batch id with an
overwrite (a replayed batch rewrites its own folder, so restarts never double
count).  The current table is the merge of all partials, computed on read;
late rows of any age simply land in a later batch and merge into their key.
"""
