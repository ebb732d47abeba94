"""Structured Streaming jobs over arriving postings, journals and report requests.

Stateless steps (parsing a journal file) and stateful ones (merging
restated deliveries into monthly totals) both run as micro-batches. Jobs
whose state must be corrected in place, not only appended to, use
``foreachBatch`` with a commit log keyed by the epoch id, so a restarted
query skips epochs already committed and redoes only the unfinished one.
"""
