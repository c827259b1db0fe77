"""Tables maintained incrementally with Structured Streaming.

No job sets a watermark: the ledger is corrected months after the fact, and late data must never be
dropped. Results are independent of arrival order, batch boundaries and restarts.
"""
