"""feedroute: enrich and route feedback messages with Spark, in batch and streaming.

Messages carry a satisfaction mark as text. A job parses each body into an
integer mark, labels it from a validated label table through a broadcast
lookup, routes it by mark into named branches, renders an audit line per row
and appends each branch to its own existing table. The same DataFrame steps
run over stored tables and over Structured Streaming sources.
"""

__version__ = "0.1.0"
