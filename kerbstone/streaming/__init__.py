"""Tables maintained incrementally by Structured Streaming as tickets arrive.

Tickets can arrive months late, be redelivered at any time, and have event times as late as 2068,
so no watermark is safe: one bad date would advance it and drop all subsequent records. Each stream
therefore keeps the key of every ticket it has seen on disk in the RocksDB state store.
"""
