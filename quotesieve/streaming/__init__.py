"""Structured Streaming jobs that update stored tables as Parquet files arrive in an inbox directory.

No job sets a watermark, because late data must never be dropped. State that grows with the full history is
therefore kept in stored tables rather than in the executors' state stores, and each micro-batch reads only
the affected partitions.
"""
