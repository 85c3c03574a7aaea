"""Structured Streaming jobs that keep a deployment's tables up to date.

Corrections can arrive arbitrarily late, so these jobs use no watermarks and their state never expires.
Spark's on-disk state store tracks which keys have been seen and in which months, so a micro-batch reads only
those partitions of the stored tables. Each micro-batch writes the table it uses for change detection last,
which makes it safe to replay after a failure.
"""
