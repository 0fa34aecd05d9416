"""Structured Streaming jobs that incrementally update facts and marts as new files land.

Results match the batch jobs regardless of batch size, arrival order, redeliveries and restarts.
Late records are never dropped, so there is no watermark and state never expires. State is therefore
stored in Parquet tables, where its size is not limited by the executors. The tables are partitioned
into hash buckets, and each batch reads only the buckets containing its keys.
"""
