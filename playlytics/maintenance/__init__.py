"""Stage maintenance jobs: quarantine, compaction, deduplication and erasure.

A running stream tracks its output files in a metadata log, so these jobs never rewrite a stream's
output directory. They only create or modify copies.
"""
