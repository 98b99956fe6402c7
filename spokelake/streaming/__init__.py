"""Streaming jobs on the append-only raw tables.

Each job processes all data that has arrived since its checkpoint, stops, and returns its sink. Rerunning it
with the same ``lake_dir`` resumes from the checkpoint, unless a source table has been recreated. Rides
arrive months late and must never be dropped, so there are no watermarks. Where key cardinality is close to
the row count, the sink table itself serves as the state.
"""
