"""Structured Streaming jobs: incremental file ingest, a live daily engagement
table and first-copy session dedup.  Each run uses ``availableNow`` and a
checkpoint folder, so a stopped run resumes where it left off."""

#: File sources forget files older than this, counted from the newest; a late file would be
#: skipped and a touched one read again.  No landing file is a century old.
ANY_AGE = "36500d"
