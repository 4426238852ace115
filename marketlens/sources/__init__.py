"""Readers and writers at the edges of the jobs: raw extracts, the click topic,
star tables and exported artifacts."""
