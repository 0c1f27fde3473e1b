"""What every job stands on: the session, file access, shared scratch space and stream runs."""
