"""I/O for landing zone files, file formats and data lake tables."""
