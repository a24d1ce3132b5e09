"""Layer tables: paths, reads, partition-replacing and streaming writes."""
