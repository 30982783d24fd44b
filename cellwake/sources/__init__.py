"""Data I/O: explicit schemas, probe exports, partitioned stores and scratch space."""
