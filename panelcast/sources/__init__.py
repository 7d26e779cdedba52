"""Readers and writers: raw feeds with explicit schemas, partitioned stores and exports."""
