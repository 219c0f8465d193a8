"""Readers and writers: declared schemas, delimited files, databases and versioned folders."""
