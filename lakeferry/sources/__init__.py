"""Readers, transports and file I/O that run on the executors."""
