"""Runnable jobs. Each takes a session and the folder of the inputs, and returns its result."""
