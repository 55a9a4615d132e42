"""Helpers for running on a cluster: session configuration, task sizing, file operations and shared scratch storage."""
