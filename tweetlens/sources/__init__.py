"""Readers and writers for exports, feeds, lookup tables, the lake and the warehouse."""
