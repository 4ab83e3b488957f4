"""Readers and writers for input tables, CSV exports, JSON profiles, stores and scratch space."""
