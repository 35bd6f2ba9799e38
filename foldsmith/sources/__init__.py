"""Readers for input tables and raw dataset files, and writers for outputs."""
