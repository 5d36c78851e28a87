"""Readers and writers for the review inputs and result tables."""
