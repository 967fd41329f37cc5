"""Batch operators over readings, messages and text lines."""
