"""Readers and writers: raw tables, landed JSON payloads, lists and stored stages."""
