"""Readers and writers: raw tables, landed JSON events, layered tables and the catalog."""
