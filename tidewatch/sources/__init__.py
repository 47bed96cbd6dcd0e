"""Readers and writers: raw sheets in, typed tables and exports out."""
