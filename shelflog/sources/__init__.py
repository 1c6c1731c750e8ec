"""Readers and writers: input tables, output tables, JSON Lines and topics."""
