"""Readers and writers of the tables and topics the jobs exchange."""
