"""Readers and writers: the customer snapshot, the order log and CSV exports."""
