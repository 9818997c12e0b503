"""Readers and writers: stored tables, the raw sales export, report folders and versioned outputs."""
