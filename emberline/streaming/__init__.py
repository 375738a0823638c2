"""Structured Streaming jobs that keep the cleaned call tables and the lien
landing current as new rows arrive. Progress lives in a checkpoint folder,
so a stopped job restarts where it left off without losing or repeating rows."""
