"""Structured Streaming jobs that keep published tables current as files arrive in a folder.

No job sets a watermark. Lines come years late and must still count, so what has been counted is
kept in the published tables and not in executor state that would have to be expired.
"""
