"""Batch jobs: each takes input and output locations, validates its results and publishes them.

A job that fails midway publishes nothing and is safe to rerun.
"""
