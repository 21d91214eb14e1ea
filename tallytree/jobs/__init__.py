"""Batch jobs that combine operators with the writes that keep stored tables up to date.

Any job can be interrupted and rerun. Each write is atomic: it either completes or leaves the
previous state intact.
"""
