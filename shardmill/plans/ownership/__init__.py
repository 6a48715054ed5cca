"""Ownership graph analysis of the latest snapshot, covering corporate holdings and individual controllers."""
