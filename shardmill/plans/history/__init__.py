"""Derive current state, changes and history from periodic full snapshots."""
