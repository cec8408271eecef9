"""Serve SQL requests against the views of a stored lake."""
