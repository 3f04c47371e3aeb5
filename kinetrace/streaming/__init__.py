"""Restartable streaming jobs that update stored tables as new data arrives."""
