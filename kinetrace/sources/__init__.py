"""Readers and writers for recordings, exports, feature folders and model checkpoints."""
