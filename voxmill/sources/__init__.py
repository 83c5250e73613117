"""Readers and writers for the corpus folder, its tables, media trees, manifests and audio files."""
