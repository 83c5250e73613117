"""Pluggable build components: acoustic models, voice activity detectors, n-gram models and codecs."""
