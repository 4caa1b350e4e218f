"""Benchmark decontamination: detect and remove documents that contain benchmark passages."""
