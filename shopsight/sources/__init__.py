"""Declared source schemas, validated readers and atomic report publishing."""
