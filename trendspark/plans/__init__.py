"""Runnable jobs: read a data folder, call the operators, write tables."""
