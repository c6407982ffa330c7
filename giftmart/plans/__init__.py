"""Runnable jobs: each reads the shop's tables from a data folder, runs the
operators, writes the tables the job is responsible for and returns its result."""
