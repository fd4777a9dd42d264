"""Compositions of operators into jobs: the batch plan, the per-load
pipeline and the named jobs that read a data folder."""
