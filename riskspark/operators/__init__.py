"""Distributed building blocks used by the jobs in ``riskspark.plans``."""
