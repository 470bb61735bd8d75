"""Catalog-independent DataFrame operators that tolerate key skew.

Functions that run in Python workers are defined as nested functions. Spark then serializes their code with the task,
so this package does not need to be installed on the executors.
"""
