"""Batch jobs that persist their output. All are safe to rerun after an interruption.

If no ``target`` is given, a job writes to a new directory under the session's checkpoint directory.
"""
