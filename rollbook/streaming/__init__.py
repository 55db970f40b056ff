"""Streaming jobs.

Each call processes all available input and then returns, so a scheduler can run it repeatedly
with the same ``target``. Every micro-batch commits one version under the target, and
``runner.get_latest_version`` returns the latest.
"""
