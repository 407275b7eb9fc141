"""Individual pipeline steps that can be run in isolation against a data directory.

Use them to inspect the intermediate output of any step when debugging an unexpected result.
"""
