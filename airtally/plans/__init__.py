"""Batch jobs: each reads from paths, applies operators, writes its outputs and returns its result.

Every job can be rerun with the same arguments. Outputs are written to versioned folders, so a rerun
never deletes or partially overwrites the output of an earlier run.
"""
