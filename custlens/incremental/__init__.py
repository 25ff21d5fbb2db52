"""Stored tables updated incrementally from batches of new lines, without reprocessing history.

Batch 0 is the initial historical load, and later batches are numbered from 1. Applying batch n
reads only the output of earlier batches and writes only under its own batch ID. A partially
written batch is therefore invisible to readers, and reapplying it is idempotent.
"""
