"""DataFrame transforms of the temperature job.

Every transform takes and returns a DataFrame, keeps the columns it does not use,
and works the same on batch and streaming input.
"""
