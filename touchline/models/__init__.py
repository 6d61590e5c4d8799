"""Models and their distributed training.

Training examples are cached on the executors. The size of each pass's result depends only on the
model, never on the number of examples.
"""
