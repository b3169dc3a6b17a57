"""Batch jobs. Each reads its inputs, applies operators and publishes its output as one warehouse release."""
