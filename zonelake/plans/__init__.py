"""Batch jobs that move deliveries from the raw zone through the trusted zone to the client zone."""
