"""Stateful stream processors and checkpointed stream jobs."""
