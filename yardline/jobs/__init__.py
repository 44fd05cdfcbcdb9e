"""Restartable batch jobs that read raw tables and store their results in a workspace."""
