"""Restartable batch jobs that read and write a datamart and a model bank."""
