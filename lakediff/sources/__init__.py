"""Readers with declared schemas for the job inputs."""
