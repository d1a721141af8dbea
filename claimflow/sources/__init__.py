"""Readers for the intake's inputs: tables, the raw zone and API captures."""
