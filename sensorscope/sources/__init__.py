"""Readers for raw sensor inputs and writers for results."""
